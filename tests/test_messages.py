"""Topic messages: decoding, union parsing, quarantine, offsets and replay."""

from __future__ import annotations

import datetime as dt

from leadline.operators.messages import (
    classify_messages, message_redeliveries, mixed_event_parse, payload_decode, replay_from_time,
    topic_offset_ranges, quarantined_messages, usable_messages, write_quarantine,
)
from leadline.sources.tables import read_table
from tests.compare import same_rows

SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
          "timestamp timestamp, timestampType int")
T0 = dt.datetime(2025, 1, 1)


def topic(spark, values):
    rows = [(None, None if v is None else bytearray(v), "t", 0, i, T0 + dt.timedelta(minutes=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up topic payloads, including broken ones.
PAYLOADS = [
    b'{"issue_id":"A-1","issue_created_time":"2025-01-01T00:00:00"}',
    b'{"issue_id":7,"commit_id":"c"}',
    b'{"issue_id":"a","issue_id":"b"}',
    b'\xef\xbb\xbf{"issue_id":"BOM"}',
    b'[{"issue_id":"X"}]',
    b'{"ISSUE_ID":"X"}',
    b'oops',
    b'',
    None,
    b'{"issue_id":"cut',
    b'{"build_id":"B","commit_id":"c","status":{"x":1}}',
    b'{"issue_id":null}',
    b'{"issue_id":"ok\xff"}',
]


def test_union_parse(spark):
    got = mixed_event_parse(topic(spark, PAYLOADS)).orderBy("offset").collect()
    keys = [r.issue_id for r in got]
    assert keys == ["A-1", "7", "b", None, None, None, None, None, None, None, None, None, "ok�"]
    assert got[1].commit_id == "c"
    assert got[10].status == '{"x":1}' and got[10].build_id == "B"


def test_decode_replaces_invalid_bytes(spark):
    got = payload_decode(topic(spark, PAYLOADS)).orderBy("offset").collect()
    assert got[12].raw_json == '{"issue_id":"ok�"}'
    assert got[8].raw_json is None and got[7].raw_json == ""


def test_quarantine_reasons(spark, tmp_path):
    got = {r.offset: r.reason for r in classify_messages(topic(spark, PAYLOADS)).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "not_json", 4: "not_json", 5: "no_fields", 6: "not_json",
                   7: "not_json", 8: "null", 9: "not_json", 10: None, 11: None, 12: None}
    write_quarantine(topic(spark, PAYLOADS), str(tmp_path / "q"))
    good, bad = usable_messages(spark, str(tmp_path / "q")), quarantined_messages(spark, str(tmp_path / "q"))
    assert {r.offset for r in bad.collect()} == {3, 4, 5, 6, 7, 8, 9} and good.count() == 6


def test_only_one_whole_json_object_is_an_event(spark):
    # made-up payloads that lenient readers accept
    wrong = [b'{"issue_id":"T"} trailing', b'{"issue_id":"T"}{"issue_id":"U"}', b'{"issue_id":"T"},{"issue_id":"U"}',
             b"{'issue_id':'T'}", b'{"issue_id":"T\n"}', b'{"issue_id":NaN}', b'"T"', b"7", b"null",
             b'{"issue_id":"T"}] junk', b'{"issue_id":"T"}]', b'{"issue_id":"T"},{"end":"1"}] junk', b'{"issue_id":"T"}]]', b'{"issue_id":"T"},']
    right = [(b' {"issue_id":"T","issue_id":"U"} ', "U"), (b'{"issue_id":7}', "7"), (b'{"issue_id":{"b":1,"a":[2]}}', '{"b":1,"a":[2]}')]
    df = topic(spark, wrong + [p for p, _ in right])
    got = [r.issue_id for r in mixed_event_parse(df).orderBy("offset").collect()]
    assert got == [None] * len(wrong) + [want for _, want in right]
    reasons = [r.reason for r in classify_messages(df).orderBy("offset").collect()]
    assert reasons == ["not_json"] * len(wrong) + [None] * len(right)


def test_offset_ranges_in_blocks_equal_one_pass(spark, odd):
    m = read_table(spark, odd, "feed_messages")
    same_rows(topic_offset_ranges(m, block=7).collect(), topic_offset_ranges(m, block=1 << 40).collect())


def test_out_of_order_counts_earlier_offsets_sent_later(spark):
    rows = [(None, None, "t", 0, o, T0 + dt.timedelta(minutes=m), 0) for o, m in [(0, 5), (1, 1), (2, 6), (3, 2), (3, 2)]]
    got = topic_offset_ranges(spark.createDataFrame(rows, SCHEMA), block=2).first()
    assert (got.records, got.distinct_offsets, got.out_of_order) == (5, 4, 3)


def test_redeliveries_and_replay(spark):
    rows = [(None, bytearray(b"x"), "t", 0, 0, T0, 0), (None, bytearray(b"x"), "t", 1, 5, T0 + dt.timedelta(days=1), 0),
            (None, bytearray(b"x"), "t", 1, 5, T0 + dt.timedelta(days=1), 0), (None, bytearray(b"y"), "t", 0, 1, T0, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = message_redeliveries(df).collect()
    assert [(bytes(x.value), x.copies, x.positions) for x in r] == [(b"x", 3, 2)]
    replay = replay_from_time(df, dt.datetime(2025, 1, 1, 12))
    assert sorted((x.partition, x.offset) for x in replay.collect()) == [(1, 5), (1, 5)]


def _rule_fields(value):
    """Message fields by the parsing rules, with Python's strict JSON parser."""
    import json
    from leadline.schemas import UNION_FIELDS
    if value is None:
        return (None,) * len(UNION_FIELDS)
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        doc = None if text.startswith("﻿") else json.loads(text)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (None,) * len(UNION_FIELDS)
    out = []
    for f in UNION_FIELDS:
        v = doc.get(f)
        out.append(v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    return tuple(out)


def test_union_parse_matches_the_rules_on_every_message(spark, sf001, odd):
    from leadline.schemas import UNION_FIELDS
    for folder in (sf001, odd):
        m = read_table(spark, folder, "feed_messages")
        got = {(r.partition, r.offset): tuple(r[f] for f in UNION_FIELDS) for r in mixed_event_parse(m).collect()}
        for r in m.select("partition", "offset", "value").collect():
            assert got[(r.partition, r.offset)] == _rule_fields(r.value), (folder, r.partition, r.offset)
