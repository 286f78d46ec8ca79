"""Landing files: validation, document scan and type inference against Python's json module."""

from __future__ import annotations

import json
import os

import pytest

from leadline.schemas import FEED_FIELDS, UNION_FIELDS
from leadline.sources.landing import (
    duplicate_landing_files, infer_file_schemas, read_landing_folder, scan_documents, validate_files,
)
from leadline.sources.tables import read_table


def rule_reason(content, feed):
    """The validation rules, stated directly with Python's strict JSON parser."""
    if content is None:
        return "null"
    text = content[1:] if content.startswith("﻿") else content
    if text.strip(" \t\r\n\f\v") == "":
        return "empty"
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    if not isinstance(doc, list):
        return "not_array"
    if not doc:
        return "no_records"
    if any(not isinstance(e, dict) for e in doc):
        return "not_object"
    fields = set(FEED_FIELDS[feed])
    if any(fields - set(e) for e in doc):
        return "missing_field"
    if any(set(e) - fields for e in doc):
        return "extra_field"
    if any(not (v is None or isinstance(v, str)) for e in doc for v in e.values()):
        return "not_string"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_the_rules(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = read_table(spark, folder, "feed_files")
    got = {r.file_path: (r.reason, r.records) for r in validate_files(files).collect()}
    for r in files.collect():
        want = rule_reason(r.content, r.feed)
        n = len(json.loads(r.content.lstrip("﻿"))) if want is None else None
        assert got[r.file_path] == (want, n), r.file_path


# Made-up landing files covering each failure reason.
CRAFTED = [
    ("ok", "issues", '[{"issue_id":"A-1","issue_created_time":"2025-01-01","issue_resolved_time":null,"status":"x"}]'),
    ("bom_crlf", "issues", '﻿[\r\n{"issue_id":"A-1","issue_created_time":"2025-01-01",'
                           '"issue_resolved_time":null,"status":"x"}\r\n]'),
    ("lines", "issues", '{"issue_id":"A-1","issue_created_time":"2025-01-01","issue_resolved_time":null,"status":"x"}\n'
                        '{"issue_id":"A-2","issue_created_time":"2025-01-01","issue_resolved_time":null,"status":"x"}'),
    ("cut", "issues", '[{"issue_id":"A-1","issue_created'),
    ("empty", "issues", "  \n"),
    ("null", "issues", None),
    ("object", "issues", '{"issue_id":"A-1"}'),
    ("none", "issues", "[]"),
    ("scalar_el", "issues", "[1]"),
    ("missing", "issues", '[{"issue_id":"A-1","issue_created_time":"2025-01-01","status":"x"}]'),
    ("upper", "issues", '[{"ISSUE_ID":"A-1","issue_created_time":"2025-01-01","issue_resolved_time":null,"status":"x"}]'),
    ("extra", "issues", '[{"issue_id":"A-1","issue_created_time":"2025-01-01","issue_resolved_time":null,"status":"x",'
                        '"more":"y"}]'),
    ("number", "issues", '[{"issue_id":7,"issue_created_time":"2025-01-01","issue_resolved_time":null,"status":"x"}]'),
    ("junk_after", "issues", '[{"issue_id":"A-1","issue_created_time":"2025-01-01","issue_resolved_time":null,'
                             '"status":"x"}] trailing'),
    *[(f"bracket_{k}", "issues", '[{"issue_id":"A-1","issue_created_time":"2025-01-01","issue_resolved_time":null,'
                                 f'"status":"x"}}]{end}') for k, end in enumerate(("] junk", "]", "],", ',"1"] junk', "]]"))],
]


def test_unknown_feed_never_passes(spark):
    df = spark.createDataFrame([("x", "t", None, "[]"), ("y", "t", "tickets", '[{"a":"b"}]')],
                               "file_path string, tenant_id string, feed string, content string")
    assert {r.reason for r in validate_files(df).collect()} == {"unknown_feed"}


def test_crafted_reasons(spark):
    df = spark.createDataFrame([(p, "t", f, c) for p, f, c in CRAFTED], "file_path string, tenant_id string, feed string, content string")
    got = {r.file_path: r.reason for r in validate_files(df).collect()}
    for p, f, c in CRAFTED:
        assert got[p] == rule_reason(c, f), p
    assert {r.file_path for r in scan_documents(df).collect()} == {
        p for p, f, c in CRAFTED if rule_reason(c, f) in (None, "missing_field", "extra_field", "not_string")}
    assert not {r.file_path for r in infer_file_schemas(df).collect()} & {p for p, *_ in CRAFTED if p.startswith("bracket")}


def test_scan_documents_matches_json(spark, sf001):
    files = read_table(spark, sf001, "feed_files")
    got = scan_documents(files).collect()
    want = []
    for r in files.collect():
        if r.content is None:
            continue
        try:
            doc = json.loads(r.content.lstrip("﻿"))
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for i, e in enumerate(doc):
            if isinstance(e, dict):
                vals = [e.get(f) for f in UNION_FIELDS]
                want.append((r.file_path, i, *[v if v is None or isinstance(v, str) else json.dumps(v) for v in vals]))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_folder_layouts(spark, tmp_path):
    arr = tmp_path / "landing" / "t1" / "issues"
    arr.mkdir(parents=True)
    (arr / "a.json").write_text('[\n {"issue_id": "A-1", "status": 3},\n {"issue_id": "A-2"}, 5\n]\n')
    (arr / "b.json").write_text('{"issue_id": "B-1"}\n{"issue_id": "B-2"}\n')
    files = read_landing_folder(spark, str(tmp_path / "landing"))
    as_array = {(r.file_path.rsplit("/", 1)[-1], r.position, r.issue_id, r.status)
                for r in scan_documents(files, "array").collect()}
    assert as_array == {("a.json", 0, "A-1", "3"), ("a.json", 1, "A-2", None)}
    as_lines = {(r.file_path.rsplit("/", 1)[-1], r.position, r.issue_id)
                for r in scan_documents(files, "lines").collect()}
    assert ("b.json", 0, "B-1") in as_lines and ("b.json", 1, "B-2") in as_lines


def test_inferred_types(spark):
    content = ('[{"s":"a","i":1,"d":1.5,"e":1e3,"b":true,"o":{"x":1},"a":[1],"n":null,"m":1},'
               '{"s":"b","i":2,"d":2,"b":false,"m":"x"}]')
    df = spark.createDataFrame([("f", content), ("g", '[{"a":1}, 2]')], "file_path string, content string")
    got = {(r.file_path, r.field_name): r.data_type for r in infer_file_schemas(df).collect()}
    assert got == {("f", "s"): "string", ("f", "i"): "bigint", ("f", "d"): "double", ("f", "e"): "double",
                   ("f", "b"): "boolean", ("f", "o"): "struct", ("f", "a"): "array", ("f", "n"): "string",
                   ("f", "m"): "string"}


def test_duplicate_files(spark):
    import datetime as dt
    rows = [("/l/t/issues/a.json", "t", "issues", "[1]", dt.datetime(2025, 1, 2)),
            ("/l/t/issues/a-retry.json", "t", "issues", "[1]", dt.datetime(2025, 1, 1)),
            ("/l/u/issues/a.json", "u", "issues", "[1]", dt.datetime(2025, 1, 1)),
            ("/l/t/issues/n.json", "t", "issues", None, dt.datetime(2025, 1, 1)),
            ("/l/t/issues/n2.json", "t", "issues", None, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "file_path string, tenant_id string, feed string, content string, landed_at timestamp")
    got = [tuple(r) for r in duplicate_landing_files(df).collect()]
    assert got == [("t", "issues", ["/l/t/issues/a-retry.json", "/l/t/issues/a.json"], 2, dt.datetime(2025, 1, 1))]


def test_landing_paths_give_tenant_and_feed(spark, tmp_path):
    from leadline.sources.landing import tag_landing_files
    folder = tmp_path / "landing" / "acme" / "builds" / "2025" / "03" / "01"
    folder.mkdir(parents=True)
    (folder / "b-1.json").write_text("[]")
    (tmp_path / "landing" / "stray.json").write_text("[]")
    got = {r.file_path.rsplit("/", 1)[-1]: (r.tenant_id, r.feed)
           for r in tag_landing_files(read_landing_folder(spark, str(tmp_path / "landing"))).collect()}
    assert got == {"b-1.json": ("acme", "builds"), "stray.json": (None, None)}


def _rule_type(values):
    kinds = set()
    for v in values:
        if v is None:
            continue
        if isinstance(v, bool):
            kinds.add("boolean")
        elif isinstance(v, int):
            kinds.add("integer")
        elif isinstance(v, float):
            kinds.add("fraction")
        elif isinstance(v, str):
            kinds.add("string")
        elif isinstance(v, dict):
            kinds.add("struct")
        elif isinstance(v, list):
            kinds.add("array")
    if kinds == {"integer"}:
        return "bigint"
    if kinds and kinds <= {"integer", "fraction"}:
        return "double"
    if len(kinds) == 1 and kinds <= {"boolean", "struct", "array"}:
        return kinds.pop()
    return "string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inferred_types_match_the_rules(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = read_table(spark, folder, "feed_files")
    got = {(r.file_path, r.field_name): r.data_type for r in infer_file_schemas(files).collect()}
    want = {}
    for r in files.collect():
        try:
            doc = json.loads((r.content or "").lstrip("﻿"))
        except ValueError:
            continue
        if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
            continue
        names = {k for e in doc for k in e}
        for n in names:
            want[(r.file_path, n)] = _rule_type([e.get(n) for e in doc])
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_files_match_the_rules(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = read_table(spark, folder, "feed_files")
    groups = {}
    for r in files.collect():
        if r.content is not None:
            groups.setdefault((r.tenant_id, r.feed, r.content), []).append((r.file_path, r.landed_at))
    want = sorted((t, f, sorted(p for p, _ in g), len(g), min(l for _, l in g))
                  for (t, f, _), g in groups.items() if len(g) >= 2)
    got = sorted((r.tenant_id, r.feed, list(r.paths), r.files, r.first_landed)
                 for r in duplicate_landing_files(files).collect())
    assert got == want
