"""Time text reading and hour rounding, checked against a plain Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from leadline.functions.time import elapsed_hours, epoch_seconds, has_fraction, has_zone, parse_event_time
from leadline.sources.tables import Feeds
from leadline.schemas import TIME_COLUMNS

_RX = re.compile(r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?)?)?"
                 r"(Z|[+-]\d{2}:\d{2})?$", re.ASCII)


def rule_parse(text):
    """The reading rules, directly: strict shape, real date and time, real offset shifts to UTC."""
    if text is None:
        return None
    m = _RX.match(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, f, z = m.groups()
    try:
        t = dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0),
                        int((f or "").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if z and z != "Z":
        if int(z[4:6]) > 59 or int(z[1:3]) * 60 + int(z[4:6]) > 18 * 60:
            return None
        sign = -1 if z[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


# Made-up time texts covering every accepted shape and common junk.
SAMPLES = [
    "2024-10-01T10:30:00", "2024-10-01 10:30:00", "2024-10-01", "2024-10", "2024", "2024-1-2T3:4:5",
    "2024-10-01T10:30", "2024-10-01T10:30Z", "2024-10-01T10:30:00Z", "2025-03-01T02:00:00+02:00",
    "2025-03-01T01:00:00-05:30", "2025-03-01T00:00:00.9", "2025-03-01T00:00:18.1234567", "  2025-03-01T00:00:00 ",
    "2025-02-30T00:00:00", "2025-13-01", "2025-03-01T24:00:00", "2025-03-01T10:60:00", "N/A", "TBD", "", "   ",
    "10:30:00", "T10:30:00", "+2025-03-01", "20250-03-01", "2025-03-01T", "2025-03-01T10:30:00.",
    "1970-01-01T00:00:00", "1969-12-31T23:59:59.5", "2024-02-29T12:00:00", "2023-02-29T12:00:00", None,
    "2025-03-01T00:00:00+18:00", "2025-03-01T00:00:00-18:00", "2025-03-01T00:00:00+18:01", "1900+24:00",
    "2025-03-01T00:00:00+05:60",
]


def _check(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_event_time("t").alias("ts"), epoch_seconds(parse_event_time("t")).alias("e")).collect()
    for r in got:
        want = rule_parse(r.t)
        assert r.ts == want, r.t
        if want is not None:
            whole = (want - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
            assert r.e == whole, r.t


def test_samples(spark):
    _check(spark, SAMPLES)


def test_every_time_text_of_the_odd_tables(spark, odd):
    feeds = Feeds.read(spark, odd)
    texts = set()
    for table, col in TIME_COLUMNS:
        texts |= {r[0] for r in feeds[table].select(col).distinct().collect()}
    _check(spark, sorted(t for t in texts if t is not None))


def test_a_text_is_matched_once_also_in_a_filter(spark):
    df = spark.createDataFrame([("2025-01-01",)], "t string").where(parse_event_time("t") > F.lit(0).cast("timestamp"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert condition.count("regexp_replace") + condition.count("RLIKE") <= 2  # one for a NULL check, one for the comparison


def test_zone_and_fraction_flags(spark):
    df = spark.createDataFrame([("2025-01-01T00:00:00Z",), ("2025-01-01T00:00:00.5",), ("2025-01-01",), ("junk",)], "t string")
    got = {r.t: (r.z, r.f) for r in df.select("t", has_zone("t").alias("z"), has_fraction("t").alias("f")).collect()}
    assert got["2025-01-01T00:00:00Z"] == (True, False)
    assert got["2025-01-01T00:00:00.5"] == (False, True)
    assert got["2025-01-01"] == (False, False)


def test_hours_round_half_away_from_zero(spark):
    diffs = list(range(-200_000, 200_001, 97)) + [522, -522, 18, -18, 54, 1800, 5400, -5400, 0]
    df = spark.createDataFrame([(0, d) for d in diffs], "a long, b long")
    got = {r.b: r.h for r in df.select("b", elapsed_hours("a", "b").alias("h")).collect()}
    for d in diffs:
        q = (Decimal(abs(d)) / Decimal(3600)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[d] == float(q if d >= 0 else -q), d
    assert spark.createDataFrame([(None, 5)], "a long, b long").select(elapsed_hours("a", "b")).first()[0] is None


def test_parse_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        e = spark.range(1).select(epoch_seconds(parse_event_time(F.lit("2024-03-10T12:00:00")))).first()[0]
        assert e == int(dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)



def _texts():
    """Made-up time texts: every shape of the grammar, plus near misses and junk around it."""
    from hypothesis import strategies as st

    def digits(lo: int, hi: int):
        return st.integers(0, 10 ** hi - 1).flatmap(
            lambda v: st.sampled_from([str(v).zfill(n) for n in range(max(len(str(v)), lo), hi + 1)] or [str(v)]))

    part = st.tuples(
        st.sampled_from(["", " ", "  ", "\t"]),
        st.integers(1900, 2100).map(str),
        st.lists(digits(1, 2), min_size=0, max_size=2),
        st.one_of(st.none(), st.tuples(st.sampled_from(["T", " ", "t", "_"]),
                                       st.lists(digits(1, 2), min_size=1, max_size=3),
                                       st.one_of(st.none(), st.text("0123456789", min_size=0, max_size=9)))),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+0200", " UTC", "z", "+24:00"]),
        st.sampled_from(["", " ", "\n"]),
    )

    def render(p):
        lead, y, ymd, time, zone, trail = p
        out = y + "".join("-" + x for x in ymd)
        if time is not None:
            sep, hms, frac = time
            out += sep + ":".join(hms)
            if frac is not None:
                out += "." + frac
        return lead + out + zone + trail

    return st.lists(part.map(render), min_size=50, max_size=50)


def test_generated_texts_follow_the_rules(spark):
    from hypothesis import HealthCheck, given, settings

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(_texts())
    def check(texts):
        _check(spark, texts)

    check()
