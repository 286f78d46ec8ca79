"""Event time text to instants, whole epoch seconds and rounded elapsed hours.

Feed times are free text. A readable time, after removing surrounding white space, is

    Y | Y-M | Y-M-D [(T|' ') h:m[:s[.f]]]  [Z | +hh:mm | -hh:mm]

with a four-digit year, one- or two-digit month, day, hour, minute and second, and one or
more fraction digits cut to microseconds. Missing parts are the first month, the first day and
midnight; no zone means UTC, and an offset must be a real one (at most 18:00 either way).
Anything else, and any impossible date or time, reads as NULL.

Spark's own string-to-timestamp cast is more lenient (it accepts time-only text as today's date,
longer years and other zone spellings) and rejects ``h:mZ``. So the text is first matched
strictly and rewritten into a full form with an explicit zone, and only that form is cast.
The result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import SPACE

# Strict shape of a readable time, with surrounding white space allowed.
# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 zone.
TIME_TEXT_PATTERN = (
    rf"^{SPACE}*" r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?" rf"{SPACE}*$"
)
_PARTS = "$1|$2|$3|$4|$5|$6|$7|$8"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts(c) -> Column:
    """Array of the eight groups of a text of readable shape ('' for absent ones), else NULL."""
    text = _col(c)
    return F.when(text.rlike(TIME_TEXT_PATTERN),
                  F.split(F.regexp_replace(text, TIME_TEXT_PATTERN, _PARTS), r"\|"))


def _or(part: Column, default: str) -> Column:
    # A plain CASE (rather than nullif/coalesce, which Spark rewrites into a separate
    # projection) keeps the reading in one projection, so the match is computed once.
    return F.when(part == F.lit(""), F.lit(default)).otherwise(part)


def clean_time_text(c) -> Column:
    """Canonical ``yyyy-MM-ddTHH:mm:ss.ffffff<zone>`` text for a readable time, else NULL."""
    return _canonical(time_parts(c))


def _canonical(p: Column) -> Column:
    def two(i: int, default: str) -> Column:
        return F.lpad(_or(p[i], default), 2, "0")

    return F.concat(
        p[0], F.lit("-"), two(1, "1"), F.lit("-"), two(2, "1"),
        F.lit("T"), two(3, "0"), F.lit(":"), two(4, "0"), F.lit(":"), two(5, "0"),
        F.lit("."), F.substring(F.rpad(p[6], 6, "0"), 1, 6), _or(p[7], "Z"),
    )


# A readable text's parts with all separators, the zone between marks; of any other text, the separators alone.
_WHOLE = TIME_TEXT_PATTERN + "|^(?s:.*)$"
_FORM = "$1-$2-$3T$4:$5:$6.$7<$8>Z"
# What stands where parts are missing, and its replacement, in this order.
_DEFAULTS = (("--T", "-1-1T"), ("-T", "-1T"), ("T:", "T0:"), ("::", ":0:"), (":.", ":0."), ("<>", ""), (">Z", ""), ("<", ""))


def parse_event_time(c) -> Column:
    """Instant of a feed time text (TimestampType), NULL when unreadable or impossible.

    Every step uses the one before it once. Spark copies such an expression into filters and
    joins and does not share its parts there, so a text that several parts asked for would be
    matched again for each of them.
    """
    text = F.regexp_replace(_col(c), F.lit(_WHOLE), F.lit(_FORM))
    for missing, default in _DEFAULTS:
        text = F.replace(text, F.lit(missing), F.lit(default))
    return text.try_cast("timestamp")


def instant_of_parts(parts) -> Column:
    """As ``parse_event_time``, from ``time_parts`` kept in a column: for jobs that also look at the parts."""
    return _canonical(_col(parts)).try_cast("timestamp")


def has_zone(c) -> Column:
    """True when a readable text carries ``Z`` or a ``±hh:mm`` offset."""
    return time_parts(c)[7] != F.lit("")


def has_fraction(c) -> Column:
    """True when a readable text carries a fraction of a second."""
    return time_parts(c)[6] != F.lit("")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, rounded down (fractions floored)."""
    return F.unix_seconds(_col(ts))


def elapsed_hours(start_seconds, end_seconds) -> Column:
    """Signed hours from start to end, to two decimals, halves away from zero.

    Exact integer rounding of seconds/3600: round-half-up of |d|/36 in integers, then /100.
    NULL when either end is NULL; negative spans are kept. Adding zero turns -0.0 into 0.0.
    """
    d = _col(end_seconds) - _col(start_seconds)
    return F.signum(d) * F.floor((F.abs(d) + 18) / 36) / 100.0 + F.lit(0.0)


def lead_hours(start_ts, end_ts) -> Column:
    """Hours between two instants, by whole epoch seconds (see ``elapsed_hours``)."""
    return elapsed_hours(epoch_seconds(start_ts), epoch_seconds(end_ts))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def duckdb_time_sql(column: str) -> str:
    """The same reading of a time text as a DuckDB SQL expression (TIMESTAMP in UTC).

    Used by the SQL statements that restate queries for testing against an independent engine.
    """
    pat = TIME_TEXT_PATTERN.replace("'", "''")

    def g(i: int) -> str:
        return f"regexp_extract({column}, '{pat}', {i})"

    def part(i: int, default: str) -> str:
        return f"CAST(COALESCE(NULLIF({g(i)}, ''), '{default}') AS BIGINT)"

    zone = g(8)
    real_offset = (f"({zone} IN ('', 'Z') OR (CAST(substr({zone}, 5, 2) AS BIGINT) < 60 AND "
                   f"CAST(substr({zone}, 2, 2) AS BIGINT) * 60 + CAST(substr({zone}, 5, 2) AS BIGINT) <= 1080))")
    offset_minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS BIGINT) * 60 + CAST(substr({zone}, 5, 2) AS BIGINT)) END)"
    )
    micros = f"CAST(substr(rpad({g(7)}, 6, '0'), 1, 6) AS BIGINT)"
    local = (f"TRY(make_timestamp({part(1, '0')}, {part(2, '1')}, {part(3, '1')}, "
             f"{part(4, '0')}, {part(5, '0')}, CAST({part(6, '0')} AS DOUBLE)))")
    return (f"(CASE WHEN regexp_full_match({column}, '{pat}') AND {real_offset} THEN "
            f"{local} + to_microseconds({micros}) - to_minutes({offset_minutes}) END)")


def duckdb_hours_sql(start: str, end: str) -> str:
    """DuckDB expression for the rounded hours between two TIMESTAMP expressions."""
    def secs(t: str) -> str:
        return f"CAST(floor(epoch_us({t}) / 1000000.0) AS BIGINT)"
    return f"(CAST(round(({secs(end)} - {secs(start)}) / 36.0) AS BIGINT) / 100.0)"
