"""Topic payload decoding and parsing against the union of the four feed schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.schemas import UNION_FIELDS, UNION_SCHEMA

# Spark's reader otherwise takes single-quoted names and bare NaN as JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value) -> Column:
    """UTF-8 text of a binary payload; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def end_mark(text) -> Column:
    """A hash of the text, for a last array element which shows that everything before it was read.

    Spark ignores what follows a value. In ``[`` text ``, mark ]`` a stray bracket in the text would
    end the array early, and then the mark is missing.
    """
    return F.xxhash64(_col(text)).cast("string")


def parse_union(text) -> Column:
    """Struct that holds the 15 feed fields of a text that is one JSON object, else NULL.

    Names match exactly, a repeated field keeps its last value, and a non-string value becomes
    its JSON text. A text with anything before or after the object is no object: trailing text,
    several objects, a byte-order mark. One parse serves all four feed kinds, since their shared
    fields agree.
    """
    mark = end_mark(text)
    elements = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',{"end":"'), mark, F.lit('"}]')),
                           T.ArrayType(T.StructType([*UNION_SCHEMA.fields, T.StructField("end", T.StringType())])), STRICT_JSON)
    whole = F.filter(F.array(elements), lambda e: (F.size(e) == 2) & (F.get(e, F.lit(1))["end"] == mark))
    return F.get(F.get(whole, 0), 0)


def union_columns(parsed: str = "m") -> list[Column]:
    """The 15 feed fields of a parsed struct column as top-level columns."""
    return [F.col(f"{parsed}.{f}").alias(f) for f in UNION_FIELDS]


def json_keys(text) -> Column:
    """Keys of a text that is one complete JSON object (repeats kept), NULL for anything else."""
    return F.json_object_keys(_col(text))
