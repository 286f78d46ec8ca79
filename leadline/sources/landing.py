"""Landing files: raw feed documents as they arrive, before loading.

A landing file is one JSON document per feed delivery. The expected layout is one JSON array of
flat objects (``layout="array"``); JSON Lines files (``layout="lines"``) are read only when that
layout is asked for, never mistaken for an array. Files are read whole, one row per file, and
parsed by Spark's JSON-to-VARIANT parser, so validation, scanning and type inference all run in
the JVM and scale with the number of files.

A text counts as one complete JSON value only if an array of it and of a closing mark parses to
exactly these two elements: this rejects truncated text, trailing junk and several values (JSON
Lines), which a plain parse of the first value would accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.functions.messages import STRICT_JSON, end_mark
from leadline.schemas import FEED_FIELDS, UNION_FIELDS, UNION_SCHEMA, string_struct

_BOM = "^﻿"


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.json",
                        recursive: bool = True) -> DataFrame:
    """One row per file under ``folder``: ``file_path`` and its whole text as ``content``."""
    return (spark.read.option("recursiveFileLookup", recursive)
            .option("pathGlobFilter", pattern).text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content")))


# Landing layout: <root>/<tenant>/<feed>/<yyyy>/<mm>/<dd>/<name>.json
LANDING_PATH = r"/([^/]+)/(issues|commits|builds|deployments)/\d{4}/\d{2}/\d{2}/[^/]+$"


def tag_landing_files(files: DataFrame) -> DataFrame:
    """Add ``tenant_id`` and ``feed`` read from each file's path in the landing layout.

    Files outside the layout get NULLs (and then fail validation, having no known feed).
    """
    tenant = F.regexp_extract("file_path", LANDING_PATH, 1)
    feed = F.regexp_extract("file_path", LANDING_PATH, 2)
    return files.select("file_path", F.nullif(tenant, F.lit("")).alias("tenant_id"),
                        F.nullif(feed, F.lit("")).alias("feed"), "content")


def strip_bom(content) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(c, _BOM, "")


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let an object that repeats a field name keep the last value, as in topic messages."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _with_mark(text: Column) -> Column:
    """The elements of an array of the text and its end mark: two, if the text is one JSON value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end_mark(text), F.lit('"]'))).try_cast("array<variant>")


def _only_value(elements: Column, text: Column) -> Column:
    return F.when((F.size(elements) == 2) & (F.get(elements, F.lit(1)).try_cast("string") == end_mark(text)), F.get(elements, F.lit(0)))


def single_json_value(text: Column) -> Column:
    """VARIANT of a text holding exactly one complete JSON value, else NULL."""
    return _only_value(_with_mark(text), text)


def json_array(text: Column) -> Column:
    """Elements (``array<variant>``) of a text that is one complete JSON array, else NULL."""
    return single_json_value(text).try_cast("array<variant>")


def _as_object(v: Column) -> Column:
    return v.try_cast("map<string,variant>")


def _is_string_or_null(v: Column) -> Column:
    return F.is_variant_null(v) | (F.schema_of_variant(v) == F.lit("STRING"))


def _reason(content: Column, text: Column, value: Column, elements: Column, objects: Column,
            fields: Column) -> Column:
    """First failing check, from already parsed columns (each parse is computed once).

    Order: null, empty, not_json, not_array, no_records, not_object, missing_field,
    extra_field, not_string; a file naming no known feed fails as unknown_feed.
    """
    def any_object(pred) -> Column:
        return F.exists(objects, pred)

    return (F.when(content.isNull(), F.lit("null"))
            .when(fields.isNull(), F.lit("unknown_feed"))
            .when(text.rlike(r"^\s*$"), F.lit("empty"))
            .when(value.isNull(), F.lit("not_json"))
            .when(elements.isNull(), F.lit("not_array"))
            .when(F.size(elements) == 0, F.lit("no_records"))
            .when(any_object(lambda o: o.isNull()), F.lit("not_object"))
            .when(any_object(lambda o: F.size(F.array_except(fields, F.map_keys(o))) > 0), F.lit("missing_field"))
            .when(any_object(lambda o: F.size(F.array_except(F.map_keys(o), fields)) > 0), F.lit("extra_field"))
            .when(any_object(lambda o: F.exists(F.map_values(o), lambda v: ~_is_string_or_null(v))),
                  F.lit("not_string")))


def feed_fields_column(feed: Column) -> Column:
    """The field names of the named feed, as ``array<string>``."""
    expr = None
    for name, fields in FEED_FIELDS.items():
        arr = F.array(*[F.lit(f) for f in fields])
        expr = F.when(feed == name, arr) if expr is None else expr.when(feed == name, arr)
    return expr


def parse_files(files: DataFrame) -> DataFrame:
    """``files`` with the parsed document added: ``_elements`` (array<variant>) when the content
    is one complete JSON array, else NULL. Each step is its own column, so every file is
    parsed once."""
    accept_repeated_fields(files.sparkSession)
    wrapped = files.withColumn("_text", strip_bom("content")).withColumn("_wrapped", _with_mark(F.col("_text")))
    value = wrapped.withColumn("_value", _only_value(F.col("_wrapped"), F.col("_text"))).drop("_wrapped")
    return value.withColumn("_elements", F.col("_value").try_cast("array<variant>"))


def validate_files(files: DataFrame) -> DataFrame:
    """Each file with ``valid``, the first failing ``reason`` and its number of ``records``.

    ``files`` has ``file_path``, ``feed`` and ``content`` (plus any other columns, kept).
    Files with equal content are judged separately and alike.
    """
    parsed = parse_files(files).withColumn("_objects", F.transform("_elements", _as_object))
    reason = _reason(F.col("content"), F.col("_text"), F.col("_value"), F.col("_elements"), F.col("_objects"),
                     feed_fields_column(F.col("feed")))
    out = (parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
           .withColumn("records", F.when(F.col("valid"), F.size("_elements").cast("bigint"))))
    return out.drop("_text", "_value", "_objects", "_elements")


def valid_records(content) -> Column:
    """The records of a file that passed ``validate_files``, as an array of structs of all feed fields."""
    return F.from_json(strip_bom(content), T.ArrayType(UNION_SCHEMA), STRICT_JSON)


def _element_texts(text: Column) -> Column:
    """The JSON text of each element of a text that is one JSON array; field order and repeats stay."""
    return F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<array<string>>", STRICT_JSON), 0)


def scan_documents(files: DataFrame, layout: str = "array", fields=UNION_FIELDS, keep=()) -> DataFrame:
    """One row per object record of each file, with ``position`` and every field as text.

    ``layout="array"``: the file (after an optional byte-order mark) must be one complete JSON
    array; other files give no rows, and neither do non-object elements. ``layout="lines"``:
    every line is one JSON value; ``position`` is the line number from 0. A repeated field keeps
    its last value. Columns named in ``keep`` (such as ``tenant_id``) are carried along.
    """
    accept_repeated_fields(files.sparkSession)
    keep, text = list(keep), strip_bom("content")
    if layout == "array":
        both = F.arrays_zip(json_array(text).alias("e"), _element_texts(text).alias("t"))
        exploded = (files.select("file_path", *keep, F.posexplode(both).alias("position", "_r"))
                    .select("file_path", *keep, "position", F.col("_r.e").alias("e"), F.col("_r.t").alias("t")))
    elif layout == "lines":
        exploded = (files.select("file_path", *keep, F.posexplode(F.split(text, r"\r?\n")).alias("position", "t"))
                    .where(~F.col("t").rlike(r"^\s*$"))
                    .select("file_path", *keep, "position", single_json_value(F.col("t")).alias("e"), "t"))
    else:
        raise ValueError(f"unknown layout {layout!r}; use 'array' or 'lines'")
    objects = exploded.where(_as_object(F.col("e")).isNotNull())
    return (objects.select("file_path", *keep, F.col("position").cast("bigint").alias("position"),
                           F.from_json("t", string_struct(fields), STRICT_JSON).alias("_m"))
            .select("file_path", *keep, "position", *[F.col(f"_m.{f}").alias(f) for f in fields]))


def _value_kind(v: Column, text: Column) -> Column:
    """Kind of a JSON value; numbers are told apart by how they are written."""
    s = F.schema_of_variant(v)
    number = s.startswith("DECIMAL") | s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (F.when(F.is_variant_null(v), F.lit(None))
            .when(s == "STRING", F.lit("string"))
            .when(number & text.rlike(r"^-?\d+$"), F.lit("integer"))
            .when(number, F.lit("fraction"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("OBJECT"), F.lit("struct"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("other")))


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Columns and types a loader would derive from each file that is one JSON array of objects.

    Types come from the non-null values of a field: all strings 'string', all integers 'bigint',
    numbers with any fraction or exponent 'double', all booleans 'boolean', all objects
    'struct', all arrays 'array'; no value or any other mix 'string'.
    """
    accept_repeated_fields(files.sparkSession)
    text = strip_bom("content")
    parsed = files.select("file_path", json_array(text).alias("els"), _element_texts(text).alias("texts"))
    all_objects = parsed.where(F.col("els").isNotNull()
                               & ~F.exists("els", lambda e: _as_object(e).isNull()))
    entries = (all_objects.select("file_path", F.explode(F.arrays_zip("els", "texts")).alias("r"))
               .select("file_path", F.from_json("r.texts", "map<string,string>", STRICT_JSON).alias("t"),
                       F.explode(_as_object(F.col("r.els"))).alias("field_name", "v"))
               .select("file_path", "field_name", _value_kind(F.col("v"), F.col("t")[F.col("field_name")]).alias("kind")))
    kinds = entries.groupBy("file_path", "field_name").agg(F.collect_set("kind").alias("kinds"))
    k = F.col("kinds")

    def only(name: str) -> Column:
        return (F.size(k) == 1) & F.array_contains(k, name)

    numeric = F.forall(k, lambda x: x.isin("integer", "fraction"))
    dtype = (F.when(F.size(k) == 0, F.lit("string"))
             .when(only("integer"), F.lit("bigint"))
             .when(numeric, F.lit("double"))
             .when(only("boolean"), F.lit("boolean"))
             .when(only("struct"), F.lit("struct"))
             .when(only("array"), F.lit("array"))
             .otherwise(F.lit("string")))
    return kinds.select("file_path", "field_name", dtype.alias("data_type"))


def duplicate_landing_files(files: DataFrame) -> DataFrame:
    """Contents delivered two or more times to the same tenant and feed.

    Files are grouped by a SHA-256 digest and length of their content rather than by the
    content itself, so only small columns cross the shuffle.
    """
    keyed = (files.where(F.col("content").isNotNull())
             .select("tenant_id", "feed", "file_path", "landed_at",
                     F.sha2(F.col("content"), 256).alias("digest"),
                     F.octet_length("content").alias("size")))
    g = (keyed.groupBy("tenant_id", "feed", "digest", "size")
         .agg(F.sort_array(F.collect_list("file_path")).alias("paths"), F.count("*").alias("files"),
              F.min("landed_at").alias("first_landed")))
    return g.where(F.col("files") >= 2).select("tenant_id", "feed", "paths", "files", "first_landed")
