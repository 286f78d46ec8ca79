"""Table columns from records whose fields nobody declared.

One schema is merged over all records of a tenant: text stays text, whole numbers are ``bigint``,
numbers with a fraction or exponent, or beyond ``bigint``, are ``double``, and arrays and objects
keep their structure. A field without any value, or with values of several kinds, is text; other
values are then kept as JSON.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.sources.landing import accept_repeated_fields, json_array, strip_bom

# a quoted name, or a type that tables do not have; an unquoted name is followed by a colon
_FOREIGN_TYPE = re.compile(r"`(?:[^`]|``)*`|\b(?:OBJECT|VARIANT|DECIMAL\(\d+,\d+\))(?![\w:])")


def column_type(variant_type: str) -> T.DataType:
    """The column type for the merged type of variant values, such as ``ARRAY<OBJECT<id: BIGINT>>``."""
    def replaced(match: re.Match) -> str:
        # 1.0 counts as a decimal without places, so these cannot be whole numbers
        return {"`": match[0], "O": "STRUCT", "V": "STRING", "D": "DOUBLE"}[match[0][0]]

    return T.StructType.fromDDL(f"value {_FOREIGN_TYPE.sub(replaced, variant_type)}")["value"].dataType


def without_void(found: T.DataType) -> T.DataType:
    """The type with text for every field that never had a value."""
    if isinstance(found, T.StructType):
        return T.StructType([T.StructField(f.name, without_void(f.dataType)) for f in found])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(without_void(found.elementType))
    return T.StringType() if isinstance(found, T.NullType) else found


def fits(found: T.DataType, kept: T.DataType) -> bool:
    """Whether values of one type can be stored in a column of another without loss."""
    if isinstance(found, T.NullType) or isinstance(kept, T.StringType) or found == kept:
        return True
    if isinstance(found, T.StructType) and isinstance(kept, T.StructType):
        return all(f.name in kept.names and fits(f.dataType, kept[f.name].dataType) for f in found)
    if isinstance(found, T.ArrayType) and isinstance(kept, T.ArrayType):
        return fits(found.elementType, kept.elementType)
    return isinstance(found, T.LongType) and isinstance(kept, T.DoubleType)


def record_files(files: DataFrame) -> DataFrame:
    """Each file with ``records``: its objects as variants if it is one JSON array of objects, else NULL."""
    accept_repeated_fields(files.sparkSession)
    records = files.withColumn("records", json_array(strip_bom("content")))
    objects = F.forall("records", lambda r: r.try_cast("map<string,variant>").isNotNull())
    return records.withColumn("records", F.when(objects & (F.size("records") > 0), F.col("records")))


def merged_types(files: DataFrame) -> DataFrame:
    """Each tenant with the merged ``type`` of all its records, from ``record_files``.

    Merging needs no group in one place. Tenants without records are left out only afterwards, as a
    filter on ``records`` would have Spark parse each file again.
    """
    return (files.select("tenant_id", F.explode_outer("records").alias("record")).groupBy("tenant_id")
            .agg(F.schema_of_variant_agg("record").alias("type"), F.count("record").alias("found")).where("found > 0"))


def merged_schemas(files: DataFrame) -> dict[str, T.StructType]:
    """Tenant to the schema of all its records, from ``record_files``."""
    return {r["tenant_id"]: column_type(r["type"]) for r in merged_types(files).collect()}  # one row per customer


def typed_records(schema: T.StructType) -> Column:
    """The records of a file's ``content``, read with these columns."""
    return F.from_json(strip_bom("content"), T.ArrayType(schema), {"allowSingleQuotes": "false"})
