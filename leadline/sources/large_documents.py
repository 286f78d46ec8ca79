"""One JSON document read by many tasks.

A landing file is usually read whole by one task. A document too large for that is cut here at
every ``}``, wherever it stands, and the pieces are read by as many tasks as the file has blocks.
Whether a piece begins within a string, and at which depth, depends on everything before it. Both
follow from running totals, of quotes and of brackets, which are added up within each block and
then over the blocks. A record ends with a ``}`` outside of strings that leads back to the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.functions.messages import STRICT_JSON
from leadline.schemas import UNION_FIELDS, string_struct
from leadline.session import reliable_checkpoint
from leadline.sources.landing import accept_repeated_fields, json_array

BLOCK = ["file_path", "block"]
ARRAY = 1  # depth of what stands in the outer array
RECORDS = 100_000  # records of a file that are put in order together


def _pieces(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The pieces of every file in order, each without the ``}`` that ends it."""
    return (spark.read.option("lineSep", "}").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(folder)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                    # rows of a block are read in order, by one task
                    F.monotonically_increasing_id().alias("place"), F.col("value").alias("text")))


def _before(rows: DataFrame, *totals: str) -> DataFrame:
    """``rows`` with, for each column, the total over all earlier pieces of the file in place of the value's own.

    Only a block's pieces are put in order together; over the blocks, one row each is.
    """
    in_block = Window.partitionBy(*BLOCK).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    over_blocks = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*BLOCK).agg(*[F.sum(t).alias(t) for t in totals]).select(
        *BLOCK, *[F.coalesce(F.sum(t).over(over_blocks), F.lit(0)).alias(f"{t}_blocks") for t in totals])
    return rows.join(blocks, BLOCK).withColumns({
        f"{t}_before": F.coalesce(F.sum(t).over(in_block), F.lit(0)) + F.col(f"{t}_blocks") for t in totals}).drop(
            *[f"{t}_blocks" for t in totals])


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def scan_large_documents(spark: SparkSession, folder: str, pattern: str = "*.json", fields=UNION_FIELDS) -> DataFrame:
    """The rows of ``scan_documents`` for the files of a folder, whatever their size.

    ``file_path``, ``position`` and every field as text, one row per object in the outer array.
    A file that is not one complete JSON array gives no rows. One record must fit in memory.
    """
    accept_repeated_fields(spark)
    plain = F.regexp_replace("text", r"\\.", "")  # without escaped characters, every quote opens or closes a string
    pieces = reliable_checkpoint(_pieces(spark, folder, pattern)).withColumn("quotes", _count(plain, '"'))
    inside = F.col("quotes_before") % 2 == 1
    bare = F.regexp_replace(F.concat(F.when(inside, F.lit('"')).otherwise(F.lit("")), plain), r'"[^"]*("|$)', "")
    ends_outside = (F.col("quotes_before") + F.col("quotes")) % 2 == 0
    deep = _before(pieces, "quotes").withColumn("deeper", _count(bare, "{[") - _count(bare, "]}") - ends_outside.cast("int"))
    ended = _before(deep, "deeper").withColumn(
        "ends", (ends_outside & (F.col("deeper_before") + F.col("deeper") == ARRAY)).cast("int"))
    numbered = _before(reliable_checkpoint(ended.select(*BLOCK, "place", "text", "ends")), "ends")
    # the pieces of a record, in order; what stands between it and the record before belongs to it
    records = (numbered.groupBy("file_path", F.col("ends_before").alias("record"))
               .agg(F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("pieces"), F.max("ends").alias("ends"))
               .withColumn("text", F.array_join(F.transform("pieces", lambda p: p["text"]), "}")))
    first, last = F.col("record") == 0, F.col("ends") == 0  # the last one holds the end of the array, and maybe more elements
    only_end = last & ~first & F.col("text").rlike(r"^\s*\]\s*$")
    opened = F.when(first, F.col("text").rlike(r"^\x{FEFF}?\s*\[")).otherwise(only_end | F.col("text").rlike(r"^\s*,"))
    inner = F.regexp_replace("text", r"^\x{FEFF}?\s*[\[,]", "")
    inner = F.when(only_end, F.lit("")).when(last, F.regexp_replace(inner, r"\]\s*$", "")).otherwise(F.concat(inner, F.lit("}")))
    records = records.select("file_path", "record", last.alias("last"), F.concat(F.lit("["), inner, F.lit("]")).alias("array"),
                             (opened & (~last | F.col("text").rlike(r"\]\s*$"))).alias("framed"), (only_end | first).alias("may_be_empty"))
    size = F.size(json_array(F.col("array")))
    records = reliable_checkpoint(records.select(
        "file_path", "record", "last", "array", F.coalesce(size, F.lit(0)).alias("elements"), F.floor(F.col("record") / RECORDS).alias("block"),
        F.col("record").alias("place"), F.coalesce(F.col("framed") & ((size > 0) | ((size == 0) & F.col("may_be_empty"))), F.lit(False)).alias("sound")))
    complete = records.groupBy("file_path").agg(F.bool_and("sound").alias("sound"), F.count_if("last").alias("ends")).where("sound AND ends = 1")
    placed = _before(records, "elements").join(complete.select("file_path"), "file_path")
    struct = T.ArrayType(T.StringType())
    found = placed.select("file_path", "elements_before", F.posexplode(F.from_json("array", struct, STRICT_JSON)).alias("k", "t"))
    return (found.where(F.col("t").rlike(r"^\s*\{")).select(
        "file_path", (F.col("elements_before") + F.col("k")).cast("bigint").alias("position"),
        F.from_json("t", string_struct(fields), STRICT_JSON).alias("m")).select("file_path", "position", *[F.col(f"m.{f}").alias(f) for f in fields]))
