"""Tables stored for joining: dealt into buckets by their join key, with statistics for the planner.

Two tables with the same number of buckets on the same key join bucket by bucket, without moving a
row. This pays where the same join is asked for again and again. A bucket is one task's work, so it
suits keys that no small number of rows share, such as commits and builds by ``commit_id``; issues
that very many commits name are better joined with the salted joins of the operators.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def store_bucketed(rows: DataFrame, name: str, keys: list[str], folder: str, buckets: int) -> None:
    """Create the table ``name`` in a new folder, one sorted file per bucket, and collect its statistics.

    Choose ``buckets`` so that one is some hundred megabytes, and alike for tables that are to be joined.
    """
    (rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", folder).format("parquet").saveAsTable(name))
    collect_statistics(rows.sparkSession, name)


def join_stored(spark: SparkSession, left: str, right: str, keys: list[str]) -> DataFrame:
    """Inner join of two tables stored in the same buckets on ``keys``. Nothing is shuffled; NULL keys never match."""
    return spark.table(left).hint("merge").join(spark.table(right), keys)


def collect_statistics(spark: SparkSession, name: str) -> None:
    """Row count, size and column statistics of a table, which the planner orders joins by. Collect them again after a load."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


@contextmanager
def joins_by_statistics(spark: SparkSession) -> Iterator[None]:
    """Queries planned within join their tables in the order that the statistics favour, not as written."""
    settings = ("spark.sql.cbo.enabled", "spark.sql.cbo.joinReorder.enabled")
    old = {key: spark.conf.get(key) for key in settings}
    for key in settings:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
