"""Reading the delivery tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERY_TABLES = (
    "tenants", "issues", "commits", "builds", "deployments", "feed_files", "feed_messages",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivery table. Parquet scans prune columns and take pushed filters.

    Timestamps stored without a zone are UTC instants by convention; they are read as
    ``timestamp`` (instant) columns, which the jobs compare with parsed event times.
    """
    return as_instants(spark.read.parquet(table_path(folder, name)))


def as_instants(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns as instants (the session zone is UTC in every job)."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[F.col(f.name).cast("timestamp").alias(f.name)
                       if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
                       for f in df.schema.fields])


@dataclass(frozen=True)
class Feeds:
    """The four feed tables of all tenants, each with a ``tenant_id`` column."""

    issues: DataFrame
    commits: DataFrame
    builds: DataFrame
    deployments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(*(read_table(spark, folder, n) for n in ("issues", "commits", "builds", "deployments")))

    def __getitem__(self, feed: str) -> DataFrame:
        return getattr(self, feed)
