"""Jobs over landing files (the ``feed_files`` table: one row per delivered file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.session import scratch_folder, use_utc
from leadline.sources import landing
from leadline.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "feed_files")


def write_checked_files(files: DataFrame, folder: str) -> None:
    """Write all files once: valid ones unchanged, failed ones with their reason, in folders of their own."""
    landing.validate_files(files).write.partitionBy("valid").parquet(folder)


def feed_file_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every landing file, whether it can load, and the first reason it cannot."""
    out = out or scratch_folder(spark, "landing-check")
    files = _files(spark, folder)
    write_checked_files(files, out)
    return (spark.read.schema(files.schema.add("reason", "string").add("valid", "boolean")).parquet(out)
            .select("file_path", "tenant_id", "feed", "valid", "reason"))


def feed_document_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object of every landing file that is one JSON array, all feed fields as text."""
    return landing.scan_documents(_files(spark, folder))


def feed_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types derived from each landing file's records."""
    return landing.infer_file_schemas(_files(spark, folder))


def duplicate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files delivered more than once with identical content."""
    return landing.duplicate_landing_files(_files(spark, folder))
