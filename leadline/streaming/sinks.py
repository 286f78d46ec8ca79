"""Update-mode results kept as a change log, and reading back each key's newest row.

Update mode emits, after every micro-batch, the current row of each key the batch touched.
File sinks accept only append, so each micro-batch is written by ``foreachBatch`` into its own
``batch_id=N`` folder, overwriting it: a retried batch replaces its own entry instead of adding
another, which makes the log exactly-once together with the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ChangelogWriter:
    """``foreachBatch`` function that stores each micro-batch's rows under its batch number.

    ``files`` caps the files per batch (the touched rows are redistributed into that many),
    instead of one file per state partition, which on a large cluster would leave many small
    files per micro-batch.
    """

    def __init__(self, path: str, files: int | None = None):
        self.path = path.rstrip("/")
        self.files = files

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = batch.repartition(self.files) if self.files else batch
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


class PartedWriter:
    """``foreachBatch`` function that stores each micro-batch in one folder per value of a column.

    Every value has a folder of its own, ``<column>=<value>``, with a part for each micro-batch; a
    retried batch replaces its own parts. Up to ``show`` rows with the value ``shown`` are also
    printed, with the columns ``shown_columns``.
    """

    def __init__(self, path: str, column: str, show: int = 0, shown: str = "", shown_columns: tuple[str, ...] = ()):
        self.path, self.column = path, column
        self.show, self.shown, self.shown_columns = show, shown, shown_columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.show:
            batch.persist()
        (batch.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(self.column, "batch_id").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))
        if self.show:
            print(f"Batch {batch_id}")
            batch.where(F.col(self.column) == self.shown).select(*self.shown_columns).show(self.show)
            batch.unpersist()


def read_changelog(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the highest batch number (NULL keys form one group).

    Rows are dealt out by key before they are sorted for ``max_by``: what a task then holds is set by
    the size of a shuffle partition, not by that of the log's files. A key has one row per batch at most.
    """
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def finished(spark, path: str, name: str) -> list[int]:
    """Numbers N of the folders ``<name>=N`` under a path whose write was completed, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found)


def committed_batches(spark, checkpoint: str) -> list[int]:
    """Numbers of the micro-batches that the query with this checkpoint has finished, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/commits")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(int(f.getPath().getName()) for f in found if f.getPath().getName().isdigit())


def compact_changelog(spark, path: str, snapshots: str, keys: list[str], checkpoint: str | None = None) -> int | None:
    """Fold the change log up to its newest complete batch into a snapshot; returns that batch.

    A long-running job adds a folder per micro-batch, so reading each key's newest row reads
    ever more data. A snapshot ``upto=N`` holds each key's newest row over batches up to N
    (and the previous snapshot); :func:`latest_rows_compacted` then reads only the newest
    snapshot and later batches. A batch that is still being written, or whose write broke off and
    will be retried, is left for the next time. Snapshots are written to new folders and never
    changed, so a compaction can run beside the live job and be retried.

    The folders of a ``PartedWriter``, such as that of one feed table, do not show which of their
    batches are complete; for them, name the job's ``checkpoint``.
    """
    batches = committed_batches(spark, checkpoint) if checkpoint else finished(spark, path, "batch_id")
    if not batches:
        return None
    current = latest_rows_compacted(spark, path, snapshots, keys, upto=batches[-1])
    current.write.mode("overwrite").parquet(f"{snapshots.rstrip('/')}/upto={batches[-1]}")
    return batches[-1]


def latest_rows_compacted(spark, path: str, snapshots: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Each key's newest row from the newest complete snapshot plus the batches logged after it."""
    log = read_changelog(spark, path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    ready = [n for n in finished(spark, snapshots, "upto") if upto is None or n <= upto]
    if not ready:
        return latest_rows(log, keys)
    snap = spark.read.parquet(f"{snapshots.rstrip('/')}/upto={ready[-1]}")
    later = log.where(F.col("batch_id") > ready[-1])
    values = [c for c in snap.columns if c not in keys]
    merged = snap.select(*keys, *values, F.lit(ready[-1]).cast(log.schema["batch_id"].dataType).alias("batch_id"))
    return latest_rows(merged.unionByName(later.select(*keys, *values, "batch_id")), keys)
