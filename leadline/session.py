"""Session settings the jobs rely on, and the shared scratch folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution re-plans joins at runtime, splits skewed join
# partitions and coalesces small shuffle partitions towards the advisory size, so a generous
# spark.sql.shuffle.partitions (set per cluster) never leaves thousands of tiny tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = "local[*]", app_name: str = "leadline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them.

    ``master=None`` leaves the master to ``spark-submit`` (cluster runs).
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Results render instants in UTC; parsing itself never depends on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only when it is unset (local runs and
    tests) a folder is made here and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="leadline-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's written state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one computed result feeds several outputs that must agree (a report and the
    tables it describes): a lost executor then re-reads the checkpoint instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
