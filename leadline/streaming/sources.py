"""Streaming sources: the event topic (Kafka, or a folder of topic segment files) and feed tables.

Kafka is the production source. Every option of the connection (servers, topic, starting
offsets, security) is a parameter; nothing is hard-coded. When the connector is not on the
classpath, the same records can be delivered as Parquet segment files with the Kafka record
columns, which is also how the jobs are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.schemas import TOPIC_SCHEMA, string_struct


def kafka_options(servers: str, topic: str, *, starting_offsets: str = "latest",
                  security_protocol: str | None = None, sasl_mechanism: str | None = None,
                  username: str | None = None, password: str | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    ``starting_offsets`` applies only to a query's first run; later runs resume from the
    checkpoint. Credentials are passed in, never stored here.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        opts["kafka.sasl.mechanism"] = sasl_mechanism
    if username is not None:
        module = ("org.apache.kafka.common.security.scram.ScramLoginModule"
                  if sasl_mechanism and sasl_mechanism.upper().startswith("SCRAM")
                  else "org.apache.kafka.common.security.plain.PlainLoginModule")
        opts["kafka.sasl.jaas.config"] = f'{module} required username="{username}" password="{password or ""}";'
    opts.update(extra or {})
    return opts


def kafka_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic as a stream of Kafka records (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def segment_topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Topic records delivered as Parquet segment files landing in ``folder``.

    Each file is taken once; the checkpoint remembers which were processed.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def feed_table_stream(spark: SparkSession, folder: str, columns, files_per_batch: int | None = None) -> DataFrame:
    """A feed table (string columns) read as a stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(string_struct(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
