"""Operators over topic records (Kafka-shaped rows: key, value, topic, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadline.functions.messages import decode_payload, json_keys, parse_union, union_columns
from leadline.functions.time import lead_hours, parse_event_time, utc_month
from leadline.schemas import UNION_FIELDS

# Offsets per block when scanning a partition in order; blocks bound the rows one task sorts.
OFFSET_BLOCK = 1 << 20


def payload_decode(messages: DataFrame) -> DataFrame:
    """Each record's message text (invalid UTF-8 replaced by U+FFFD), keeping only its position."""
    return messages.select("partition", "offset", decode_payload("value").alias("raw_json"))


def mixed_event_parse(messages: DataFrame) -> DataFrame:
    """Every message parsed against the union of the four feed schemas, without knowing its kind."""
    parsed = messages.select("partition", "offset", parse_union(decode_payload("value")).alias("m"))
    return parsed.select("partition", "offset", *union_columns("m"))


def parsed_messages(messages: DataFrame, *extra: str) -> DataFrame:
    """Position, any extra record columns, and the 15 parsed feed fields."""
    parsed = messages.select("partition", "offset", *extra, parse_union(decode_payload("value")).alias("m"))
    return parsed.select("partition", "offset", *extra, *union_columns("m"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Position, decoded text, parsed event and the reason why a message carries no usable event.

    'null': no value. 'not_json': the text is not one complete JSON object (empty, arrays,
    cut-off text, a leading byte-order mark), by the parse that also gives the event. 'no_fields':
    an object naming none of the 15 feed fields (names compare exactly). NULL: usable.
    """
    read = messages.select("partition", "offset", "value", decode_payload("value").alias("raw_text"))
    read = read.withColumn("m", parse_union("raw_text"))
    names = F.array(*[F.lit(f) for f in UNION_FIELDS])
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.col("m").isNull(), F.lit("not_json"))
              .when(~F.arrays_overlap(json_keys("raw_text"), names), F.lit("no_fields")))
    return read.select("partition", "offset", "raw_text", "m", reason.alias("reason"))


def write_quarantine(messages: DataFrame, folder: str) -> None:
    """Write all messages once, usable events and quarantined records in folders of their own.

    ``usable=true`` holds the parsed events, ``usable=false`` the bad records with reason and text.
    """
    classified = classify_messages(messages)
    usable = F.col("reason").isNull()
    (classified.select("partition", "offset", "reason", F.when(~usable, F.col("raw_text")).alias("raw_text"),
                       *union_columns("m"), usable.alias("usable"))
     .write.partitionBy("usable").parquet(folder))


def usable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed events that ``write_quarantine`` stored."""
    return _stored(spark, folder, True).select("partition", "offset", *UNION_FIELDS)


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The bad records that ``write_quarantine`` stored, with the reason."""
    return _stored(spark, folder, False).select("partition", "offset", "reason", "raw_text")


def _stored(spark: SparkSession, folder: str, usable: bool) -> DataFrame:
    fields = ", ".join(f"{f} string" for f in UNION_FIELDS)
    schema = f"partition int, offset long, reason string, raw_text string, {fields}, usable boolean"
    return spark.read.schema(schema).parquet(folder).where(F.col("usable") == usable)


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Payloads seen in two or more records: copies, distinct positions, first and last send time.

    Payloads are counted by digest and length, so they cross the network only where repeated.
    """
    keyed = messages.where(F.col("value").isNotNull()).withColumn(
        "digest", F.struct(F.sha2("value", 256).alias("sha"), F.octet_length("value").alias("size")))
    repeated = (keyed.groupBy("digest")
                .agg(F.count("*").alias("copies"), F.count_distinct("partition", "offset").alias("positions"),
                     F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                     # the first record's place says which one to fetch the payload from
                     F.min(F.struct("topic", "partition", "offset")).alias("place"))
                .where(F.col("copies") >= 2))
    payload = keyed.select("digest", "value", F.struct("topic", "partition", "offset").alias("place"))
    return (repeated.join(payload, ["digest", "place"]).dropDuplicates(["digest"])
            .select("value", "copies", "positions", "first_timestamp", "last_timestamp"))


def topic_offset_ranges(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: offset and time range, records, distinct offsets, out-of-order rows.

    A row is out of order when an earlier offset of its partition was sent later. A Kafka
    partition can hold billions of records, so rows are not sorted per partition: offsets are
    cut into blocks, each block is scanned in order by its own task, and the latest send time
    of all earlier blocks comes from a small per-block aggregate.
    """
    tp = ["topic", "partition"]
    m = messages.select(*tp, "offset", "timestamp").withColumn("block", F.floor(F.col("offset") / block))
    in_block = Window.partitionBy(*tp, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("prev_in_block", F.max("timestamp").over(in_block))
    block_max = m.groupBy(*tp, "block").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy(*tp).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.withColumn("prev_blocks", F.max("block_max").over(before)).drop("block_max")
    m = m.join(block_max, [*tp, "block"], "left")
    late = F.col("timestamp") < F.greatest(F.col("prev_in_block"), F.col("prev_blocks"))
    return m.groupBy(*tp).agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count("*").alias("records"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(late, True)).alias("out_of_order"))


def late_messages(messages: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Records sent more than ``max_delay_hours`` after the event they carry."""
    p = parsed_messages(messages, "timestamp").withColumn("event_time", event_time_col())
    delay_us = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return (p.where(F.col("event_time").isNotNull() & (delay_us > int(max_delay_hours * 3_600_000_000)))
            .select("partition", "offset", "event_time", "timestamp",
                    (delay_us / 3_600_000_000.0).alias("delay_hours")))


def event_time_col() -> F.Column:
    return F.coalesce(*[parse_event_time(c) for c in
                        ("issue_created_time", "commit_time", "build_end_time", "deploy_end_time")])


def replay_from_time(messages: DataFrame, start) -> DataFrame:
    """Records of each partition from the first offset sent at or after ``start`` onwards.

    The per-partition start offsets form a table with one row per topic partition: its size is
    set by the topic's partition count, not by the data, so it is broadcast and the records are
    filtered where they are read, without a shuffle.
    """
    tp = ["topic", "partition"]
    start = start if isinstance(start, F.Column) else F.lit(start).cast("timestamp")
    starts = (messages.where(F.col("timestamp") >= start)
              .groupBy(*tp).agg(F.min("offset").alias("_start")))
    out = messages.join(F.broadcast(starts), tp, "inner").where(F.col("offset") >= F.col("_start"))
    return out.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def restated_monthly_lead_time(messages: DataFrame) -> DataFrame:
    """Issues and mean lead time of each month of deployment: as known when the month ended, and now.

    What an issue's messages said only changes in months with a message of it, so its state is kept
    per month of sending, and holds until the next one.
    """
    sent = parsed_messages(messages, "timestamp").where(F.col("issue_id").isNotNull()).select(
        "issue_id", utc_month("timestamp").alias("sent"), parse_event_time("issue_created_time").alias("created"),
        parse_event_time("deploy_end_time").alias("deployed"))
    so_far = Window.partitionBy("issue_id").orderBy("sent")
    known = (sent.groupBy("issue_id", "sent").agg(F.min("created").alias("created"), F.max("deployed").alias("deployed"))
             .select("sent", F.lead("sent").over(so_far).alias("next_sent"), F.min("created").over(so_far).alias("created"),
                     F.max("deployed").over(so_far).alias("deployed"))
             .select("sent", "next_sent", utc_month("deployed").alias("month"), lead_hours("created", "deployed").alias("hours"))
             .where(F.col("hours").isNotNull()))
    now = F.col("next_sent").isNull()
    then = (F.col("month") >= F.col("sent")) & (now | (F.col("month") < F.col("next_sent")))
    return known.where(now | then).groupBy("month").agg(
        F.count_if(then).alias("issues_then"), F.avg(F.when(then, F.col("hours"))).alias("mean_hours_then"),
        F.count_if(now).alias("issues_now"), F.avg(F.when(now, F.col("hours"))).alias("mean_hours_now"))
