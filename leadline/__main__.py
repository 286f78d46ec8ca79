"""Run a batch job from the command line and write its result as Parquet.

    python -m leadline lead_time_paths --tables /data/delivery --out /data/out/lead_time_paths
    python -m leadline --list

The live per-issue lead time runs until stopped (or, with ``--once``, over what is available):

    python -m leadline stream_lead_time --kafka-servers broker:9092 --topic delivery-events \
        --changelog /shared/lead_time_log --checkpoint /shared/checkpoints/lead_time

Landing files are loaded into tenant tables, which a later run reads from the warehouse alone:

    python -m leadline ingest_feeds --landing /landing --tables /data/delivery --warehouse /warehouse --out /data/out/report
    python -m leadline stored_lead_time --tables /data/delivery --warehouse /warehouse --out /data/out/lead_time

``--tables`` is the folder holding one Parquet dataset per table (``issues.parquet``, ...).
"""

from __future__ import annotations

import argparse
import re
import sys

from pyspark.sql import functions as F

from leadline.plans import batch, ingest, landing, topic, views
from leadline.sources.catalog import TenantCatalog
from leadline.sources.landing import read_landing_folder, tag_landing_files
from leadline.sources.tables import read_table

JOBS = {
    **{name: getattr(batch, name) for name in (
        "lead_time_paths", "lead_time_by_issue", "lead_time_by_issue_attributed", "issue_commit_join",
        "commit_build_join", "issue_deployment_join", "lead_time_percentiles", "tenant_lead_time_summary",
        "monthly_lead_time_trend", "slowest_issues_per_tenant", "lead_time_fanout", "incomplete_issues",
        "negative_lead_times", "stage_durations", "result_preview", "feed_duplicate_rows", "orphan_references",
        "issue_key_variants", "cross_tenant_keys", "issue_created_twice", "time_text_quality", "parse_event_time",
        "table_row_count", "distinct_issue_estimate", "build_failure_model", "lead_time_forecast",
        "deployment_frequency", "build_outcomes", "stage_breakdown", "change_lead_time", "time_to_restore",
        "delivery_scorecard", "issue_backlog_by_day", "review_wait", "tenant_sla_breaches", "lead_time_path_percentiles",
        "flaky_commits", "build_load_peaks", "undelivered_share_by_age", "delivery_routes")},
    **{name: getattr(topic, name) for name in (
        "payload_decode", "mixed_event_parse", "bad_message_quarantine", "message_redeliveries",
        "topic_offset_ranges", "late_messages", "topic_replay_from_time", "restated_monthly_lead_time")},
    **{name: getattr(landing, name) for name in (
        "feed_file_validation", "feed_document_scan", "feed_schema_inference", "duplicate_landing_files")},
    "lead_time_sql": views.lead_time_sql,
}


def _ingest(spark, args):
    """Load all landing files into the tenants' tables; one row per file tells how it went."""
    files = tag_landing_files(read_landing_folder(spark, args.landing))
    return ingest.ingest_feeds(TenantCatalog(spark, args.warehouse, args.table_format), read_table(spark, args.tables, "tenants"), files)


def _stored_lead_time(spark, args):
    """Lead time combinations over the tenant tables that earlier loads left in the warehouse."""
    catalog = TenantCatalog(spark, args.warehouse, args.table_format)
    catalog.reopen()
    return ingest.tables_lead_time_paths(catalog, read_table(spark, args.tables, "tenants"))


def _inferred(spark, args):
    """Load a feed whose fields are not declared, from files in ``<landing>/<tenant>/<feed>/...``."""
    files = read_landing_folder(spark, args.landing)
    tenant = F.regexp_extract("file_path", rf"/([^/]+)/{re.escape(args.feed)}/[^/]+", 1)
    return ingest.load_inferred_feed(TenantCatalog(spark, args.warehouse, args.table_format), read_table(spark, args.tables, "tenants"), args.feed,
                                     files.select(tenant.alias("tenant_id"), "content"))


WAREHOUSE_JOBS = {"ingest_feeds": _ingest, "ingest_inferred_feed": _inferred, "stored_lead_time": _stored_lead_time}


def _kafka_extra(args) -> dict[str, str]:
    lines = list(args.kafka_option)
    if args.kafka_credentials:
        with open(args.kafka_credentials, encoding="utf-8") as f:
            lines += [line.strip() for line in f if "=" in line]
    return dict(line.split("=", 1) for line in lines)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m leadline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted([*JOBS, *WAREHOUSE_JOBS, "stream_lead_time"]), help="job to run")
    parser.add_argument("--tables", help="folder with one Parquet dataset per table")
    parser.add_argument("--out", help="folder to write the result to (Parquet, replaced)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--warehouse", help="folder of the tenant tables (ingest_feeds, stored_lead_time)")
    parser.add_argument("--table-format", default="parquet", help="file format of the tenant tables (parquet, orc)")
    parser.add_argument("--landing", help="folder of landing files (ingest_feeds, ingest_inferred_feed)")
    parser.add_argument("--feed", help="name of the feed and of its tables (ingest_inferred_feed)")
    live = parser.add_argument_group("stream_lead_time")
    live.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    live.add_argument("--topic", help="Kafka topic")
    live.add_argument("--starting-offsets", default="latest", help="first run only: latest or earliest")
    live.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE",
                      help="further option of the Kafka source, such as kafka.security.protocol=SASL_SSL")
    live.add_argument("--kafka-credentials", metavar="FILE",
                      help="file of NAME=VALUE lines with options that do not belong on a command line")
    live.add_argument("--segments", help="folder of topic segment files (instead of Kafka)")
    live.add_argument("--changelog", help="folder of the per-batch change log")
    live.add_argument("--checkpoint", help="checkpoint folder (shared storage)")
    live.add_argument("--watch", type=int, metavar="ROWS",
                      help="print up to ROWS updated issues per micro-batch, and keep figures of the messages beside the change log")
    live.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)
    if args.job == "stream_lead_time":
        return run_live(parser, args)
    if args.list or not args.job:
        print("\n".join(f"{n}: {(JOBS[n].__doc__ or '').strip().splitlines()[0] if JOBS[n].__doc__ else ''}"
                        for n in sorted(JOBS)))
        return 0
    if not args.tables or not args.out:
        parser.error("--tables and --out are required to run a job")
    from leadline.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    if args.job in WAREHOUSE_JOBS:
        needs = ["warehouse", *["landing"] * args.job.startswith("ingest"), *["feed"] * (args.job == "ingest_inferred_feed")]
        if any(getattr(args, name) is None for name in needs):
            parser.error(f"{args.job} needs --{' and --'.join(needs)}")
        WAREHOUSE_JOBS[args.job](spark, args).write.mode("overwrite").parquet(args.out)
        return 0
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


def run_live(parser: argparse.ArgumentParser, args) -> int:
    """Start the live lead time job and wait for it."""
    if not args.changelog or not args.checkpoint or not (args.segments or (args.kafka_servers and args.topic)):
        parser.error("stream_lead_time needs --changelog, --checkpoint and --segments or --kafka-servers/--topic")
    from leadline.session import build_session
    from leadline.streaming import lead_time as live
    from leadline.streaming.monitor import start_watched_lead_time
    from leadline.streaming.sources import kafka_options, kafka_topic_stream, segment_topic_stream
    spark = build_session(args.master) if args.master else build_session()
    live.use_rocksdb_state(spark)
    records = (segment_topic_stream(spark, args.segments) if args.segments else
               kafka_topic_stream(spark, kafka_options(args.kafka_servers, args.topic,
                                                       starting_offsets=args.starting_offsets, extra=_kafka_extra(args))))
    trigger = {"availableNow": True} if args.once else None
    if args.watch:
        query = start_watched_lead_time(records, args.changelog, args.checkpoint, trigger, show=args.watch)
    else:
        query = live.start_lead_time(records, args.changelog, args.checkpoint, trigger)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
