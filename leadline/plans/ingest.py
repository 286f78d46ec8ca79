"""Loading landing files into per-tenant feed tables, and the jobs built on those tables.

A load validates every file against its feed's fields, writes the records of all valid files
in one job partitioned by feed and tenant, and then switches each affected tenant table to its
new data in one metadata change. A bad file fails alone; tables with no valid file keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.operators.lead_time import lead_time_paths
from leadline.schemas import FEED_FIELDS, FEEDS, UNION_FIELDS, UNION_SCHEMA, string_struct
from leadline.sources.catalog import TenantCatalog
from leadline.sources.inferred import fits, merged_schemas, record_files, typed_records, without_void
from leadline.sources.landing import valid_records, validate_files
from leadline.sources.tables import Feeds


def tenant_namespaces(tenants: DataFrame) -> dict[str, str]:
    """Tenant to namespace. The tenant list is a small dimension (one row per customer)."""
    return {r.tenant_id: r.namespace for r in tenants.select("tenant_id", "namespace").collect()}


def table_names(tenants: dict[str, str]) -> dict[tuple[str, str], str]:
    return {(t, f): TenantCatalog.table_name(ns, f) for t, ns in sorted(tenants.items()) for f in FEEDS}


REPORT = "report struct<file_path:string,tenant_id:string,feed:string,status:string,records:bigint>"
REPORTED = "files"  # where a load keeps its report, beside the folders of its feeds


def ingest_feeds(catalog: TenantCatalog, tenants: DataFrame, files: DataFrame) -> DataFrame:
    """Load every landing file into its tenant's feed table and report each file's outcome.

    ``files`` has ``file_path``, ``tenant_id``, ``feed`` and ``content``. Returns one row per
    file: ``file_path, tenant_id, feed, status ('loaded' | 'failed'), records``. A file fails
    alone, also one of a tenant that is not in ``tenants``. Each file is read and parsed once: its
    records and its line of the report are written by the same job, and the report is read back.
    A rerun over the same files gives identical tables.
    """
    namespaces = tenant_namespaces(tenants)
    catalog.check_feed_tables(namespaces)
    known = F.coalesce(F.col("tenant_id").isin(*namespaces), F.lit(False))  # one entry per customer
    loaded = F.col("valid") & known
    checked = validate_files(files.select("file_path", "tenant_id", "feed", "content")).select(
        F.struct("file_path", "tenant_id", "feed", F.when(loaded, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
                 F.when(loaded, F.col("records")).alias("records")).alias("report"),
        F.when(loaded, valid_records("content")).alias("found"))
    # the first row of a file is its line of the report
    rows = checked.select("report", F.posexplode(F.concat(
        F.array(F.lit(None).cast(UNION_SCHEMA)), F.coalesce("found", F.array().cast(T.ArrayType(UNION_SCHEMA))))).alias("n", "r"))
    first = F.col("n") == 0
    folder = catalog.write_feeds(rows.select(
        F.when(first, F.lit(REPORTED)).otherwise(F.col("report.feed")).alias("feed"),
        F.when(first, F.lit("all")).otherwise(F.col("report.tenant_id")).alias("tenant_id"),
        *[F.col(f"r.{c}").alias(c) for c in UNION_FIELDS], F.when(first, F.col("report")).alias("report")))
    catalog.switch_tables(folder, namespaces, {f: string_struct(c) for f, c in FEED_FIELDS.items()})
    written = catalog.read(f"feed string, {REPORT}").load(folder)
    return written.where(F.col("feed") == REPORTED).select("report.*")


LOAD_REPORT = ("tenant_id string, table_name string, status string, reason string, "
               "columns array<struct<name:string,type:string>>")


def load_inferred_feed(catalog: TenantCatalog, tenants: DataFrame, feed: str, files: DataFrame) -> DataFrame:
    """Load a feed whose fields are not declared, and report each tenant's outcome and inferred columns.

    ``files`` has ``tenant_id`` and ``content``. A tenant's first load creates its table from the
    fields and types of all its records. A later load replaces the rows and leaves the columns
    alone; one with a field more or less, or with values that the columns cannot hold, is refused
    and the rows stay. Files that are not an array of objects, and those of unknown tenants, add
    nothing. Tenants whose tables have the same columns are written by one job.
    """
    namespaces = tenant_namespaces(tenants)
    known = record_files(files.where(F.col("tenant_id").isin(*namespaces)).select("tenant_id", "content"))
    report, jobs = [], {}
    for tenant, found in sorted(merged_schemas(known).items()):
        name = TenantCatalog.table_name(namespaces[tenant], feed)
        kept = catalog.scan(name).schema if catalog.exists(name) else without_void(found)
        reason = None
        if sorted(found.names) != sorted(kept.names):
            reason = "other fields"
        elif not fits(found, kept):
            reason = "other types"
        elif len({n.lower() for n in found.names} - {"feed", "tenant_id"}) < len(found.names):
            reason = "reserved or ambiguous names"  # column names ignore case
        else:
            jobs.setdefault(kept.json(), (kept, []))[1].append(tenant)
        report.append((tenant, name, "refused" if reason else "loaded", reason,
                       [(f.name, f.dataType.simpleString()) for f in without_void(found)]))
    # a column, not a filter on the records, for which Spark would parse each file again
    checked = known.withColumn("valid", F.col("records").isNotNull()).drop("records")
    for schema, own in jobs.values():
        rows = checked.where(F.col("tenant_id").isin(*own)).select(
            F.lit(feed).alias("feed"), "tenant_id", F.inline(F.when(F.col("valid"), typed_records(schema))))
        catalog.switch_tables(catalog.write_feeds(rows), namespaces, {feed: schema})
    return catalog.spark.createDataFrame(report, LOAD_REPORT)


def stored_feed_tables(catalog: TenantCatalog) -> DataFrame:
    """Rows and distinct ids of every feed table that holds rows, found from the warehouse alone."""
    tables = catalog.reopen()
    if not tables:
        return catalog.spark.createDataFrame(
            [], "tenant_id string, feed string, table_name string, rows bigint, distinct_ids bigint")
    own_id = F.coalesce(*[F.when(F.col("feed") == feed, F.col(fields[0])) for feed, fields in FEED_FIELDS.items()])
    rows = catalog.scan_many(tables)
    names = catalog.spark.createDataFrame([(*k, n) for k, n in tables.items()], "tenant_id string, feed string, table_name string")
    counts = rows.select("tenant_id", "feed", own_id.alias("id")).groupBy("tenant_id", "feed").agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    return names.join(counts, ["tenant_id", "feed"]).select("tenant_id", "feed", "table_name", "rows", "distinct_ids")


def loaded_pairs(report: DataFrame) -> set[tuple[str, str]]:
    """(tenant, feed) pairs with at least one loaded file (at most tenants x 4)."""
    return {(r.tenant_id, r.feed) for r in
            report.where(F.col("status") == "loaded").select("tenant_id", "feed").distinct().collect()}


def ingest_table_counts(catalog: TenantCatalog, tenants: DataFrame, report: DataFrame) -> DataFrame:
    """Rows of every tenant feed table after a load, read back from the tables, and whether new."""
    spark = catalog.spark
    names = table_names(tenant_namespaces(tenants))
    present = {k: n for k, n in names.items() if catalog.exists(n)}
    new = loaded_pairs(report)
    pairs = spark.createDataFrame(
        [(t, f, "new" if (t, f) in new else "kept") for (t, f) in names], "tenant_id string, feed string, source string")
    if present:
        counts = catalog.scan_many(present).groupBy("tenant_id", "feed").agg(F.count("*").alias("rows"))
        pairs = pairs.join(counts, ["tenant_id", "feed"], "left")
    else:
        pairs = pairs.withColumn("rows", F.lit(None).cast("bigint"))
    return pairs.select("tenant_id", "feed", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "source")


def table_load_summary(catalog: TenantCatalog, tenants: DataFrame, report: DataFrame) -> DataFrame:
    """For each table written from loaded files: records, data files and bytes now holding it."""
    names = table_names(tenant_namespaces(tenants))
    written = {k: n for k, n in names.items() if k in loaded_pairs(report)}
    return catalog.load_summary(written)


def tenant_feeds(catalog: TenantCatalog, namespaces: dict[str, str]) -> Feeds:
    """The four feeds of the given tenants, read from their own tables, with ``tenant_id``."""
    present = {k: n for k, n in table_names(namespaces).items() if catalog.exists(n)}
    return Feeds(**{feed: catalog.scan_many({k: n for k, n in present.items() if k[1] == feed}).select("tenant_id", *FEED_FIELDS[feed])
                    for feed in FEEDS})


def tables_lead_time_paths(catalog: TenantCatalog, tenants: DataFrame) -> DataFrame:
    """The flagship lead time combinations over the tenants' catalog tables."""
    return lead_time_paths(tenant_feeds(catalog, tenant_namespaces(tenants)))


def feeds_to_lead_time(catalog: TenantCatalog, tenants: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """End-to-end batch run: load the landing files, then compute lead time over the tables.

    Returns (load report, lead time combinations read from the written tables).
    """
    report = ingest_feeds(catalog, tenants, files)
    return report, tables_lead_time_paths(catalog, tenants)


def tenant_lead_time_paths(catalog: TenantCatalog, tenant_id: str, namespace: str) -> DataFrame:
    """The flagship combinations of one tenant, read from that tenant's namespace only."""
    paths = lead_time_paths(tenant_feeds(catalog, {tenant_id: namespace}))
    return paths.drop("tenant_id")


def ensure_feed_tables(catalog: TenantCatalog, tenants: DataFrame) -> DataFrame:
    """Make sure every tenant has its four feed tables; report which were created and row counts."""
    spark = catalog.spark
    names = table_names(tenant_namespaces(tenants))
    created = {k: catalog.create_if_absent(n, FEED_FIELDS[k[1]]) for k, n in names.items()}
    flags = spark.createDataFrame([(t, f, n, created[(t, f)]) for (t, f), n in names.items()],
                                  "tenant_id string, feed string, table_name string, created boolean")
    counts = catalog.scan_many(names).groupBy("tenant_id", "feed").agg(F.count("*").alias("rows"))
    return (flags.join(counts, ["tenant_id", "feed"], "left")
            .select("tenant_id", "feed", "table_name", "created",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
