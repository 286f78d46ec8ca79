"""Data quality checks over the feed tables: duplicates, orphans, key variants, time texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import trimmed
from leadline.functions.time import epoch_seconds, instant_of_parts, parse_event_time, time_parts
from leadline.operators.joins import COMMIT_KEY, ISSUE_KEY
from leadline.operators.skew import find_hot_keys, salted_join
from leadline.schemas import FEEDS, TIME_COLUMNS
from leadline.sources.tables import Feeds


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_duplicate_rows(feeds: Feeds) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) that occur two or more times."""
    out = []
    for name in FEEDS:
        t = feeds[name]
        dup = t.groupBy(*t.columns).count().where(F.col("count") >= 2)
        out.append(dup.select(F.lit(name).alias("table_name"), "tenant_id",
                              F.col(t.columns[0]).alias("row_id"), F.col("count").alias("copies")))
    return union_all(out)


def orphan_references(feeds: Feeds, salted: bool = True, share: float | None = None) -> DataFrame:
    """Rows whose reference matches nothing in the tenant: commits/deployments to unknown issues,
    builds to unknown commits.

    Anti joins against distinct key sets; repeats are kept. A reference held by a large share
    of rows (the chore issue) is salted, so its rows are checked by many tasks.
    """
    issue_keys = feeds.issues.where(F.col("issue_id").isNotNull()).select(*ISSUE_KEY).distinct()
    commit_keys = feeds.commits.where(F.col("commit_id").isNotNull()).select(*COMMIT_KEY).distinct()
    commits = feeds.commits.where(F.col("issue_id").isNotNull())
    deploys = feeds.deployments.where(F.col("issue_id").isNotNull())
    builds = feeds.builds.where(F.col("commit_id").isNotNull())
    sides = {"commits": (commits, ISSUE_KEY), "deployments": (deploys, ISSUE_KEY), "builds": (builds, COMMIT_KEY)}
    hot = find_hot_keys(sides, share) if salted else {k: [] for k in sides}
    c = (salted_join(commits, issue_keys, ISSUE_KEY, hot["commits"], how="left_anti")
         .select("tenant_id", F.lit("commit_issue").alias("kind"), F.col("commit_id").alias("row_id"),
                 F.col("issue_id").alias("reference")))
    d = (salted_join(deploys, issue_keys, ISSUE_KEY, hot["deployments"], how="left_anti")
         .select("tenant_id", F.lit("deployment_issue").alias("kind"), F.col("deployment_id").alias("row_id"),
                 F.col("issue_id").alias("reference")))
    b = (salted_join(builds, commit_keys, COMMIT_KEY, hot["builds"], how="left_anti")
         .select("tenant_id", F.lit("build_commit").alias("kind"), F.col("build_id").alias("row_id"),
                 F.col("commit_id").alias("reference")))
    return union_all([c, d, b])


def issue_key_rows(feeds: Feeds) -> DataFrame:
    """(tenant_id, issue_id) of every issues, commits and deployments row with a key."""
    return union_all([feeds[n].where(F.col("issue_id").isNotNull()).select(*ISSUE_KEY)
                      for n in ("issues", "commits", "deployments")])


def normalized_key(c) -> F.Column:
    """A key as people read it: surrounding white space removed, letters upper-cased."""
    return F.upper(trimmed(c))


def issue_key_variants(feeds: Feeds) -> DataFrame:
    """Keys written several ways (case, surrounding spaces) that exact matching splits apart.

    Rows are first counted per raw key, so the lists hold only distinct variants.
    """
    per_raw = issue_key_rows(feeds).groupBy(*ISSUE_KEY).agg(F.count("*").alias("n"))
    grouped = (per_raw.withColumn("norm_key", normalized_key("issue_id"))
               .groupBy("tenant_id", "norm_key")
               .agg(F.count("*").alias("k"), F.sort_array(F.collect_list("issue_id")).alias("variants"),
                    F.sum("n").alias("rows")))
    return grouped.where(F.col("k") >= 2).select("tenant_id", "norm_key", "variants", "rows")


def cross_tenant_keys(issues: DataFrame) -> DataFrame:
    """Issue keys used by two or more tenants, with the sorted tenant list."""
    pairs = issues.where(F.col("issue_id").isNotNull()).select("issue_id", "tenant_id").distinct()
    g = pairs.groupBy("issue_id").agg(F.sort_array(F.collect_list("tenant_id")).alias("tenants"))
    g = g.withColumn("tenant_count", F.size("tenants").cast("bigint"))
    return g.where(F.col("tenant_count") >= 2)


def issue_created_twice(issues: DataFrame) -> DataFrame:
    """Issues recorded with two or more distinct creation instants."""
    created = parse_event_time("issue_created_time")
    g = (issues.where(F.col("issue_id").isNotNull()).groupBy(*ISSUE_KEY)
         .agg(F.min(created).alias("first_created"), F.max(created).alias("last_created"),
              F.count("*").alias("rows")))
    return g.where(F.col("first_created") < F.col("last_created"))


def time_text_quality(feeds: Feeds) -> DataFrame:
    """Per time column: rows, NULLs, unreadable texts, zoned and fractional readable texts.

    Each text is matched once (its parts are a column that all figures come from), and one
    aggregation pass per table covers all of that table's time columns.
    """
    out = []
    for table in FEEDS:
        cols = [c for t, c in TIME_COLUMNS if t == table]
        t = feeds[table].select(*cols)
        t = t.withColumns({f"{c}__parts": time_parts(c) for c in cols})
        t = t.withColumns({f"{c}__ts": instant_of_parts(f"{c}__parts") for c in cols})
        aggs = [F.count("*").alias("rows")]
        for c in cols:
            ts = F.col(f"{c}__ts")
            aggs += [
                F.count(F.when(F.col(c).isNull(), True)).alias(f"{c}__nulls"),
                F.count(F.when(F.col(c).isNotNull() & ts.isNull(), True)).alias(f"{c}__unreadable"),
                F.count(F.when(ts.isNotNull() & (F.col(f"{c}__parts")[7] != ""), True)).alias(f"{c}__zoned"),
                F.count(F.when(ts.isNotNull() & (F.col(f"{c}__parts")[6] != ""), True)).alias(f"{c}__fractional"),
            ]
        row = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "rows",
                                 *[F.col(f"{c}__{m}").alias(m) for m in ("nulls", "unreadable", "zoned", "fractional")])
                        for c in cols])
        out.append(t.agg(*aggs).select(F.inline(row)))
    return union_all(out)


def time_texts(feeds: Feeds) -> DataFrame:
    """Every distinct non-NULL time text of the feed tables."""
    return union_all([feeds[t].where(F.col(c).isNotNull()).select(F.col(c).alias("text"))
                      for t, c in TIME_COLUMNS]).distinct()


def parse_time_texts(texts: DataFrame) -> DataFrame:
    """Each text read as an instant and as whole epoch seconds (NULL when unreadable)."""
    ts = parse_event_time("text")
    return texts.select("text", ts.alias("ts"), epoch_seconds(ts).alias("epoch_seconds"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, repeats and all-NULL rows included, in one job."""
    return union_all([df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
                      for n, df in tables.items()])


def distinct_issue_estimate(feeds: Feeds, tenants: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct issue keys each tenant's feeds mention (HyperLogLog++ sketch).

    The sketch merges partial aggregates, so memory per tenant is fixed however large it is.
    """
    est = issue_key_rows(feeds).groupBy("tenant_id").agg(F.approx_count_distinct("issue_id", rsd).alias("e"))
    return (tenants.select("tenant_id").join(est, "tenant_id", "left")
            .select("tenant_id", F.coalesce(F.col("e"), F.lit(0)).cast("double").alias("issues_estimate")))
