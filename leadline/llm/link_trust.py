"""Judging urls by rules and, where none fits, by the links between hosts.

Trust spreads from hosts with allowed pages along links: who is linked from a trusted host is
likelier good. Distrust spreads from hosts with blocked pages against the links: who links to a
bad host is likelier bad. Both are personalised PageRanks over the same host graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.session import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
STEPS = 4  # between two looks at how much the ranks still change
TOLERANCE = 1e-6  # largest change of a host's rank over these steps, as a share of it, that ends them

# (rule, verdict); a rule is a host, which also stands for its subdomains, and the start of a path
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: links from pages of ``host`` to other hosts; weights of a source add up to 1."""
    linked = F.regexp_extract_all("html", F.lit(r"""(?i)(?:https?:|=["'])//([^/?#"'<>\s\\]+)"""), F.lit(1))
    counts = (pages.where("host != ''").select(F.col("host").alias("source"), F.explode(F.array_distinct(linked)).alias("target"))
              .withColumn("target", F.translate("target", UPPER, LOWER)).where("source != target")
              .groupBy("source", "target").agg(F.count("*").alias("n")))
    return (counts.join(counts.groupBy("source").agg(F.sum("n").alias("total")), "source")
            .select("source", "target", (F.col("n") / F.col("total")).alias("weight")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of ``(kind, host, mass)`` seeds over ``(kind, source, target, weight)`` links."""
    rank, change = seeds, 1.0
    while change > TOLERANCE:  # a host that was just reached changes by its whole rank
        before = rank
        for _ in range(STEPS):
            passed = (rank.withColumnRenamed("host", "source").join(links, ["kind", "source"])
                      .select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("weight") * DAMPING).alias("mass")))
            rank = (passed.union(seeds.select("kind", "host", F.col("mass") * (1 - DAMPING)))
                    .groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
        rank = reliable_checkpoint(rank)
        both = rank.select("kind", "host", "mass", F.lit(0.0).alias("old")).union(
            before.select("kind", "host", F.lit(0.0), "mass"))
        change = (both.groupBy("kind", "host").agg(F.sum("mass").alias("mass"), F.sum("old").alias("old"))
                  .agg(F.max(F.try_divide(F.abs(F.col("mass") - F.col("old")), "mass"))).first()[0]) or 0.0
    return rank


def judged_urls(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                rules: Sequence[tuple[str, str]] = URL_RULES) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest rule that fits decides. Where none does, the host is blocked if its distrust is
    larger than its trust, and allowed otherwise, also where nothing is known of it. A host
    starts with as much trust and distrust as it has shares of allowed and blocked pages. Urls
    that are NULL or have no ``://`` have an empty host and path. Repeated rows come back and count
    each time, and NULL pages have no links.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    ruled = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = [F.avg(F.when(F.col("found.verdict") == v, 1.0).otherwise(0.0)).alias(k)
             for k, v in (("trust", "allow"), ("distrust", "block"))]
    seeds = reliable_checkpoint(ruled.where("host != ''").groupBy("host").agg(*share)
                                .selectExpr("stack(2, 'trust', host, trust, 'distrust', host, distrust) AS (kind, host, mass)")
                                .where("mass > 0"))
    links = reliable_checkpoint(host_links(rows))
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight")
    # against the links, a host's distrust is divided among those that link to it
    into = links.groupBy("target").agg(F.sum("weight").alias("total"))
    both = both.union(links.join(into, "target").select(
        F.lit("distrust"), F.col("target").alias("source"), F.col("source").alias("target"), F.col("weight") / F.col("total")))
    rank = (spread(seeds, both).groupBy("host")
            .agg(*[F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]))
    return (ruled.drop("html").join(rank, "host", "left").select(
        F.col("page_id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
