"""Tables stored in buckets join without a shuffle; statistics decide the order of joins."""

from __future__ import annotations

import re
import uuid

import pytest

from leadline.operators.joins import COMMIT_KEY, commit_build_join
from leadline.sources.stored_joins import collect_statistics, join_stored, joins_by_statistics, store_bucketed
from leadline.sources.tables import Feeds
from tests.compare import same_rows


@pytest.fixture()
def database(spark, tmp_path):
    name = f"stored_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_commits_and_builds_join_in_place(spark, odd, database, tmp_path):
    feeds = Feeds.read(spark, odd)
    for name in ("commits", "builds"):
        store_bucketed(feeds[name], f"{database}.{name}", COMMIT_KEY, f"{tmp_path}/{name}", 4)
    joined = join_stored(spark, f"{database}.commits", f"{database}.builds", COMMIT_KEY)
    assert "Exchange" not in plan_of(joined) and "SortMergeJoin" in plan_of(joined)
    want = commit_build_join(feeds.commits, feeds.builds)
    same_rows(joined.select(want.columns).collect(), want.collect())


def test_tables_are_joined_in_the_order_of_their_statistics(spark, database):
    """Written with the two large tables first, which have many rows in common; the small one should go before."""
    for name, rows in (("large", "SELECT id % 50 AS a, id AS b FROM range(20000)"), ("wide", "SELECT id % 50 AS a, id AS c FROM range(20000)"),
                       ("small", "SELECT id AS b FROM range(5)")):
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet AS {rows}")
        collect_statistics(spark, f"{database}.{name}")
    question = f"SELECT count(*) FROM {database}.large JOIN {database}.wide USING (a) JOIN {database}.small USING (b)"

    def join_keys() -> list[str]:
        """The keys of the joins, the last one made first."""
        return re.findall(r"Join Inner, \((\w)#", spark.sql(question)._jdf.queryExecution().optimizedPlan().toString())

    assert join_keys() == ["b", "a"]
    with joins_by_statistics(spark):
        assert join_keys() == ["a", "b"]
        assert spark.sql(question).first()[0] == 5 * 400
