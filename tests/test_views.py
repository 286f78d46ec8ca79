"""SQL texts over named tables."""

from __future__ import annotations

from leadline.plans import batch, views
from leadline.sources.tables import read_table
from tests.compare import same_rows


def test_default_question_equals_the_flagship(spark, sf001):
    same_rows(views.lead_time_sql(spark, sf001).collect(), batch.lead_time_paths(spark, sf001).collect())


def test_names_and_question_are_open(spark, sf0001):
    got = views.lead_time_sql(spark, sf0001, "SELECT count(commit_time_at) AS n, count(*) AS rows FROM work", ("i", "work", "b", "d"))
    commits = read_table(spark, sf0001, "commits")
    row = got.first()
    assert row["rows"] == commits.count() and 0 < row["n"] < row["rows"]
    assert not spark.catalog.tableExists("work")


def test_a_question_over_a_stream(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "issues")
    table.write.parquet(str(tmp_path / "issues"))
    stream = spark.readStream.schema(table.schema).parquet(str(tmp_path / "issues"))
    question = "SELECT tenant_id, max(issue_created_time_at) AS newest FROM issues GROUP BY tenant_id"
    query = (views.answer(spark, {"issues": stream}, question).writeStream.outputMode("complete").format("memory")
             .queryName("newest_issues").trigger(availableNow=True).start())
    query.awaitTermination()
    same_rows(spark.table("newest_issues").collect(), views.answer(spark, {"issues": table}, question).collect())
