"""Tenant tables: create-if-absent, name-checked overwrite in one commit, and the ingest job."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from leadline.plans import ingest
from leadline.schemas import FEED_FIELDS
from leadline.sources.catalog import SchemaMismatch, TenantCatalog
from leadline.sources.tables import read_table


@pytest.fixture()
def catalog(spark, tmp_path):
    return TenantCatalog(spark, str(tmp_path / "warehouse"))


def ns() -> str:
    return f"t{uuid.uuid4().hex[:8]}_db"


def test_round_trip_keeps_rows_and_column_order(spark, catalog):
    name = f"{ns()}.jira_issues"
    assert catalog.create_if_absent(name, ["id", "name"]) is True
    assert catalog.create_if_absent(name, ["id", "name"]) is False
    catalog.overwrite(name, spark.createDataFrame([("1", "test1"), ("2", "test2")], "id string, name string"))
    back = catalog.scan(name)
    assert back.count() == 2 and back.columns == ["id", "name"]


def test_overwrite_matches_columns_by_name(spark, catalog):
    name = f"{ns()}.issues"
    catalog.create_if_absent(name, ["a", "b"])
    catalog.overwrite(name, spark.createDataFrame([("x", "y")], "b string, a string"))
    assert [tuple(r) for r in catalog.scan(name).collect()] == [("y", "x")]


def test_mismatched_columns_are_refused_and_rows_kept(spark, catalog):
    name = f"{ns()}.issues"
    catalog.create_if_absent(name, ["a", "b"])
    catalog.overwrite(name, spark.createDataFrame([("1", "2")], "a string, b string"))
    for bad in ("a string", "a string, b string, c string", "a string, c string"):
        cols = [c.split()[0] for c in bad.split(", ")]
        with pytest.raises(SchemaMismatch):
            catalog.overwrite(name, spark.createDataFrame([tuple("v" for _ in cols)], bad))
    assert [tuple(r) for r in catalog.scan(name).collect()] == [("1", "2")]


def test_a_later_session_finds_overwritten_rows(spark, catalog):
    a = ns()
    old = spark.createDataFrame([("t", "OLD-1", None, None, "x"), ("u", "OLD-2", None, None, "x")], "tenant_id string, issue_id string, "
                                "issue_created_time string, issue_resolved_time string, status string")
    catalog.publish("issues", old, {"t": a, "u": f"{a}2"})
    catalog.overwrite(f"{a}.issues", old.limit(1).withColumn("issue_id", F.lit("NEW-1")).drop("tenant_id"))
    catalog.create_if_absent(f"{a}.notes", ["text"])
    catalog.overwrite(f"{a}.notes", spark.createDataFrame([("kept",)], "text string"))
    for name in (f"{a}.issues", f"{a}2.issues", f"{a}.notes"):
        spark.sql(f"DROP TABLE {name}")
    later = TenantCatalog(spark, catalog.warehouse)
    assert later.reopen() == {("t", "issues"): f"{a}.issues", ("u", "issues"): f"{a}2.issues", (a, "notes"): f"{a}.notes"}
    assert [r.issue_id for r in later.scan(f"{a}.issues").collect()] == ["NEW-1"]
    assert [r.text for r in later.scan(f"{a}.notes").collect()] == ["kept"]
    both = later.scan_many({("t", "issues"): f"{a}.issues", ("u", "issues"): f"{a}2.issues"})
    assert sorted((r.tenant_id, r.feed, r.issue_id) for r in both.collect()) == [("t", "issues", "NEW-1"), ("u", "issues", "OLD-2")]


def test_one_scan_reads_the_tables_of_all_tenants(spark, catalog):
    names = {f"t{k}": ns() for k in range(5)}
    rows = spark.createDataFrame([(t, f"I-{t}", None, None, "x") for t in names], "tenant_id string, issue_id string, "
                                 "issue_created_time string, issue_resolved_time string, status string")
    catalog.publish("issues", rows, names)
    feeds = ingest.tenant_feeds(catalog, names)
    assert feeds.issues._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert sorted(r.issue_id for r in feeds.issues.collect()) == sorted(f"I-{t}" for t in names)
    assert feeds.builds.count() == 0


def test_failed_write_keeps_old_rows(spark, catalog):
    name = f"{ns()}.issues"
    catalog.create_if_absent(name, ["a"])
    catalog.overwrite(name, spark.createDataFrame([("old",)], "a string"))
    failing = spark.createDataFrame([("x",)], "a string").select(
        F.when(F.col("a") == "x", F.raise_error(F.lit("write failed"))).cast("string").alias("a"))
    with pytest.raises(Exception):
        catalog.overwrite(name, failing)
    assert [r.a for r in catalog.scan(name).collect()] == ["old"]


def test_empty_overwrite_empties_the_table(spark, catalog):
    name = f"{ns()}.issues"
    catalog.create_if_absent(name, ["a"])
    catalog.overwrite(name, spark.createDataFrame([("old",)], "a string"))
    catalog.overwrite(name, spark.createDataFrame([], "a string"))
    assert catalog.scan(name).count() == 0


def _file(path, tenant, feed, records):
    return (path, tenant, feed, records if records is None or isinstance(records, str) else json.dumps(records))


def test_ingest_loads_valid_files_and_keeps_other_tables(spark, catalog):
    a, b = ns(), ns()
    tenants = spark.createDataFrame([("ta", a), ("tb", b)], "tenant_id string, namespace string")
    names = {"ta": a, "tb": b}
    old = spark.createDataFrame([("ta", "OLD-1", None, None, "x"), ("tb", "OLD-2", None, None, "x")],
                                "tenant_id string, issue_id string, issue_created_time string, "
                                "issue_resolved_time string, status string")
    catalog.publish("issues", old, names)
    rec = {f: "v" for f in FEED_FIELDS["issues"]}
    files = spark.createDataFrame([
        _file("/l/ta/issues/1.json", "ta", "issues", [rec, rec]),
        _file("/l/ta/issues/2.json", "ta", "issues", [dict(rec, issue_id="N-2")]),
        _file("/l/tb/issues/3.json", "tb", "issues", "[{\"issue_id\": \"cut"),
        _file("/l/tb/builds/4.json", "tb", "builds", [{f: "b" for f in FEED_FIELDS["builds"]}]),
    ], "file_path string, tenant_id string, feed string, content string")
    report = {r.file_path: (r.status, r.records) for r in ingest.ingest_feeds(catalog, tenants, files).collect()}
    assert report == {"/l/ta/issues/1.json": ("loaded", 2), "/l/ta/issues/2.json": ("loaded", 1),
                      "/l/tb/issues/3.json": ("failed", None), "/l/tb/builds/4.json": ("loaded", 1)}
    assert sorted(r.issue_id for r in catalog.scan(f"{a}.issues").collect()) == ["N-2", "v", "v"]
    assert [r.issue_id for r in catalog.scan(f"{b}.issues").collect()] == ["OLD-2"]
    assert catalog.scan(f"{b}.builds").count() == 1
    first = sorted(map(tuple, catalog.scan(f"{a}.issues").collect()))
    rep = ingest.ingest_feeds(catalog, tenants, files)
    assert sorted(map(tuple, catalog.scan(f"{a}.issues").collect())) == first
    counts = {(r.tenant_id, r.feed): (r.rows, r.source) for r in ingest.ingest_table_counts(catalog, tenants, rep).collect()}
    assert counts[("ta", "issues")] == (3, "new") and counts[("tb", "issues")] == (1, "kept")
    assert counts[("ta", "commits")] == (0, "kept")
    created = {(r.tenant_id, r.feed): r.created for r in ingest.ensure_feed_tables(catalog, tenants).collect()}
    assert created[("ta", "issues")] is False and created[("ta", "commits")] is True
    again = {(r.tenant_id, r.feed): r.created for r in ingest.ensure_feed_tables(catalog, tenants).collect()}
    assert not any(again.values())


def test_feeds_to_lead_time_on_tables(spark, catalog, sf0001):
    names = ingest.tenant_namespaces(read_table(spark, sf0001, "tenants"))
    local = {t: ns() for t in names}
    tenants = spark.createDataFrame(list(local.items()), "tenant_id string, namespace string")
    for feed in FEED_FIELDS:
        catalog.publish(feed, read_table(spark, sf0001, feed).select("tenant_id", *FEED_FIELDS[feed]), local)
    from leadline.operators.lead_time import lead_time_paths
    from leadline.sources.tables import Feeds
    from tests.compare import same_rows
    same_rows(ingest.tables_lead_time_paths(catalog, tenants).collect(), lead_time_paths(Feeds.read(spark, sf0001)).collect())


def test_publish_handles_tenant_codes_that_need_escaping(spark, catalog):
    a, b = ns(), ns()
    rows = spark.createDataFrame([("t/x=1", "I-1", None, None, "s"), ("t b%", "I-2", None, None, "s")],
                                 "tenant_id string, issue_id string, issue_created_time string, "
                                 "issue_resolved_time string, status string")
    written = catalog.publish("issues", rows, {"t/x=1": a, "t b%": b})
    assert sorted(written) == sorted([f"{a}.issues", f"{b}.issues"])
    assert [r.issue_id for r in catalog.scan(f"{a}.issues").collect()] == ["I-1"]
    assert [r.issue_id for r in catalog.scan(f"{b}.issues").collect()] == ["I-2"]


def test_tables_of_a_load_are_found_without_reading_its_rows(spark, catalog, monkeypatch):
    a, b = ns(), ns()
    rows = spark.createDataFrame([("t/x=1", "runs", 1), ("t/x=1", "runs", 2), ("t b%", "runs", 3), ("t b%", "other", 4)], "tenant_id string, feed string, id long")
    folder = catalog.write_feeds(rows)
    with monkeypatch.context() as m:
        m.setattr(catalog, "read", None)
        written = catalog.switch_tables(folder, {"t/x=1": a, "t b%": b}, {"runs": rows.select("id").schema})
    assert sorted(written) == sorted([f"{a}.runs", f"{b}.runs"])
    assert sorted((r.tenant_id, r.id) for r in catalog.scan_feed("runs").collect()) == [("t b%", 3), ("t/x=1", 1), ("t/x=1", 2)]


def test_publish_refuses_columns_that_differ_and_keeps_rows(spark, catalog):
    a = ns()
    good = spark.createDataFrame([("t", "I-1", None, None, "s")], "tenant_id string, issue_id string, "
                                 "issue_created_time string, issue_resolved_time string, status string")
    catalog.publish("issues", good, {"t": a})
    for bad in (good.drop("status"), good.withColumn("extra", F.lit("x")), good.withColumnRenamed("status", "Status")):
        with pytest.raises(SchemaMismatch):
            catalog.publish("issues", bad, {"t": a})
    assert [r.issue_id for r in catalog.scan(f"{a}.issues").collect()] == ["I-1"]
