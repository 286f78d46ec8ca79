"""Feeds whose fields nobody declared: columns from the records, kept by later loads."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import types as T

from leadline.plans.ingest import load_inferred_feed
from leadline.sources.catalog import TenantCatalog
from leadline.sources.inferred import column_type, fits, merged_types, record_files, without_void

FILES = "tenant_id string, content string"


@pytest.mark.parametrize("given, want", [
    ("BIGINT", "bigint"), ("DECIMAL(3,2)", "double"), ("DECIMAL(1,0)", "double"), ("DOUBLE", "double"), ("VARIANT", "string"),
    ("ARRAY<OBJECT<k: STRING, n: VOID>>", "array<struct<k:string,n:void>>"), ("OBJECT<VARIANT: VARIANT, `a OBJECT<`: BOOLEAN>", None)])
def test_column_types(spark, given, want):
    found = column_type(given)
    if want:
        assert found.simpleString() == want
    else:
        assert [(f.name, f.dataType.simpleString()) for f in found] == [("VARIANT", "string"), ("a OBJECT<", "boolean")]


def test_what_fits(spark):
    kinds = {k: column_type(k) for k in ("VOID", "BIGINT", "DOUBLE", "STRING", "ARRAY<BIGINT>", "OBJECT<a: BIGINT>", "OBJECT<a: BIGINT, b: STRING>")}
    allowed = {(a, b) for a in kinds for b in kinds if fits(kinds[a], kinds[b])}
    assert allowed == {(k, k) for k in kinds} | {("VOID", k) for k in kinds} | {(k, "STRING") for k in kinds} | {
        ("BIGINT", "DOUBLE"), ("OBJECT<a: BIGINT>", "OBJECT<a: BIGINT, b: STRING>")}
    assert without_void(column_type("OBJECT<a: ARRAY<VOID>>")) == T.StructType([T.StructField("a", T.ArrayType(T.StringType()))])


def test_first_load_makes_the_columns_and_later_ones_keep_them(spark, tmp_path):
    one, two = (f"n{uuid.uuid4().hex[:8]}" for _ in range(2))
    tenants = spark.createDataFrame([("a", one), ("b", two)], "tenant_id string, namespace string")
    catalog = TenantCatalog(spark, str(tmp_path / "w"))

    def load(*files):
        rows = [(tenant, text if text is None or isinstance(text, str) else json.dumps(text)) for tenant, text in files]
        return {r.tenant_id: r for r in load_inferred_feed(catalog, tenants, "runs", spark.createDataFrame(rows, FILES)).collect()}

    record = {"id": 1, "share": 0.0, "tags": [], "who": {"name": "x", "age": None}, "mixed": 7, "none": None, "ok": True}
    report = load(("a", [record, {"id": 2, "share": 1, "tags": ["t"], "mixed": "text"}]), ("a", [{"who": {"age": 3}}]), ("a", '[{"id": 3}] junk'),
                  ("a", None), ("a", "[1]"), ("a", "[]"), ("stranger", [record]), (None, [record]), ("b", [{"id": "text"}]))
    assert {t: r.status for t, r in report.items()} == {"a": "loaded", "b": "loaded"}
    types = {"id": "bigint", "share": "double", "tags": "array<string>", "who": "struct<age:bigint,name:string>", "mixed": "string",
             "none": "string", "ok": "boolean"}
    assert {c.name: c.type for c in report["a"].columns} == types == dict(catalog.scan(f"{one}.runs").dtypes)
    rows = catalog.scan(f"{one}.runs").collect()
    assert sorted((r.id, r.share, r.tags, r.mixed) for r in rows if r.id) == [(1, 0.0, [], "7"), (2, 1.0, ["t"], "text")]
    assert len(rows) == 3 and catalog.scan(f"{two}.runs").first().id == "text"

    full = dict(record, none="now text", who={"name": "y"})
    assert load(("a", [full]))["a"].status == "loaded"
    assert dict(catalog.scan(f"{one}.runs").dtypes) == types
    assert [(r.id, r.none, r.who.name) for r in catalog.scan(f"{one}.runs").collect()] == [(1, "now text", "y")]
    for bad, reason in ((dict(full, more=1), "other fields"), ({"id": 1}, "other fields"), (dict(full, id="x"), "other types"),
                        (dict(full, who={"other": 1}), "other types")):
        refused = load(("a", [bad]), ("b", [{"id": "new"}]))
        assert (refused["a"].status, refused["a"].reason, refused["b"].status) == ("refused", reason, "loaded")
    assert [r.id for r in catalog.scan(f"{one}.runs").collect()] == [1]
    assert {r.tenant_id: r.id for r in catalog.scan_feed("runs").collect()} == {"a": "1", "b": "new"}

    spark.sql(f"DROP TABLE {one}.runs")
    later = TenantCatalog(spark, catalog.warehouse)
    later.reopen()
    assert dict(later.scan(f"{one}.runs").dtypes) == types and later.scan(f"{one}.runs").first().who.name == "y"


def test_names_that_tables_cannot_tell_apart_are_refused(spark, tmp_path):
    tenants = spark.createDataFrame([("a", f"n{uuid.uuid4().hex[:8]}")], "tenant_id string, namespace string")
    for record in ({"id": 1, "ID": 2}, {"id": 1, "tenant_id": "x"}):
        files = spark.createDataFrame([("a", json.dumps([record]))], FILES)
        report = load_inferred_feed(TenantCatalog(spark, str(tmp_path / "w")), tenants, "runs", files).collect()
        assert [(r.status, r.reason) for r in report] == [("refused", "reserved or ambiguous names")]


def test_each_file_is_parsed_once_for_its_types_and_once_for_its_rows(spark, tmp_path, monkeypatch):
    tenants = spark.createDataFrame([("a", f"n{uuid.uuid4().hex[:8]}"), ("b", f"n{uuid.uuid4().hex[:8]}")], "tenant_id string, namespace string")
    for tenant, name, text in (("a", "1", '[{"id": 1}]'), ("a", "2", "[1]"), ("b", "1", "[]"), ("b", "2", "")):
        (tmp_path / "in" / f"tenant_id={tenant}").mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"tenant_id={tenant}" / name).write_text(text)
    files = spark.read.text(str(tmp_path / "in"), wholetext=True).withColumnRenamed("value", "content")
    written, write = [], TenantCatalog.write_feeds
    monkeypatch.setattr(TenantCatalog, "write_feeds", lambda self, rows: written.append(rows) or write(self, rows))
    report = load_inferred_feed(TenantCatalog(spark, str(tmp_path / "w")), tenants, "runs", files).collect()
    assert [(r.tenant_id, r.status) for r in report] == [("a", "loaded")]  # b has no records
    assert [tuple(r) for r in written[0].collect()] == [("runs", "a", 1)]
    for rows in (merged_types(record_files(files)), *written):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert any("parseJson" in line for line in plan)
        assert not [line for line in plan if "Filter" in line and "parseJson" in line]
