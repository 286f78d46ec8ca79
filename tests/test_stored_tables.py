"""Loads that meet bad files, and tables that a later run finds from the warehouse alone."""

from __future__ import annotations

import json
import uuid

import pytest

from leadline.plans import ingest
from leadline.sources.catalog import TenantCatalog


def issue_file(*ids):
    return json.dumps([{"issue_id": i, "issue_created_time": None, "issue_resolved_time": None, "status": "Open"} for i in ids])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_one_file_fails_alone_and_the_rest_is_found_again(spark, tmp_path, table_format):
    namespace = f"ns_{uuid.uuid4().hex[:8]}"
    tenants = spark.createDataFrame([("a", namespace)], "tenant_id string, namespace string")
    repeated = '[{"issue_id":"X","issue_id":"I-3","issue_created_time":null,"issue_resolved_time":null,"status":"Open"}]'
    files = spark.createDataFrame(
        [("/1", "a", "issues", issue_file("I-1", "I-2", "I-2")), ("/2", "a", "issues", repeated),
         ("/3", "stranger", "issues", issue_file("I-9")), ("/4", None, "issues", issue_file("I-9")), ("/5", "a", "issues", "[{"),
         ("/6", "a", "no feed", issue_file("I-9"))],
        "file_path string, tenant_id string, feed string, content string")
    report = ingest.ingest_feeds(TenantCatalog(spark, str(tmp_path / "w"), table_format), tenants, files).collect()
    assert {r.file_path: (r.status, r.records) for r in report} == {
        "/1": ("loaded", 3), "/2": ("loaded", 1), "/3": ("failed", None), "/4": ("failed", None), "/5": ("failed", None),
        "/6": ("failed", None)}
    spark.sql(f"DROP TABLE {namespace}.issues")
    later = TenantCatalog(spark, str(tmp_path / "w"), table_format)
    assert [tuple(r) for r in ingest.stored_feed_tables(later).collect()] == [("a", "issues", f"{namespace}.issues", 4, 3)]
    assert sorted(r.issue_id for r in later.scan(f"{namespace}.issues").collect()) == ["I-1", "I-2", "I-2", "I-3"]
    assert ingest.stored_feed_tables(TenantCatalog(spark, str(tmp_path / "empty"))).count() == 0
