"""Per-tenant feed tables in the session catalog: ``<namespace>.<feed>``.

Each table is an external table, Parquet by default, whose location is one immutable data folder. Loading
writes a new folder and then points the table at it (``ALTER TABLE ... SET LOCATION``), so a
load replaces all rows in one metadata change; a failed write leaves the table on its old
folder and rows. Column names are checked before anything is written, and rows are written in
the table's own column order, so columns always match by name, never by position.

A load writes all its tables in one distributed job, partitioned by feed and tenant; each table
then points at its partition folder and reads its own columns by name.

The warehouse also keeps a list of where each table's rows are and which columns it has, one
small file per load, written after the rows are complete. A later process finds the tables again
from that list alone, also where the session catalog does not outlive a session.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.schemas import FEED_FIELDS, UNION_FIELDS, string_struct

NOTED = "tenant_id string, feed string, table_name string, folder string, columns string, noted_at bigint"
LOAD_FOLDER = re.compile(r"(.*)/feed=[^/]+/tenant_id=[^/]+$")


class SchemaMismatch(ValueError):
    """A write whose columns differ by name from the target table's columns."""


class TenantCatalog:
    """Feed tables of many tenants under one warehouse folder.

    ``table_format`` is any file format of Spark that keeps column names and types, such as
    ``parquet`` or ``orc``. All tables of a warehouse have the same.
    """

    def __init__(self, spark: SparkSession, warehouse: str, table_format: str = "parquet"):
        if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:/|^/", warehouse):
            raise ValueError("warehouse must be an absolute path or URI")
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.table_format = table_format

    def read(self, schema: T.StructType | str) -> DataFrameReader:
        """A reader of table files with these columns."""
        return self.spark.read.format(self.table_format).schema(schema)

    def _write(self, rows: DataFrame, folder: str, *partitions: str) -> None:
        rows.write.format(self.table_format).partitionBy(*partitions).save(folder)

    @staticmethod
    def table_name(namespace: str, feed: str) -> str:
        return f"{namespace}.{feed}"

    def _new_folder(self, what: str) -> str:
        return f"{self.warehouse}/data/{what}/{uuid.uuid4().hex}"

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
                       f"LOCATION '{self.warehouse}/{namespace}.db'")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def columns(self, name: str) -> list[str]:
        return self.spark.table(name).columns

    def create_if_absent(self, name: str, columns: Iterable[str] | T.StructType) -> bool:
        """Create an empty table unless it exists; True when created. Columns given by name hold text."""
        self.ensure_namespace(name.split(".")[0])
        if self.exists(name):
            return False
        schema = columns if isinstance(columns, T.StructType) else string_struct(columns)
        folder = self._new_folder(name)
        self._write(self.spark.createDataFrame([], schema), folder)
        self._note([(None, None, name, folder, schema)])
        self._create(name, schema, folder)
        return True

    def check_columns(self, name: str, columns: Iterable[str]) -> list[str]:
        """The table's columns in table order, if ``columns`` name exactly the same set."""
        table_cols = self.columns(name)
        given = list(columns)
        if sorted(given) != sorted(table_cols):
            raise SchemaMismatch(f"{name}: columns {given} do not match table columns {table_cols}")
        return table_cols

    def point_to(self, name: str, folder: str) -> None:
        """Make ``folder`` the table's data: the one commit of a load (it also drops cached data)."""
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace all rows of one table, matching columns by name."""
        cols = self.check_columns(name, rows.columns)
        folder = self._new_folder(name)
        self._write(rows.select(*cols), folder)
        self._note([(None, None, name, folder, self.spark.table(name).schema)])
        self.point_to(name, folder)

    def publish(self, feed: str, records: DataFrame, namespaces: dict[str, str]) -> list[str]:
        """Replace the ``feed`` tables of every tenant present in ``records`` in one write job.

        ``records`` has ``tenant_id`` and the feed's columns, in any order. Returns the tables
        replaced (see :meth:`publish_feeds`).
        """
        data_cols = [c for c in records.columns if c != "tenant_id"]
        if sorted(data_cols) != sorted(FEED_FIELDS[feed]):
            raise SchemaMismatch(f"{feed}: columns {data_cols} do not match feed columns {list(FEED_FIELDS[feed])}")
        return self.publish_feeds(records.withColumn("feed", F.lit(feed)), namespaces)

    def publish_feeds(self, records: DataFrame, namespaces: dict[str, str]) -> list[str]:
        """Replace the tables of every (tenant, feed) present in ``records`` in one write job.

        ``records`` has ``tenant_id``, ``feed`` and the fields of the feeds it holds (fields of
        other feeds NULL). Every existing feed table of the tenants is column-checked first; the
        rows are written once, partitioned by feed and tenant, and each table then points at its
        folder, reading its own columns by name.
        """
        self.check_feed_tables(namespaces)
        return self.switch_tables(self.write_feeds(records), namespaces, {f: string_struct(c) for f, c in FEED_FIELDS.items()})

    def check_feed_tables(self, namespaces: dict[str, str]) -> None:
        """Refuse to go on if an existing feed table of a tenant has other columns than its feed."""
        for ns in namespaces.values():
            self.ensure_namespace(ns)
            for name in {t.name for t in self.spark.catalog.listTables(ns)} & set(FEED_FIELDS):
                self.check_columns(self.table_name(ns, name), FEED_FIELDS[name])

    def write_feeds(self, records: DataFrame) -> str:
        """Write the rows of all tables of a load into a new folder, partitioned by feed and tenant."""
        folder = self._new_folder("feeds-load")
        rows = records.select("feed", "tenant_id", *[c for c in records.columns if c not in ("tenant_id", "feed")])
        # a tenant's rows of a feed meet in few tasks, which adaptive execution splits where large
        self._write(rows.hint("rebalance", "feed", "tenant_id"), folder, "feed", "tenant_id")
        return folder

    def switch_tables(self, folder: str, namespaces: dict[str, str], columns: dict[str, T.StructType]) -> list[str]:
        """Point the tables of a written load at their rows, creating those that do not exist; returns their names."""
        found = [(tenant, feed, self.table_name(namespaces[tenant], feed), location, columns[feed])
                 for (feed, tenant), location in self._partition_folders(folder, list(columns)).items()]
        self._note(found)
        for _, _, name, location, schema in found:
            self.ensure_namespace(name.split(".")[0])
            if self.exists(name):
                self.point_to(name, location)
            else:
                self._create(name, schema, location)
        return [name for _, _, name, *_ in found]

    def _partition_folders(self, folder: str, feeds: list[str]) -> dict[tuple[str, str], str]:
        """(feed, tenant) -> its folder, by the names of the folders alone; at most four per customer.

        Folder names carry Spark's own escaping of the partition values.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())

        def values(column: str, parent) -> dict:
            found = [f.getPath() for f in store.listStatus(parent)]
            return {unquote(f.getName().removeprefix(f"{column}=")): f for f in found if f.getName().startswith(f"{column}=")}

        return {(feed, tenant): own.toString() for feed, of_feed in sorted(values("feed", path).items()) if feed in feeds
                for tenant, own in sorted(values("tenant_id", of_feed).items())}

    def _note(self, tables: list[tuple]) -> None:
        """Add tables to the warehouse's list: tenant and feed if known, name, folder of the rows, columns."""
        if tables:
            rows = [(*table, columns.json(), time.time_ns()) for *table, columns in tables]
            self.spark.createDataFrame(rows, NOTED).coalesce(1).write.mode("append").parquet(f"{self.warehouse}/loads")

    def noted(self) -> list:
        """The newest entry of every table in the warehouse's list. Only complete loads are listed.

        A table that was never part of a load goes by its namespace and its own name instead of
        tenant and feed.
        """
        try:
            noted = self.spark.read.schema(NOTED).parquet(f"{self.warehouse}/loads")
        except AnalysisException:  # nothing was loaded yet
            return []
        part = F.split("table_name", r"\.")
        return (noted.groupBy("table_name")
                .agg(F.max("tenant_id").alias("tenant_id"), F.max("feed").alias("feed"),
                     F.max_by(F.struct("folder", "columns"), "noted_at").alias("t"))
                .select(F.coalesce("tenant_id", part[0]).alias("tenant_id"), F.coalesce("feed", part[1]).alias("feed"),
                        "table_name", "t.*").collect())

    def reopen(self) -> dict[tuple[str, str], str]:
        """Register the warehouse's tables in this session: (tenant, feed) -> table name."""
        found = {}
        for r in self.noted():
            self.ensure_namespace(r["table_name"].split(".")[0])
            if self.exists(r["table_name"]):
                self.point_to(r["table_name"], r["folder"])
            else:
                columns = r["columns"] and T.StructType.fromJson(json.loads(r["columns"]))
                self._create(r["table_name"], columns or string_struct(FEED_FIELDS[r["feed"]]), r["folder"])
            found[(r["tenant_id"], r["feed"])] = r["table_name"]
        return found

    def _create(self, name: str, columns: T.StructType, folder: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns.toDDL()}) USING {self.table_format} LOCATION '{folder}'")

    def scan(self, name: str) -> DataFrame:
        """Current rows of one table by its qualified name."""
        return self.spark.table(name)

    def scan_many(self, names: dict[tuple[str, str], str], *metadata: str) -> DataFrame:
        """Rows of several feed tables with ``tenant_id`` and ``feed``, and file ``metadata`` if asked for.

        The tables of one load lie in one partitioned folder, which is read by one scan however
        many tenants there are. Fields that a feed lacks are NULL.
        """
        folders = {r["table_name"]: r["folder"] for r in self.noted()}
        loads: dict[str, list[str]] = {}
        single = []
        for key, name in names.items():
            load = LOAD_FOLDER.match(folders.get(name, ""))
            if load:
                loads.setdefault(load[1], []).append(folders[name])
            else:
                single.append((key, self.scan(name)))
        fields = "feed string, tenant_id string, " + ", ".join(f"{c} string" for c in UNION_FIELDS)
        extra = [F.col(f"_metadata.{m}").alias(m) for m in metadata]
        frames = [self.read(fields).option("basePath", load).load(parts)
                  .select("tenant_id", "feed", *UNION_FIELDS, *extra) for load, parts in loads.items()]
        frames += [rows.select(F.lit(tenant).alias("tenant_id"), F.lit(feed).alias("feed"),
                               *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in UNION_FIELDS], *extra)
                   for (tenant, feed), rows in single]
        if not frames:
            return self.spark.createDataFrame([], fields).select("tenant_id", "feed", *UNION_FIELDS,
                                                                *[F.lit(None).cast("string").alias(m) for m in metadata])
        return reduce(DataFrame.unionByName, frames)

    def scan_feed(self, feed: str) -> DataFrame:
        """Rows of one feed's tables of all tenants with ``tenant_id``, for feeds with columns of their own.

        Tables of one load and with the same columns are read by one scan. Columns that some tables
        lack are NULL there; where their types differ between tenants, they come as text.
        """
        parts: dict[tuple[str, str], list[str]] = {}
        for r in self.noted():
            load = LOAD_FOLDER.match(r["folder"])
            if r["feed"] == feed and load:
                parts.setdefault((load[1], r["columns"]), []).append(r["folder"])
        frames = []
        for (load, columns), folders in parts.items():
            schema = T.StructType.fromJson(json.loads(columns))
            read = self.read(T.StructType([*schema, T.StructField("tenant_id", T.StringType())]))
            frames.append(read.option("basePath", load).load(folders).select("tenant_id", *schema.names))
        if not frames:
            return self.spark.createDataFrame([], "tenant_id string")
        types: dict[str, set[str]] = {}
        for name, kind in (pair for frame in frames for pair in frame.dtypes):
            types.setdefault(name, set()).add(kind)

        def text(name: str, kind: str) -> Column:
            nested = kind.startswith(("struct", "array"))
            return (F.to_json(name) if nested else F.col(name).cast("string")).alias(name)

        alike = [frame.select(*[text(n, k) if len(types[n]) > 1 else F.col(n) for n, k in frame.dtypes]) for frame in frames]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), alike)

    def load_summary(self, names: dict[tuple[str, str], str]) -> DataFrame:
        """Per table: rows, data files and their bytes, from the files now holding its rows."""
        rows = self.scan_many(names, "file_path", "file_size")
        per_file = rows.groupBy("tenant_id", "feed", "file_path", "file_size").agg(F.count("*").alias("n"))
        return per_file.groupBy("tenant_id", "feed").agg(
            F.sum("n").cast("bigint").alias("records"), F.count("*").alias("files"),
            F.sum(F.col("file_size").cast("bigint")).alias("bytes"))
