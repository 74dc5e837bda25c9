"""A versioned store of tables with an all-or-nothing publish.

Parquet has no multi-table transaction, so each load writes a new version of every table,
`<root>/<table>/version=<id>`, and publishes all of them by one marker row, appended to
`<root>/published` last. Readers take the version that the newest marker names, also through the
catalog, so a load that fails its checks or stops part-way is never seen: the previous tables
stay readable and whole.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.session import shared_dir
from touchline.sources.tables import stored

TABLE_ORDER = ["matches", "players", "events", "shots", "passes", "lineups"]


def new_version_id() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("r%Y%m%d%H%M%S%f")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (a staged, unpublished version)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


MARKER = "version string, row_counts map<string,bigint>"


class TableStore:
    """Versioned tables under one root folder (by default inside `spark.checkpoint.dir`)."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "flat"):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/touchline/{name}").rstrip("/")

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/version={version}"

    def _newest(self):
        markers = stored(self.spark, f"{self.root}/published")
        return None if markers is None else markers.orderBy(F.desc("version")).first()

    def published_version(self) -> str | None:
        newest = self._newest()
        return newest and newest.version

    def row_counts(self) -> dict[str, int]:
        """Rows of each table of the published version, as counted when they were written."""
        newest = self._newest()
        return newest.row_counts if newest else {}

    def read(self, table: str, schema=None, version: str | None = None) -> DataFrame:
        """A stored table of the published version; empty with `schema` when none is published."""
        v = version or self.published_version()
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no published version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(table, v))

    def stage(self, version: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write tables of a version that readers don't see yet; returns how many rows each has."""
        counts = {}
        for name, df in tables.items():
            written = Observation()
            df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(self.path(name, version))
            counts[name] = written.get.get("n", 0)
        return counts

    def publish(self, version: str, row_counts: dict[str, int] | None = None) -> None:
        """Switch all readers to a staged version."""
        marker = self.spark.createDataFrame([(version, row_counts or {})], MARKER)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/published")


def _beside(store: TableStore, name: str) -> str:
    """The name of a catalog table that belongs to one store, as a catalog may serve several."""
    return f"{name}_{hashlib.sha1(store.root.encode()).hexdigest()[:8]}"


def create_tables(spark: SparkSession, store: TableStore, database: str = "touchline") -> None:
    """Create those of the six catalog tables that are absent: typed, commented and without rows.

    Each is a view of a table in which every version is a partition, at the version that the store's newest
    marker names. So one marker switches all six. Existing tables stay as they are, unless they show another store.
    """
    published = f"{database}.{_beside(store, 'published')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/catalog'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {published} ({MARKER}) USING parquet LOCATION '{store.root}/published'")
    for name, schema in S.FLAT_TABLES.items():
        versions = f"{database}.{_beside(store, name)}"
        typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        columns, comment = ", ".join(f"`{f.name}`" for f in schema.fields), S.TABLE_COMMENTS[name]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {versions} ({typed}, version string) USING parquet "
                  f"PARTITIONED BY (version) LOCATION '{store.root}/{name}' COMMENT '{comment}'")
        shown = spark.catalog.tableExists(f"{database}.{name}") and spark.sql(f"SHOW CREATE TABLE {database}.{name}").first()[0]
        if not shown or versions not in shown:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} COMMENT '{comment}' AS SELECT {columns} "
                      f"FROM {versions} WHERE version = (SELECT max(version) FROM {published})")


def publish_in_catalog(spark: SparkSession, store: TableStore, database: str, version: str, row_counts: dict[str, int]) -> None:
    """Publish a staged version of the six tables for readers of the store and of the catalog, and refresh statistics.

    The catalog learns of the new partitions first, then the marker switches, so a run that stops
    anywhere leaves one whole version. Partitions older than the version before leave the
    catalog, not the store: no reader still needs them, and statistics cover two versions at most.
    """
    create_tables(spark, store, database)
    before, tables = store.published_version(), [f"{database}.{_beside(store, name)}" for name in S.FLAT_TABLES]
    for table in tables:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (version = '{version}')")
    store.publish(version, row_counts)
    spark.sql(f"REFRESH TABLE {database}.{_beside(store, 'published')}")
    for table in tables:
        for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
            old = partition.split("=", 1)[1]
            if old not in (before, version):
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (version = '{old}')")
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
