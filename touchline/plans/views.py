"""Publishing tables and KPI views by name for SQL and BI users, and running SQL on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.reload import kpi_views
from touchline.plans.store import new_version_id

# The first exploratory report: the ten players with the highest total xG.
TOP_XG_SQL = """
SELECT player_name, team, total_xg, goals, goals_minus_xg
FROM player_shooting_stats
ORDER BY total_xg DESC NULLS FIRST, player_id, player_name, team
LIMIT 10
"""


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the six tables and the five KPI views as temporary views; returns their names."""
    names = []
    for name, df in {**tables, **kpi_views(tables)}.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def publish_views(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str) -> list[str]:
    """Store the six tables and the five KPI views, and publish them as catalog views; returns their names.

    Every session that shares the catalog can query them as `<database>.<name>`. Each run writes a
    version of its own under `root`. The views read the version that the newest marker names, so
    that one marker, written last, switches all of them together.
    """
    version = f"r{new_version_id()}"

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}/version={version}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    found = {name: store(name, df) for name, df in tables.items()}
    found |= {name: store(name, df) for name, df in kpi_views(found).items()}
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root}/published")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    for name, df in found.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{root}/{name}` "
                  f"WHERE version = (SELECT max(version) FROM parquet.`{root}/published`)")
    return list(found)


def view_row_counts(spark: SparkSession, names: list[str], database: str) -> DataFrame:
    """Rows per published view, as a check that every view resolves and reads its data."""
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{n}").agg(F.count("*").cast("bigint").alias("row_count")).select(
            F.lit(n).alias("view_name"), "row_count")
        for n in names
    ])


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str = TOP_XG_SQL) -> DataFrame:
    """Register the views and run one SQL text against them."""
    register_views(spark, tables)
    return spark.sql(sql)
