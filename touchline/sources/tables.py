"""Reading the landing tables from a folder of Parquet files, with declared schemas.

Declaring the schema skips the footer-reading job Spark would otherwise run to infer
it, and pins the column types the parsers rely on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_TABLES = ("match_docs", "event_docs", "lineup_docs")

DOC_SCHEMA = "file_name string, landed_at timestamp, element int, doc string"
TABLE_SCHEMAS = {
    **{t: DOC_SCHEMA for t in DOCUMENT_TABLES},
    "final_lineup_docs": DOC_SCHEMA,
    "competitions": (
        "competition_id bigint, season_id bigint, country_name string, competition_name string, "
        "competition_gender string, competition_youth boolean, competition_international boolean, "
        "season_name string, match_updated timestamp, match_available timestamp"
    ),
    "landed_files": "path string, n_bytes bigint, modified_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landing table, `<data_dir>/<name>.parquet`."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_docs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw document table with the columns every parser relies on."""
    return read_table(spark, data_dir, name).select("file_name", "landed_at", "element", "doc")


def stored(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """A stored Parquet table, or None where nothing has been written yet; a damaged one fails."""
    try:
        return spark.read.option("basePath", base or path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
