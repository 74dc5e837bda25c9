"""Incremental landing: which source files a run still needs, and which are out of date.

The catalog lists competition seasons; each season needs its match list, and each
match listed there needs its event and lineup files. A file counts as landed when its
path is in the landing folder listing; existence is the only test, so a separate
check compares catalog change times with file times to find stale match lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.documents import parse_match_docs, resolve_current


def match_list_path(competition_id: F.Column, season_id: F.Column) -> F.Column:
    """`matches/<competition_id>/<season_id>.json` with plain decimal ids."""
    return F.format_string("matches/%d/%d.json", competition_id, season_id)


def ingest_manifest(competitions: DataFrame, match_docs: DataFrame) -> DataFrame:
    """Every path the catalogued seasons need, with the season it derives from.

    competitions.json; one match list per season; and for each match listed in the
    current content of a needed match list, its events and lineups files. A path
    needed by two seasons is kept once, with the smallest (competition, season).
    """
    seasons = competitions.select(
        F.col("competition_id").cast("bigint").alias("competition_id"),
        F.col("season_id").cast("bigint").alias("season_id"),
    ).distinct().withColumn("file_name", match_list_path(F.col("competition_id"), F.col("season_id")))
    listed = resolve_current(parse_match_docs(match_docs), ["file_name"],
                             [F.col("j.match_id").alias("match_id")])
    listed = listed.where(F.col("match_id").isNotNull()).select("file_name", "match_id").distinct()
    per_match = listed.join(seasons, "file_name").select(
        "competition_id", "season_id",
        F.explode(F.array(
            F.struct(F.lit("events").alias("kind"), F.format_string("events/%d.json", "match_id").alias("path")),
            F.struct(F.lit("lineups").alias("kind"), F.format_string("lineups/%d.json", "match_id").alias("path")),
        )).alias("f"),
    ).select("f.path", "f.kind", "competition_id", "season_id")
    lists = seasons.select(F.col("file_name").alias("path"), F.lit("matches").alias("kind"),
                           "competition_id", "season_id")
    spark = competitions.sparkSession
    catalog = spark.createDataFrame([("competitions.json", "competitions", None, None)],
                                    "path string, kind string, competition_id bigint, season_id bigint")
    needed = catalog.unionByName(lists).unionByName(per_match)
    return needed.groupBy("path", "kind").agg(
        F.min(F.struct("competition_id", "season_id")).alias("s")
    ).select("path", "kind", "s.competition_id", "s.season_id")


def pending_downloads(competitions: DataFrame, match_docs: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Needed paths not yet in the landing folder (exact, case-sensitive path match).

    A zero-byte or outdated file counts as landed; a `.part` leftover does not stand
    for the file it would become.
    """
    landed = landed_files.select("path").distinct()
    return ingest_manifest(competitions, match_docs).join(landed, "path", "left_anti")


def stale_match_lists(competitions: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Landed season match lists whose catalog entry changed after the file was written."""
    seasons = competitions.select(
        F.col("competition_id").cast("bigint").alias("competition_id"),
        F.col("season_id").cast("bigint").alias("season_id"),
        "match_updated",
    ).withColumn("path", match_list_path(F.col("competition_id"), F.col("season_id")))
    files = landed_files.select("path", "modified_at")
    return seasons.join(files, "path").where(F.col("match_updated") > F.col("modified_at")).select(
        "competition_id", "season_id", "path", "modified_at", "match_updated")


def read_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every `*.json` under a source folder: path relative to it, size and text."""
    root = source_dir.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    rel = F.regexp_extract(F.col("path"), r"^(?:file:)?/*" + root.lstrip("/").replace(".", r"\.") + r"/(.*)$", 1)
    return files.select(rel.alias("path"), F.col("length").alias("n_bytes"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("content").cast("string").alias("text"))
