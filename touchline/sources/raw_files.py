"""Landing raw JSON source files into the document tables.

A source file is one JSON array (season match list, a match's events or lineups).
Landing copies pending files into the document tables as one row per array element,
all stamped with one landing time, and adds them to the landing folder's listing.
Pretty-printed files cannot be split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import kind_of
from touchline.session import checkpointed
from touchline.sources.landing import read_source_files
from touchline.sources.tables import TABLE_SCHEMAS, stored

DOC_TABLE_OF_KIND = {"matches": "match_docs", "events": "event_docs", "lineups": "lineup_docs"}

# The source file that lists the competition seasons.
CATALOG = "competitions.json"


def landed_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landing folder's listing (path, n_bytes, modified_at); empty before the first landing."""
    listing = stored(spark, f"{landing_root.rstrip('/')}/landed_files.parquet")
    return spark.createDataFrame([], TABLE_SCHEMAS["landed_files"]) if listing is None else listing


def land_documents(spark: SparkSession, source_dir: str, pending: DataFrame, landing_root: str) -> DataFrame:
    """Copy the pending paths from `source_dir` into the tables under `landing_root` (see `land_files`)."""
    return land_files(read_source_files(spark, source_dir), pending, landing_root)


def land_files(files: DataFrame, pending: DataFrame, landing_root: str) -> DataFrame:
    """Copy the pending paths among `files` (path, n_bytes, modified_at, text) into the tables under `landing_root`.

    Match lists, events and lineups go to the document tables, `competitions.json` to the
    typed catalog. Fails, before writing anything, when a pending path has no source file
    or a file is not a JSON array. Paths already in the listing are skipped, so a rerun lands
    nothing. The listing is written last; when a run stopped before that, the next one
    skips what the tables hold already. Returns one row per landed path with its kind and
    element count.
    """
    spark, root = files.sparkSession, landing_root.rstrip("/")
    wanted = checkpointed(pending.select("path").distinct().join(landed_listing(spark, root).select("path"), "path", "left_anti"))
    missing = wanted.join(files.select("path"), "path", "left_anti").limit(5).collect()
    if missing:
        raise FileNotFoundError(f"pending files missing from the source: {[r.path for r in missing]}")
    todo = checkpointed(files.join(wanted, "path").select(
        "path", F.col("n_bytes").cast("bigint"), F.col("modified_at").cast("timestamp"),
        F.from_json("text", "array<string>").alias("elements")))
    broken = todo.where(F.col("elements").isNull()).select("path").limit(5).collect()
    if broken:
        raise ValueError(f"invalid JSON in {[r.path for r in broken]}")
    landed_at = datetime.datetime.now(datetime.timezone.utc)
    for kind, table in DOC_TABLE_OF_KIND.items():
        target = f"{root}/{table}.parquet"
        own = todo.where(kind_of(F.col("path")) == kind)
        before = stored(spark, target)
        if before is not None:
            held = before.select(F.col("file_name").alias("path"), "landed_at").distinct()
            own = own.join(held, (own["path"] == held["path"]) & (held["landed_at"] >= own["modified_at"]), "left_anti")
        own.select(F.col("path").alias("file_name"), F.lit(landed_at).cast("timestamp").alias("landed_at"),
                   F.posexplode("elements").alias("element", "doc")).write.mode("append").parquet(target)
    _land_catalog(todo.where(F.col("path") == CATALOG), f"{root}/competitions.parquet")
    todo.select("path", "n_bytes", "modified_at").write.mode("append").parquet(f"{root}/landed_files.parquet")
    return todo.select("path", F.regexp_replace(kind_of(F.col("path")), r"\.json$", "").alias("kind"),
                       F.size("elements").cast("bigint").alias("n_elements"))


def _land_catalog(files: DataFrame, target: str) -> None:
    """Add the catalog's rows that the competitions table does not hold yet."""
    schema = TABLE_SCHEMAS["competitions"]
    rows = files.select(F.explode("elements").alias("doc")).select(F.from_json("doc", schema).alias("c")).select("c.*")
    before = stored(files.sparkSession, target)
    (rows if before is None else rows.subtract(before)).write.mode("append").parquet(target)

