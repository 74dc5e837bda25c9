"""Event tables stored so that a lookup reads few of their files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.store import TableStore, new_version_id

# How each table is cut into files, and the columns that it is looked up by. Events of one type lie
# in a folder of their own.
LAYOUT = {
    "events": (["match_id", "index"], ["match_id", "event_type", "player_id"]),
    "shots": (["player_id", "match_id"], ["match_id", "player_id"]),
    "passes": (["player_id", "match_id"], ["match_id", "player_id"]),
}
FOLDERS = {"events": ["event_type"]}

# Rows that a range of files should have, and how many ranges small tables get.
FILE_ROWS = 2_000_000
LEAST_RANGES = 8


def store_clustered(tables: dict[str, DataFrame], store: TableStore, file_rows: int = FILE_ROWS) -> str:
    """Write events, shots and passes in ranges of `LAYOUT`, and publish them together; returns the version.

    Within a file rows are sorted, so that Parquet's statistics skip most of it. Bloom filters on
    ids that a file is not sorted by tell which files lack one. Ranges split a hot player or match.
    """
    version = new_version_id()
    for name, (order, looked_up) in LAYOUT.items():
        rows, folders = tables[name], FOLDERS.get(name, [])
        ranges = max(rows.count() // file_rows + 1, LEAST_RANGES)
        ranged = rows.repartitionByRange(ranges, *folders, *order, "event_id").sortWithinPartitions(*folders, *order)
        writer = ranged.write.option("maxRecordsPerFile", 2 * file_rows)
        for column in {"event_id", *looked_up} - {order[0], *folders}:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.partitionBy(*folders).parquet(store.path(name, version))
    store.publish(version)
    return version


def lookup_costs(store: TableStore, version: str) -> DataFrame:
    """For each table and column it is looked up by: its files, and how many of them a value is in on average and at most."""
    parts = []
    for name, (_, looked_up) in LAYOUT.items():
        rows = store.read(name, version=version).select(*looked_up, F.col("_metadata.file_path").alias("file"))
        files = rows.agg(F.count_distinct("file").alias("files"))
        for column in looked_up:
            holding = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count_distinct("file").alias("n"))
            found = holding.agg(F.avg("n").alias("mean_files_read"), F.max("n").alias("most_files_read"))
            parts.append(files.join(found).select(F.lit(name).alias("table_name"), F.lit(column).alias("looked_up_by"), "files", "mean_files_read", "most_files_read"))
    return reduce(DataFrame.unionByName, parts)
