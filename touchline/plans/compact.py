"""Compaction of raw document tables, so that files which land again don't grow storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.store import TableStore, new_version_id
from touchline.session import checkpointed
from touchline.sources.documents import landing_summary, validity_flags

_ROW = ["file_name", "landed_at", "element"]


def without_superseded(docs: DataFrame) -> DataFrame:
    """`docs` without landings older than their file's latest valid one, and with each row once.

    Broken landings after that one stay, and so do all landings of a file that has no valid one.
    """
    landings = landing_summary(validity_flags(docs)).where("bad_elements = 0")
    current = landings.groupBy("file_name").agg(F.max("landed_at").alias("current_at"))
    return docs.join(current, "file_name", "left").where("current_at is null or landed_at >= current_at").dropDuplicates(_ROW).select(*docs.columns)


def compact_documents(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write compacted document tables as one new version of `store`; what changed, one row per table.

    The tables that are read stay as they are, and the store's earlier version stays readable
    until the new one is complete.
    """
    version = new_version_id()
    store.stage(version, {name: without_superseded(docs) for name, docs in tables.items()})
    store.publish(version)

    def size(name: str, docs: DataFrame, when: str) -> DataFrame:
        per_landing = docs.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("n"))
        return per_landing.agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("landings"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(when).alias("when"), "*")

    sizes = [size(n, docs, "before") for n, docs in tables.items()] + [size(n, store.read(n, version=version), "after") for n in tables]
    of = lambda column, when: F.max(F.when(F.col("when") == when, F.col(column)))
    return checkpointed(reduce(DataFrame.unionByName, sizes)).groupBy("table_name").agg(
        of("files", "before").alias("files"), (of("landings", "before") - of("landings", "after")).alias("landings_removed"),
        of("n", "before").alias("rows_before"), of("n", "after").alias("rows_after"))
