"""Upserting season match lists into a matches table keyed by match_id.

Each valid landing of a match list is a batch of upserts: it inserts new match ids
and replaces existing ones; a match missing from a later landing keeps its last
values, and elements lacking a required field neither insert nor replace. The stored
rows carry the landing they came from, so applying a batch is a merge that keeps, per
match id, the row of the latest landing: replaying a batch changes nothing and an
older landing never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.operators import flatten as fl
from touchline.plans.store import TableStore
from touchline.sources.documents import documents_of, landing_rows, parse_match_docs
from touchline.streaming.log import AppliedLandings, LandingLog, run_document_stream

PART = ["file_name"]


def match_rows(match_docs: DataFrame) -> DataFrame:
    """Complete match elements of a batch plus one validity marker per landing."""
    cols = [c.alias(n) for n, c in fl.match_columns().items()]
    keep = fl._all_present(fl.match_required_fields())
    return landing_rows(parse_match_docs(match_docs), PART, cols, keep=keep)


def latest_per_match(rows: DataFrame) -> DataFrame:
    """Per match id, the values of the latest valid landing that lists it completely.

    Landing validity is the minimum over all of the landing's rows and markers, which
    may come from several batches; ties between files landed at the same instant go
    to the larger file name.
    """
    w = Window.partitionBy("file_name", "landed_at")
    valid = rows.withColumn("_ok", F.min("is_object").over(w)).where(F.col("_ok") & F.col("_kept"))
    order = F.struct("landed_at", "file_name", "element")
    latest = valid.groupBy("match_id").agg(
        F.max_by(F.struct(*S.MATCHES.fieldNames()), order).alias("m"))
    return latest.where(F.col("match_id").isNotNull()).select("m.*")


def upsert_matches_latest(spark: SparkSession, match_docs: DataFrame, root: str) -> DataFrame:
    """Merge the match-list landings not applied yet into the stored table.

    A ledger of applied landings, written after the table is republished, decides what is new. A
    rerun with the same input changes nothing; a stopped run is completed by the next.
    """
    root = root.rstrip("/")
    log = LandingLog(spark, f"{root}/log", key="file_name")
    store = TableStore(spark, f"{root}/results")
    ledger = AppliedLandings(spark, f"{root}/applied")
    batch_id, landings = ledger.pending(match_docs)
    if not landings.isEmpty():
        log.write_batch(batch_id, match_rows(documents_of(landings, match_docs)))
        version = f"{batch_id:012d}"
        store.stage(version, {"matches": latest_per_match(log.read())})
        store.publish(version)
        ledger.complete(batch_id, landings)
    return store.read("matches", S.MATCHES)


def stream_match_upsert(spark: SparkSession, source: str, root: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply match-list landings as a stream of upserts; the table is republished per batch."""
    root = root.rstrip("/")
    log = LandingLog(spark, f"{root}/log", key="file_name")
    store = TableStore(spark, f"{root}/results")

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch_id, match_rows(batch))
        version = f"{batch_id:012d}"
        store.stage(version, {"matches": latest_per_match(log.read())})
        store.publish(version)

    run_document_stream(spark, source, file_glob, f"{root}/checkpoint", apply, max_files_per_trigger)
    return store.read("matches", S.MATCHES)
