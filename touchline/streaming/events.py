"""Streaming and incremental jobs over event documents.

stream_flatten_events         events, shots and passes kept current as files land
stream_team_match_xg          per-match team xG, current after every batch
stream_pressure_success       per-match team pressing, current after every batch
stream_player_shooting_stats  the shooting KPI view, current after every batch
incremental_match_merge       the same merge run as scheduled batches over new landings

Per-match results depend only on that match's events, so a batch recomputes only the
matches it touched, from their rows in the landing log, and writes them to a result
log under the same batch id, with one marker per touched match. The result of a
match is read from the latest batch that touched it. Work per batch therefore grows
with the batch, not with the history; the shooting view keeps per-match partial sums
and adds them up at read, which keeps distinct match counts exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.functions.expressions import round_dec
from touchline.operators import flatten as fl
from touchline.operators import kpis
from touchline.plans.reload import event_columns_of_all_tables, event_tables
from touchline.session import checkpointed
from touchline.sources.documents import current_of, documents_of, landing_rows, parse_event_docs
from touchline.streaming.log import AppliedLandings, LandingLog, MatchTables, run_document_stream

PART = ["match_id"]


def wide_rows(event_docs: DataFrame) -> DataFrame:
    """Every event element of a batch with event, shot and pass columns (not reduced)."""
    cols = [c.alias(n) for n, c in event_columns_of_all_tables().items()]
    return landing_rows(parse_event_docs(event_docs), PART, cols, keep=fl._has_id(), reduce=False)


def shot_rows(event_docs: DataFrame) -> DataFrame:
    """Shots of a batch plus one validity marker per landing."""
    cols = [c.alias(n) for n, c in fl.shot_columns().items() if n in ("team", "player_id", "player_name",
                                                                       "shot_outcome", "xg")]
    return landing_rows(parse_event_docs(event_docs, {"shot"}), PART, cols, keep=fl.is_shot() & fl._has_id())


def pressing_rows(event_docs: DataFrame) -> DataFrame:
    """Pressures and ball recoveries of a batch plus one validity marker per landing."""
    ev = fl.event_columns()
    cols = [ev[k].alias(k) for k in ("event_id", "index", "event_type", "team")]
    keep = fl._j().type.getField("name").isin("Pressure", "Ball Recovery") & fl._has_id()
    return landing_rows(parse_event_docs(event_docs, set()), PART, cols, keep=keep)


def resolved(log: LandingLog, matches: DataFrame | None = None) -> DataFrame | None:
    """Current rows from the log, for all matches or only those in `matches`.

    With `matches`, only their buckets of the log are read, then narrowed to them.
    """
    rows = log.read(keys=matches)
    if rows is None:
        return None
    if matches is not None:
        ids = matches.select(F.col("match_id").alias("wanted"))
        rows = rows.join(ids, rows["match_id"].eqNullSafe(ids["wanted"]), "left_semi")
    return current_of(rows, PART)


class EventStreamJob:
    """Event documents into a landing log, with per-match results kept per batch.

    `per_match` turns the current rows of some matches into result rows keyed by
    match_id; `finish` turns the latest result rows of every match into the result.
    """

    def __init__(self, spark: SparkSession, root: str, batch_rows: Callable[[DataFrame], DataFrame],
                 per_match: Callable[[DataFrame], DataFrame] = lambda df: df,
                 finish: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = LandingLog(spark, f"{self.root}/log")
        self.results = LandingLog(spark, f"{self.root}/results")
        self.batch_rows = batch_rows
        self.per_match = per_match
        self.finish = finish or (lambda df: df)

    def log_batch(self, batch: DataFrame, batch_id: int | str) -> DataFrame:
        """Add a batch to the landing log; returns the matches it touched."""
        self.log.write_batch(batch_id, self.batch_rows(batch))
        written = self.spark.read.parquet(f"{self.log.root}/batch={batch_id}")
        return checkpointed(written.select("match_id").distinct())

    def apply_batch(self, batch: DataFrame, batch_id: int | str) -> None:
        touched = self.log_batch(batch, batch_id)
        out = self.per_match(resolved(self.log, touched))
        markers = touched.select("match_id", F.lit(True).alias("_marker"))
        rows = out.withColumn("_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
        self.results.write_batch(batch_id, rows.withColumn("_batch", F.lit(str(batch_id))))

    def run(self, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
        run_document_stream(self.spark, source, file_glob, f"{self.root}/checkpoint", self.apply_batch,
                            max_files_per_trigger)

    def result(self, schema=None) -> DataFrame:
        """The current result: per match, the rows of the latest batch that touched it."""
        rows = self.results.read()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        # Batch ids of one job are all numbers or all timestamps of one width.
        latest = F.max(F.struct(F.length("_batch"), F.col("_batch"))).over(Window.partitionBy("match_id"))
        cur = rows.withColumn("_latest", latest.getField("_batch")).where(
            (F.col("_batch") == F.col("_latest")) & ~F.col("_marker")).drop("_batch", "_latest", "_marker")
        return self.finish(cur)


class EventTablesJob(EventStreamJob):
    """Event documents into stored events, shots and passes tables, in which each batch replaces the matches it touched."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, wide_rows)
        self.tables = MatchTables(spark, f"{self.root}/tables", {name: S.FLAT_TABLES[name] for name in ("events", "shots", "passes")})

    def apply_batch(self, batch: DataFrame, batch_id: int | str) -> None:
        touched = self.log_batch(batch, batch_id)
        self.tables.replace(touched, event_tables(checkpointed(resolved(self.log, touched))))

    def result(self, table: str = "events") -> DataFrame:
        """One of the stored tables as it is now."""
        return self.tables.read(table)


def team_match_xg_job(spark: SparkSession, root: str) -> EventStreamJob:
    return EventStreamJob(spark, root, shot_rows, per_match=kpis.team_match_xg)


def pressing_job(spark: SparkSession, root: str) -> EventStreamJob:
    def per_match(cur):
        return kpis.team_match_pressing(kpis.pressure_success(cur))

    return EventStreamJob(spark, root, pressing_rows, per_match=per_match)


def _match_shooting_partials(shots: DataFrame) -> DataFrame:
    return shots.groupBy("match_id", *kpis.PLAYER_KEY).agg(
        F.count("*").alias("shots"),
        F.count_if(F.col("shot_outcome").isin("Saved", "Goal")).alias("on_target"),
        F.count_if(F.col("shot_outcome") == "Goal").alias("goals"),
        F.sum("xg").alias("sum_xg"),
    )


def _shooting_from_partials(partials: DataFrame) -> DataFrame:
    g = partials.groupBy(*kpis.PLAYER_KEY).agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("shots").alias("total_shots"),
        F.sum("on_target").alias("shots_on_target"),
        F.sum("goals").alias("goals"),
        F.sum("sum_xg").alias("_sum_xg"),
    )
    return g.select(*kpis.PLAYER_KEY, *[F.col(c).cast("bigint") for c in
                                        ("matches_played", "total_shots", "shots_on_target", "goals")],
                    round_dec(F.col("_sum_xg"), 2).alias("total_xg"))


def shooting_stats_job(spark: SparkSession, root: str) -> EventStreamJob:
    return EventStreamJob(spark, root, shot_rows, per_match=_match_shooting_partials,
                          finish=_shooting_from_partials)


def incremental_match_merge(spark: SparkSession, event_docs: DataFrame, root: str) -> DataFrame:
    """Merge the landings not applied yet into the stored events, shots and passes.

    A scheduled batch version of the stream. A ledger of applied landings, written after
    the batch, decides what is new, so landings of one time, late ones and those of a
    stopped run all arrive, and none twice.
    """
    job = EventTablesJob(spark, root)
    ledger = AppliedLandings(spark, f"{job.root}/applied")
    batch_id, landings = ledger.pending(event_docs)
    if not landings.isEmpty():
        job.apply_batch(documents_of(landings, event_docs), batch_id)
        ledger.complete(batch_id, landings)
    return job.result()
