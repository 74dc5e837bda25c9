"""The load job: flatten current documents into six tables, check them, publish all or none.

Event documents are parsed and resolved once into a wide staging table carrying the
event, shot and pass columns; events, shots, passes and players are projections of
it, so the costly JSON parse runs once per document. All six tables are written to a
new version folder; key and reference checks then run on the stored tables, and only
when both are empty is the version published. Otherwise the violations are kept
beside the unpublished version and the previous tables stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.operators import flatten as fl
from touchline.operators import kpis, quality
from touchline.plans.store import TABLE_ORDER, TableStore, create_tables, new_version_id, publish_in_catalog, remove_own_folder


def event_columns_of_all_tables() -> dict[str, Column]:
    """The columns of the events, shots and passes tables, and which of the last two an event is in."""
    return {**fl.pass_columns(), **fl.shot_columns(), **fl.event_columns(), "_is_shot": fl.is_shot(), "_is_pass": fl.is_pass()}


def wide_events(event_docs: DataFrame) -> DataFrame:
    """Every current event with the columns of the events, shots and passes tables."""
    return fl.current_events(event_docs, event_columns_of_all_tables())


def event_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """The events, shots and passes tables out of `wide_events`."""
    return {
        "events": wide.select(*S.EVENTS.fieldNames()),
        "shots": wide.where("_is_shot").select(*S.SHOTS.fieldNames()),
        "passes": wide.where("_is_pass").select(*S.PASSES.fieldNames()),
    }


def build_tables(spark: SparkSession, store: TableStore, version: str, match_docs: DataFrame,
                 event_docs: DataFrame, lineup_docs: DataFrame) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the six flat tables of `version`; returns them as stored, and their row counts."""
    wide_path = store.path("events_wide", version)
    wide_events(event_docs).write.mode("overwrite").parquet(wide_path)
    staged = {
        "matches": fl.flatten_matches(match_docs),
        **event_tables(spark.read.parquet(wide_path)),
        "lineups": fl.flatten_lineups(lineup_docs),
    }
    counts = store.stage(version, staged)
    counts |= store.stage(version, {"players": fl.extract_players(store.read("events", version=version))})
    remove_own_folder(spark, wide_path)
    return {n: store.read(n, version=version) for n in TABLE_ORDER}, counts


KPI_VIEWS = ["player_shooting_stats", "player_passing_stats", "team_pressing_stats", "match_xg_summary",
             "top_chance_creators"]


def kpi_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five KPI views over the flat tables."""
    pressing = kpis.pressure_success(tables["events"].where(F.col("event_type").isin("Pressure", "Ball Recovery")))
    return {
        "player_shooting_stats": kpis.player_shooting_stats(tables["shots"]),
        "player_passing_stats": kpis.player_passing_stats(tables["passes"]),
        "team_pressing_stats": kpis.team_pressing_stats(kpis.team_match_pressing(pressing)),
        "match_xg_summary": kpis.match_xg_summary(tables["matches"], kpis.team_match_xg(tables["shots"])),
        "top_chance_creators": kpis.top_chance_creators(tables["passes"]),
    }


def reload_tables(spark: SparkSession, match_docs: DataFrame, event_docs: DataFrame, lineup_docs: DataFrame,
                  store: TableStore | None = None, database: str = "touchline") -> DataFrame:
    """Replace all six stored tables and the five KPI snapshots over them together, or none of them.

    Returns one row per table with its stored row count after the job and whether this
    run published. Rows are counted as they are written. An empty input publishes empty tables; a
    rerun with the same input publishes the same rows.
    """
    store = store or TableStore(spark)
    create_tables(spark, store, database)
    version = new_version_id()
    tables, counts = build_tables(spark, store, version, match_docs, event_docs, lineup_docs)
    violations = quality.check_primary_keys(tables).select(
        "table_name", F.lit("primary key").alias("check"), "key_value", "n_rows").unionByName(
        quality.check_foreign_keys(tables).select(
            "table_name", F.concat(F.lit("reference "), F.col("column_name")).alias("check"), "key_value", "n_rows"))
    clean = store.stage(version, {"violations": violations})["violations"] == 0
    if clean:
        counts |= store.stage(version, kpi_views(tables))
        publish_in_catalog(spark, store, database, version, counts)
    current = store.row_counts()
    return spark.createDataFrame([(n, current.get(n, 0), clean) for n in TABLE_ORDER], "table_name string, row_count bigint, published boolean")


def materialize_kpis(spark: SparkSession, store: TableStore | None = None) -> DataFrame:
    """How many rows the snapshot of each KPI view has that was published with the stored tables.

    `reload_tables` stores the snapshots, and one marker publishes them with their tables, so they are
    never older than these. Reports read them with `store.read(<view name>)`.
    """
    current = (store or TableStore(spark)).row_counts()
    return spark.createDataFrame([(v, current.get(v, 0)) for v in KPI_VIEWS], "view_name string, row_count bigint")
