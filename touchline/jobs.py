"""Runnable jobs: each takes a session and the folder holding the landing tables.

Every job reads the raw landing tables (`match_docs`, `event_docs`, `lineup_docs`,
`competitions`, `landed_files`) from `data_dir`, so its work grows with them, and
returns a DataFrame. Jobs that store tables (loads, merges, streams, snapshots) keep
them under the session's shared folder, `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.operators import flatten as fl
from touchline.operators import kpis, measures, quality, reports, seasons
from touchline.plans.store import new_version_id
from touchline.sources import documents
from touchline.sources.tables import read_docs, read_table

# --------------------------------------------------------------------------- inputs


def _match_docs(spark, d):
    return read_docs(spark, d, "match_docs")


def _event_docs(spark, d):
    return read_docs(spark, d, "event_docs")


def _lineup_docs(spark, d):
    return read_docs(spark, d, "lineup_docs")


def _matches(spark, d):
    return fl.flatten_matches(_match_docs(spark, d))


def _shots(spark, d, cols=None):
    """The shots table, or only `cols` of it (match_id always comes along).

    KPI jobs ask for the few columns they read: the map-side step that drops repeated
    rows groups by every carried column, so narrower rows mean a narrower shuffle.
    """
    if cols is None:
        return fl.extract_shots(_event_docs(spark, d))
    wanted = fl.shot_columns(cols)
    return fl.current_events(_event_docs(spark, d), wanted, keep=fl.is_shot(), needs=("shot",))


def _passes(spark, d, cols=None):
    """The passes table, or only `cols` of it (match_id always comes along)."""
    if cols is None:
        return fl.extract_passes(_event_docs(spark, d))
    wanted = fl.pass_columns(cols)
    return fl.current_events(_event_docs(spark, d), wanted, keep=fl.is_pass(), needs=("pass",))


SHOOTING_COLS = ("player_id", "player_name", "team", "shot_outcome", "xg")
PASSING_COLS = ("player_id", "player_name", "team", "pass_outcome", "pass_length", "pass_through_ball",
                "pass_switch")


def _events(spark, d):
    return fl.flatten_events(_event_docs(spark, d))


def _pressing_events(spark, d):
    """Only Pressure and Ball Recovery events, the input of the pressing band."""
    cols = {k: v for k, v in fl.event_columns().items() if k in ("event_id", "index", "event_type", "team")}
    keep = fl._j().type.getField("name").isin("Pressure", "Ball Recovery")
    return fl.current_events(_event_docs(spark, d), cols, keep=keep)


def flat_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six flat tables, each as a lazy DataFrame over the raw documents."""
    events = _events(spark, data_dir)
    return {
        "matches": _matches(spark, data_dir),
        "players": fl.extract_players(events),
        "events": events,
        "shots": _shots(spark, data_dir),
        "passes": _passes(spark, data_dir),
        "lineups": fl.flatten_lineups(_lineup_docs(spark, data_dir)),
    }


def stored_flat_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six flat tables for jobs that read all of them: event documents are parsed once and kept as a checkpoint."""
    from touchline.plans.reload import event_tables, wide_events
    from touchline.session import checkpointed

    found = event_tables(checkpointed(wide_events(_event_docs(spark, data_dir))))
    return {"matches": _matches(spark, data_dir), "players": fl.extract_players(found["events"]), **found,
            "lineups": fl.flatten_lineups(_lineup_docs(spark, data_dir))}


def key_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six flat tables reduced to their key and reference columns.

    Each has exactly the rows of its full table, so key checks and row counts give the
    same answers. Events, shots, passes and players all come from one parse of the
    event documents: each resolved event carries flags for being a shot or a pass, and
    the narrow result is checkpointed while the checks read it several times.
    """
    from touchline.session import checkpointed

    cols = {
        "event_id": fl.event_columns()["event_id"],
        "player_id": fl.event_columns()["player_id"],
        "_is_shot": fl.is_shot(),
        "_is_pass": fl.is_pass(),
    }
    events = checkpointed(fl.current_events(_event_docs(spark, data_dir), cols))
    return {
        "matches": fl.current_matches(_match_docs(spark, data_dir), {"match_id": fl.match_columns()["match_id"]}),
        "players": events.where(F.col("player_id").isNotNull()).select("player_id").distinct(),
        "events": events,
        "shots": events.where("_is_shot").select("event_id", "match_id"),
        "passes": events.where("_is_pass").select("event_id", "match_id"),
        "lineups": fl.flatten_lineups(_lineup_docs(spark, data_dir)).select("match_id", "player_id"),
    }


# --------------------------------------------------------------------------- landing


def current_file_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.current_file_landings(_match_docs(spark, data_dir), _event_docs(spark, data_dir),
                                           _lineup_docs(spark, data_dir))


def rejected_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.rejected_landings(_match_docs(spark, data_dir), _event_docs(spark, data_dir),
                                       _lineup_docs(spark, data_dir))


def landing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landing of a file changed, so that unchanged copies need not be processed again."""
    from touchline.sources import changes

    return changes.landing_changes(_match_docs(spark, data_dir), _event_docs(spark, data_dir), _lineup_docs(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.required_field_violations(_match_docs(spark, data_dir), _event_docs(spark, data_dir),
                                        _lineup_docs(spark, data_dir))


def match_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_score_corrections(_match_docs(spark, data_dir))


# --------------------------------------------------------------------------- flat tables


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matches(spark, data_dir)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def extract_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shots(spark, data_dir)


def extract_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passes(spark, data_dir)


def flatten_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flatten_lineups(_lineup_docs(spark, data_dir))


def extract_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.extract_players(_events(spark, data_dir))


def events_of_type(spark: SparkSession, data_dir: str, event_type: str = "Pressure") -> DataFrame:
    return fl.events_of_type(_event_docs(spark, data_dir), event_type)


def event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.event_details(_event_docs(spark, data_dir))


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = {k: v for k, v in fl.event_columns().items() if k in ("event_type",)}
    return quality.event_type_mix(fl.current_events(_event_docs(spark, data_dir), cols))


def event_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the provider sends, by event type, to notice changes of the format."""
    from touchline.operators import fields

    return fields.event_field_catalog(_event_docs(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = key_tables(spark, data_dir)
    others = {n: tables[n] for n in ("matches", "players", "lineups")}
    return quality.check_event_keys(tables["events"]).unionByName(quality.check_primary_keys(others))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(key_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(key_tables(spark, data_dir))


def player_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = {k: v for k, v in fl.event_columns().items() if k in ("player_id", "player_name", "team")}
    return quality.player_identity_conflicts(
        fl.current_events(_event_docs(spark, data_dir), cols, keep=fl._j().player.id.isNotNull()))


def score_vs_shot_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    keep = fl.is_shot() & (fl._j().shot.outcome.getField("name") == "Goal") & ~F.coalesce(
        fl._j().period == 5, F.lit(False))
    goals = fl.current_events(_event_docs(spark, data_dir), {"team": fl.shot_columns()["team"]}, keep=keep,
                              needs=("shot",))
    return quality.score_vs_shot_goals(_matches(spark, data_dir), goals)


# --------------------------------------------------------------------------- KPI views


def player_shooting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.player_shooting_stats(_shots(spark, data_dir, SHOOTING_COLS))


def player_passing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.player_passing_stats(_passes(spark, data_dir, PASSING_COLS))


def pressure_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.pressure_success(_pressing_events(spark, data_dir))


def team_match_pressing(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.team_match_pressing(pressure_success(spark, data_dir))


def team_pressing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.team_pressing_stats(team_match_pressing(spark, data_dir))


def team_match_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.team_match_xg(_shots(spark, data_dir, ("team", "xg")))


def match_xg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.match_xg_summary(_matches(spark, data_dir), team_match_xg(spark, data_dir))


def top_chance_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_chance_creators(_passes(spark, data_dir, PASSING_COLS)).orderBy(
        F.col("key_passes").desc(), *[F.col(c).asc_nulls_first() for c in kpis.PLAYER_KEY])


def player_match_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.player_match_shooting(_shots(spark, data_dir, SHOOTING_COLS))


# --------------------------------------------------------------------------- reports


def shots_on_target_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shots_on_target_pct(player_shooting_stats(spark, data_dir))


def shooting_scatter(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    return reports.shooting_scatter(player_shooting_stats(spark, data_dir), team)


def tournament_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tournament_overview(match_xg_summary(spark, data_dir))


def team_match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_match_sides(match_xg_summary(spark, data_dir))


def team_xg_vs_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_xg_vs_goals(team_match_sides(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: str, source: str = "shooting") -> DataFrame:
    view = player_shooting_stats if source == "shooting" else player_passing_stats
    return reports.distinct_teams(view(spark, data_dir))


def goals_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.goals_per_match(player_shooting_stats(spark, data_dir))


def xg_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.xg_per_match(player_shooting_stats(spark, data_dir))


def xg_overperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.xg_overperformance(player_shooting_stats(spark, data_dir))


def pass_completion_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.pass_completion_pct(player_passing_stats(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI measures overall and by competition, season, team, and team and season, from one parse of the events."""
    from touchline.plans.reload import event_tables, wide_events
    from touchline.session import checkpointed

    found, matches = event_tables(checkpointed(wide_events(_event_docs(spark, data_dir)))), _matches(spark, data_dir)
    return measures.kpi_rollup(seasons.player_season_shooting(found["shots"], matches), seasons.player_season_passing(found["passes"], matches))


def qualified_passers(spark: SparkSession, data_dir: str, min_passes: int = 50) -> DataFrame:
    return reports.qualified_passers(player_passing_stats(spark, data_dir), min_passes)


def shot_map(spark: SparkSession, data_dir: str, player_name: str | None = None) -> DataFrame:
    """Shots of one named player; without a name, of the player with the most shots.

    The default player is chosen inside the plan (a scalar subquery), not collected;
    the shots it is chosen from are checkpointed, so they are resolved once for both uses.
    """
    from touchline.session import checkpointed

    shots = _shots(spark, data_dir)
    if player_name is not None:
        return reports.shot_map(shots, _matches(spark, data_dir), player_name)
    shots = checkpointed(shots)
    busiest = (
        shots.where(F.col("player_name").isNotNull())
        .groupBy("player_name").count()
        .orderBy(F.col("count").desc(), "player_name").limit(1)
        .select("player_name").scalar()
    )
    m = _matches(spark, data_dir)
    label = F.concat(F.col("home_team"), F.lit(" vs "), F.col("away_team"))
    return (
        shots.where(F.col("player_name") == busiest)
        .join(m.select("match_id", "match_date", label.alias("match")), "match_id")
        .select("event_id", "player_name", "match_date", "minute", "location_x", "location_y", "xg",
                "shot_outcome", "shot_technique", "shot_body_part", "match")
        .orderBy(F.col("match_date").asc_nulls_last(), F.col("minute").asc_nulls_last(), "event_id")
    )


def top_shooters(spark: SparkSession, data_dir: str, k: int = 10, team: str | None = None) -> DataFrame:
    return reports.top_shooters(player_shooting_stats(spark, data_dir), k, team)


def top_passers(spark: SparkSession, data_dir: str, k: int = 10, team: str | None = None) -> DataFrame:
    return reports.top_passers(player_passing_stats(spark, data_dir), k, 50, team)


def top_through_balls(spark: SparkSession, data_dir: str, k: int = 15, team: str | None = None) -> DataFrame:
    return reports.top_through_balls(player_passing_stats(spark, data_dir), k, team)


def top_switches(spark: SparkSession, data_dir: str, k: int = 15, team: str | None = None) -> DataFrame:
    return reports.top_switches(player_passing_stats(spark, data_dir), k, team)


def pressing_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pressing_intensity_ranking(team_pressing_stats(spark, data_dir))


def pressing_success_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pressing_success_ranking(team_pressing_stats(spark, data_dir))


def biggest_xg_gaps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.biggest_xg_gaps(match_xg_summary(spark, data_dir), k)


def matches_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.matches_by_date(match_xg_summary(spark, data_dir))


def chance_creator_ranking(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    return reports.chance_creator_ranking(kpis.top_chance_creators(_passes(spark, data_dir, PASSING_COLS)), team)


# --------------------------------------------------------------------------- seasons


def player_season_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.player_season_shooting(_shots(spark, data_dir, SHOOTING_COLS), _matches(spark, data_dir))


def player_season_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.player_season_passing(_passes(spark, data_dir, PASSING_COLS), _matches(spark, data_dir))


def team_season_pressing(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.team_season_pressing(team_match_pressing(spark, data_dir), _matches(spark, data_dir))


def team_season_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = kpis.match_xg_summary(_matches(spark, data_dir), team_match_xg(spark, data_dir),
                                    carry=seasons.SEASON)
    return seasons.team_season_xg(summary)


def league_table_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's points and place after every match date of a season."""
    return seasons.league_table_by_date(_matches(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = {k: v for k, v in fl.event_columns().items() if k in ("player_id",)}
    events = fl.current_events(_event_docs(spark, data_dir), cols)
    return seasons.approx_distinct_players(events, _matches(spark, data_dir))


def approx_xg_quantiles_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.approx_xg_quantiles_by_team(_shots(spark, data_dir, ("team", "xg")))


# --------------------------------------------------------------------------- playing time and play


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes on the pitch per match and player, the denominator of rates per 90 minutes."""
    from touchline.operators import playing_time

    columns = {k: v for k, v in fl.event_columns().items() if k in ("period", "timestamp")}
    return playing_time.player_minutes(read_docs(spark, data_dir, "final_lineup_docs"),
                                       fl.current_events(_event_docs(spark, data_dir), columns))


def player_per90_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots, xG, passes and pressures per 90 minutes on the pitch, by season and player."""
    from touchline.operators import playing_time
    from touchline.session import checkpointed

    columns = {k: v for k, v in fl.event_columns().items() if k in ("period", "timestamp")}
    events = checkpointed(fl.current_events(_event_docs(spark, data_dir), columns | playing_time.counted_events(),
                                            needs=("shot", "pass")))
    minutes = playing_time.player_minutes(read_docs(spark, data_dir, "final_lineup_docs"), events)
    return playing_time.player_per90_rates(minutes, events, _matches(spark, data_dir))


def player_on_pitch_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances a team creates and concedes while each player is on the pitch, to value those who rarely shoot."""
    from touchline.operators import playing_time
    from touchline.session import checkpointed

    columns = {k: v for k, v in fl.event_columns().items() if k in ("period", "timestamp", "team")}
    counted = {k: v for k, v in playing_time.counted_events().items() if k in ("shot", "xg")}
    events = checkpointed(fl.current_events(_event_docs(spark, data_dir), columns | counted, needs=("shot",)))
    return playing_time.player_on_pitch_xg(read_docs(spark, data_dir, "final_lineup_docs"), events)


def shot_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shot with the pass that set it up: true key passes."""
    from touchline.operators import possession

    return possession.shot_assists(_event_docs(spark, data_dir))


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possessions with the zone they start in, their length and whether they end in a shot."""
    from touchline.operators import possession

    return possession.possession_chains(_event_docs(spark, data_dir))


def match_expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's chances of a home win, a draw and an away win, given its shots."""
    shot = fl.shot_columns(["team", "xg"])
    columns = {"team": shot["team"], "xg": F.when(fl.is_shot(), shot["xg"]), "is_shot": fl.is_shot(),
               "period": fl.event_columns()["period"]}
    return kpis.match_expected_points(_matches(spark, data_dir),
                                      fl.current_events(_event_docs(spark, data_dir), columns, needs=("shot",)))


def timed_press_regains(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """How often each team has the ball within seconds of a pressure, beside the count by event indexes."""
    from touchline.operators import possession

    return possession.timed_press_regains(_event_docs(spark, data_dir), seconds)


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """What having the ball is worth in each zone of the pitch."""
    from touchline.operators import threat

    return threat.expected_threat_grid(_event_docs(spark, data_dir))


def player_threat_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each player's passes and carries add to the chance of a goal."""
    from touchline.operators import threat

    return threat.player_threat_added(_event_docs(spark, data_dir))


# --------------------------------------------------------------------------- incremental landing


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.sources import landing

    return landing.pending_downloads(read_table(spark, data_dir, "competitions"), _match_docs(spark, data_dir),
                                     read_table(spark, data_dir, "landed_files"))


def stale_match_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.sources import landing

    return landing.stale_match_lists(read_table(spark, data_dir, "competitions"),
                                     read_table(spark, data_dir, "landed_files"))


# --------------------------------------------------------------------------- storage, views, interchange


# Version of the layout of stored job state (logs, checkpoints, versioned tables). A
# change of layout gets a new folder, so stored state is never read in another layout.
STATE_LAYOUT = "state-7"


# Catalog database with the published tables and KPI views.
VIEW_DATABASE = "touchline_views"


def _store(spark: SparkSession, data_dir: str):
    """A table store of its own for each data folder, inside the shared folder."""
    import hashlib

    from touchline.plans.store import TableStore
    from touchline.session import shared_dir

    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/touchline/{STATE_LAYOUT}/{key}/flat")


def reload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.plans import reload

    return reload.reload_tables(spark, _match_docs(spark, data_dir), _event_docs(spark, data_dir),
                                _lineup_docs(spark, data_dir), store=_store(spark, data_dir))


def materialize_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the tables with the snapshots of the five KPI views, and count the snapshots' rows."""
    from touchline.plans import reload

    reload_tables(spark, data_dir)
    return reload.materialize_kpis(spark, _store(spark, data_dir))


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog tables that are absent, and describe the columns of all six flat tables."""
    from touchline.plans.store import create_tables

    create_tables(spark, _store(spark, data_dir))
    return quality.describe_tables(stored_flat_tables(spark, data_dir), S.TABLE_COMMENTS)


def cluster_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events, shots and passes for lookups by match, type and player; reports how many files a lookup reads."""
    from touchline.plans import cluster
    from touchline.plans.reload import event_tables, wide_events
    from touchline.plans.store import TableStore
    from touchline.session import checkpointed

    store = TableStore(spark, _job_root(spark, data_dir, "clustered"))
    return cluster.lookup_costs(store, cluster.store_clustered(event_tables(checkpointed(wide_events(_event_docs(spark, data_dir)))), store))


def compact_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event and lineup documents anew, without superseded landings and repeated rows."""
    from touchline.plans import compact
    from touchline.plans.store import TableStore

    return compact.compact_documents({"event_docs": _event_docs(spark, data_dir), "lineup_docs": _lineup_docs(spark, data_dir)},
                                     TableStore(spark, _job_root(spark, data_dir, "compacted")))


def refresh_changed_seasons(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Season KPIs as of `days` before the latest landing, then brought up to date where files changed since."""
    from touchline.plans import refresh
    from touchline.plans.store import TableStore

    match_docs, event_docs = _match_docs(spark, data_dir), _event_docs(spark, data_dir)
    store = TableStore(spark, _job_root(spark, data_dir, "season_kpis"))
    since = refresh.latest_landing(match_docs, event_docs) - F.expr(f"interval {int(days)} days")
    refresh.store_season_kpis(match_docs.where(F.col("landed_at") <= since), event_docs.where(F.col("landed_at") <= since), store)
    return refresh.refresh_changed_seasons(match_docs, event_docs, store, since)


def refresh_team_reports(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Each team's figures from KPI views stored `days` before the latest landing and then brought up to date."""
    from touchline.plans import match_totals, refresh
    from touchline.plans.store import TableStore

    match_docs, event_docs = _match_docs(spark, data_dir), _event_docs(spark, data_dir)
    store = TableStore(spark, _job_root(spark, data_dir, "team_reports") + "/" + new_version_id())
    since = refresh.latest_landing(match_docs, event_docs) - F.expr(f"interval {int(days)} days")
    match_totals.refresh_views(match_docs.where(F.col("landed_at") <= since), event_docs.where(F.col("landed_at") <= since), store)
    return match_totals.team_reports(store, match_totals.refresh_views(match_docs, event_docs, store))


def register_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat tables and KPI views in the catalog, for every session; returns their row counts."""
    from touchline.plans import views

    names = views.publish_views(spark, stored_flat_tables(spark, data_dir), _job_root(spark, data_dir, "views"), VIEW_DATABASE)
    return views.view_row_counts(spark, names, VIEW_DATABASE)


def run_sql_query(spark: SparkSession, data_dir: str, sql: str | None = None) -> DataFrame:
    from touchline.plans import views

    return views.run_sql(spark, flat_tables(spark, data_dir), sql or views.TOP_XG_SQL)


def _csv_dir(spark: SparkSession, data_dir: str) -> str:
    return _store(spark, data_dir).root.rsplit("/", 1)[0] + "/csv"


def stage_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.sources import exchange

    return exchange.stage_csv_tables(spark, stored_flat_tables(spark, data_dir), _csv_dir(spark, data_dir))


def read_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the six tables as CSV, read them back typed, and report rows per table."""
    from functools import reduce

    from touchline.sources import exchange

    out = _csv_dir(spark, data_dir)
    exchange.stage_csv_tables(spark, stored_flat_tables(spark, data_dir), out).collect()
    tables = exchange.read_staged_csv(spark, out)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ])


def load_into_database(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Load the six tables into a relational database and count the rows it holds.

    Without a URL, an embedded Derby database inside the shared folder is used; it
    runs within this process and opens no port.
    """
    from functools import reduce

    from touchline.sources import exchange

    url = url or f"jdbc:derby:{_store(spark, data_dir).root.rsplit('/', 1)[0]}/derby;create=true"
    exchange.load_into_database(stored_flat_tables(spark, data_dir), url)
    return reduce(DataFrame.unionByName, [
        exchange.scan_sql(spark, url, f"SELECT COUNT(*) AS n FROM {n}").select(
            F.lit(n).alias("table_name"), F.col("N").cast("bigint").alias("rows_loaded"))
        for n in ["matches", "players", "events", "shots", "passes", "lineups"]
    ])


# --------------------------------------------------------------------------- incremental and streaming


def _job_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return _store(spark, data_dir).root.rsplit("/", 1)[0] + f"/{name}"


def _stream_source(spark: SparkSession, data_dir: str, table: str, job: str) -> tuple[str, str]:
    """A document table as a stream's source, and the folder for the stream's state."""
    from touchline.streaming.log import stream_state

    source = f"{data_dir.rstrip('/')}/{table}.parquet"
    return source, stream_state(spark, _job_root(spark, data_dir, job), source)


def upsert_matches_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.streaming import matches

    return matches.upsert_matches_latest(spark, _match_docs(spark, data_dir),
                                         _job_root(spark, data_dir, "upsert_matches"))


def incremental_match_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.streaming import events

    out = events.incremental_match_merge(spark, _event_docs(spark, data_dir),
                                         _job_root(spark, data_dir, "incremental_merge"))
    return out.select("event_id", "match_id", "index", "event_type", "team", "player_id", "outcome")


def stream_flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.streaming import events

    source, state = _stream_source(spark, data_dir, "event_docs", "stream_events")
    job = events.EventTablesJob(spark, state)
    job.run(source)
    return job.result()


def stream_team_match_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

    from touchline.streaming import events

    source, state = _stream_source(spark, data_dir, "event_docs", "stream_team_match_xg")
    job = events.team_match_xg_job(spark, state)
    job.run(source)
    schema = StructType([StructField("match_id", LongType()), StructField("team", StringType()),
                         StructField("xg", DecimalType(38, 2))])
    return job.result(schema)


def stream_pressure_success(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from touchline.streaming import events

    source, state = _stream_source(spark, data_dir, "event_docs", "stream_pressing")
    job = events.pressing_job(spark, state)
    job.run(source)
    schema = StructType([StructField("match_id", LongType()), StructField("team", StringType()),
                         StructField("pressures", LongType()), StructField("successful_pressures", LongType())])
    return job.result(schema)


def stream_player_shooting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

    from touchline.streaming import events

    source, state = _stream_source(spark, data_dir, "event_docs", "stream_shooting")
    job = events.shooting_stats_job(spark, state)
    job.run(source)
    schema = StructType([StructField("player_id", LongType()), StructField("player_name", StringType()),
                         StructField("team", StringType()), StructField("matches_played", LongType()),
                         StructField("total_shots", LongType()), StructField("shots_on_target", LongType()),
                         StructField("goals", LongType()), StructField("total_xg", DecimalType(38, 2))])
    return job.result(schema)


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.streaming import matches

    return matches.stream_match_upsert(spark, *_stream_source(spark, data_dir, "match_docs", "stream_match_upsert"))


# --------------------------------------------------------------------------- networks and models


def pass_network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.operators import network

    return network.pass_network_pagerank(_passes(spark, data_dir, ("team", "player_name", "pass_recipient", "pass_outcome")))


def fit_xg_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the expected-goals model on all shots and score every shot."""
    from touchline.operators import xg_model

    shots = _shots(spark, data_dir)
    return xg_model.score_shots(xg_model.fit_xg_model(shots), shots)
