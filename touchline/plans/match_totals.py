"""KPI views kept up to date from per-match totals, so that only matches with new files are parsed.

A store holds three small tables beside the five KPI views: each player's and each team's totals in
every match, and the landings of event files that they cover. A refresh finds the landings that
are new by name and time alone, without reading a document. It parses the matches whose current
content changed, replaces their totals and adds all totals up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import file_number
from touchline.operators import flatten as fl
from touchline.operators import kpis
from touchline.operators.kpis import PLAYER_KEY
from touchline.plans.store import TableStore, new_version_id
from touchline.session import checkpointed
from touchline.sources.documents import documents_of, landing_summary, validity_flags

LANDING = ["file_name", "landed_at"]
PASS_COUNTS = ["total_passes", "completed_passes", "through_balls", "switches", "progressive_passes"]
SHOT_COUNTS = ["total_shots", "shots_on_target", "goals"]


def _counted() -> dict[str, Column]:
    """What the totals read from an event."""
    events, shots, passes = fl.event_columns(), fl.shot_columns(), fl.pass_columns()
    found = {k: events[k] for k in ("event_id", "index", "event_type", *PLAYER_KEY)}
    found |= {k: shots[k] for k in ("shot_outcome", "xg")}
    found |= {k: passes[k] for k in ("pass_outcome", "pass_length", "pass_through_ball", "pass_switch")}
    return found | {"is_shot": fl.is_shot(), "is_pass": fl.is_pass()}


def player_totals(events: DataFrame, long_pass: int = 25) -> DataFrame:
    """Shots and passes of each match and player key; a player or team with other events only has zeros."""
    shot, played = F.coalesce("is_shot", F.lit(False)), F.coalesce("is_pass", F.lit(False))
    length = F.when(played, F.col("pass_length"))
    return events.groupBy("match_id", *PLAYER_KEY).agg(
        F.count_if(shot).alias("total_shots"),
        F.count_if(shot & F.col("shot_outcome").isin("Saved", "Goal")).alias("shots_on_target"),
        F.count_if(shot & (F.col("shot_outcome") == "Goal")).alias("goals"),
        F.sum(F.when(shot, F.col("xg"))).alias("_sum_xg"),
        F.count_if(played).alias("total_passes"),
        F.count_if(played & F.col("pass_outcome").isNull()).alias("completed_passes"),
        F.sum(length).alias("_sum_len"),
        F.count(length).alias("_n_len"),
        F.count_if(played & F.col("pass_through_ball")).alias("through_balls"),
        F.count_if(played & F.col("pass_switch")).alias("switches"),
        F.count_if(length > long_pass).alias("progressive_passes"),
    )


def views_of_totals(matches: DataFrame, players: DataFrame, pressing: DataFrame) -> dict[str, DataFrame]:
    """The five KPI views, equal to those over all events."""
    sums = lambda rows, *columns: rows.groupBy(*PLAYER_KEY).agg(F.count_distinct("match_id").alias("matches_played"), *[F.sum(c).alias(c) for c in columns])
    shooters, passers = players.where("total_shots > 0"), players.where("total_passes > 0")
    passing = sums(passers, *PASS_COUNTS, "_sum_len", "_n_len")
    match_xg = kpis.team_match_xg(shooters.withColumnRenamed("_sum_xg", "xg"))
    return {
        "player_shooting_stats": kpis.shooting_figures(sums(shooters, *SHOT_COUNTS, "_sum_xg")),
        "player_passing_stats": kpis.passing_figures(passing),
        "team_pressing_stats": kpis.team_pressing_stats(pressing),
        "match_xg_summary": kpis.match_xg_summary(matches, match_xg),
        "top_chance_creators": kpis.chance_creation_figures(passing.withColumnRenamed("through_balls", "key_passes")),
    }


def refresh_views(match_docs: DataFrame, event_docs: DataFrame, store: TableStore) -> DataFrame:
    """Bring the stored KPI views up to date with all landings; returns the match_id of every match that was parsed anew.

    The first refresh of a store parses all matches. All tables switch together, so a run that stops
    changes nothing and the next one does its work. Event files that land late or out of order count
    as they do in a full run. A file that lands again is parsed again, also with equal content.
    """
    version, before = new_version_id(), store.published_version()
    landings = event_docs.select(*LANDING).distinct()
    covered = None if before is None else store.read("landings", version=before)
    new = checkpointed(landings if covered is None else landings.join(covered, LANDING, "left_anti"))
    judged = landing_summary(validity_flags(documents_of(new, event_docs))).select(*LANDING, (F.col("bad_elements") == 0).alias("valid"))
    store.stage(version, {"landings": judged if covered is None else covered.unionByName(judged)})

    match = file_number(F.col("file_name"), "events")
    current = store.read("landings", version=version).where("valid").groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    changed = checkpointed(current.join(new, LANDING, "left_semi").select(match.alias("changed_id")).distinct())
    of_changed = lambda rows, match_id, how: rows.join(changed, match_id.eqNullSafe(changed["changed_id"]), how)
    files = checkpointed(of_changed(current, match, "left_semi"))
    events = checkpointed(fl.current_events(documents_of(files, event_docs), _counted(), needs=("shot", "pass")))
    pressing = kpis.team_match_pressing(kpis.pressure_success(events))

    def merged(name: str, fresh: DataFrame) -> DataFrame:
        if before is None:
            return fresh
        old = store.read(name, version=before)
        return of_changed(old, old["match_id"], "left_anti").unionByName(fresh)

    store.stage(version, {"matches": fl.flatten_matches(match_docs), "player_totals": merged("player_totals", player_totals(events)),
                          "pressing_totals": merged("pressing_totals", pressing)})
    counts = store.stage(version, views_of_totals(*[store.read(n, version=version) for n in ("matches", "player_totals", "pressing_totals")]))
    store.publish(version, counts)
    return changed.withColumnRenamed("changed_id", "match_id")


def team_reports(store: TableStore, changed: DataFrame) -> DataFrame:
    """Each team's dashboard figures from the stored KPI views, and in how many of the `changed` matches it had an event."""
    version = store.published_version()
    read = lambda name: store.read(name, version=version)
    figures = {
        "player_shooting_stats": ["goals", "total_xg"],
        "player_passing_stats": ["total_passes", "completed_passes"],
        "team_pressing_stats": ["total_pressures", "press_success_rate_pct"],
    }
    rows = read("player_totals").join(changed, "match_id", "left_semi").select("team", F.col("match_id").alias("changed"))
    for view, columns in figures.items():
        rows = rows.unionByName(read(view).select("team", F.lit(True).alias("listed"), *columns), allowMissingColumns=True)
    names = [c for columns in figures.values() for c in columns]
    found = rows.where("team is not null").groupBy("team").agg(*[F.sum(c).alias(c) for c in names], F.count_distinct("changed").alias("changed_matches"), F.max("listed").alias("listed"))
    return found.where("listed").select(
        "team", *[F.col(c).cast({"total_xg": "decimal(38,2)", "press_success_rate_pct": "decimal(38,1)"}.get(c, "bigint")) for c in names], "changed_matches")
