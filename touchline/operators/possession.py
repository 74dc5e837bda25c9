"""How play hangs together: the pass before a shot, and possessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import round_div, text
from touchline.operators import flatten as fl
from touchline.operators import kpis
from touchline.operators.playing_time import clock_seconds
from touchline.session import checkpointed


def shot_assists(event_docs: DataFrame) -> DataFrame:
    """Every shot with the pass that set it up, NULL where none did.

    That is the last pass of the shot's team before the shot among those that name the shot
    as related or that the shot names. Events without an index have no place in the order, so
    they neither are nor have an assist.
    """
    columns = fl.event_columns()
    wanted = {k: columns[k] for k in ("event_id", "index", "team", "player_id", "player_name")}
    wanted |= fl.shot_columns(["xg", "shot_outcome"]) | fl.pass_columns(["pass_through_ball"])
    wanted |= {"is_shot": fl.is_shot(), "related": fl._j().related_events, "place": F.struct("file_name", "element")}
    found = checkpointed(fl.current_events(event_docs, wanted, keep=fl.is_shot() | fl.is_pass(), needs=("shot", "pass", "links")))
    shots = found.where("is_shot")
    targets = shots.select("match_id", "team", "place", "index", F.col("event_id").alias("shot_id"), "related")
    assist = ["pass_index", "pass_event_id", "passer_id", "passer_name", "pass_through_ball"]
    passes = found.where("not is_shot").select(
        "match_id", "team", F.col("index").alias("pass_index"), F.col("event_id").alias("pass_event_id"),
        F.col("player_id").alias("passer_id"), F.col("player_name").alias("passer_name"), "pass_through_ball", "related")
    named = targets.withColumn("pass_event_id", F.explode("related")).drop("related").join(
        passes.drop("related"), ["match_id", "team", "pass_event_id"])
    naming = passes.withColumn("shot_id", F.explode("related")).drop("related").join(
        targets.drop("related"), ["match_id", "team", "shot_id"])
    last = named.unionByName(naming).where("pass_index < index").groupBy("match_id", "place").agg(
        F.max(F.struct(*assist)).alias("assist"))
    return shots.drop("pass_through_ball").join(last, ["match_id", "place"], "left").select(
        "event_id", "match_id", "team", "player_id", "player_name", "xg", "shot_outcome", *[f"assist.{c}" for c in assist[1:]])


def possession_chains(event_docs: DataFrame) -> DataFrame:
    """One row per possession of a team within a period: where it began, its length, and whether it ended in a shot.

    Only events of the team in possession that have an index and a place on the pitch count.
    """
    columns = fl.event_columns()
    wanted = {k: columns[k] for k in ("event_id", "index", "period", "timestamp", "event_type", "team", "location_x")}
    wanted |= {"possession": fl._j().possession, "possession_team": text(fl._j().possession_team.getField("name"))}
    events = fl.current_events(event_docs, wanted, needs=("possession",)).where(
        "index is not null and possession is not null and location_x is not null and team = possession_team")
    order, at = F.struct("index", "event_id"), clock_seconds(F.col("timestamp"))
    chains = events.groupBy("match_id", "period", "possession", "team").agg(
        F.min_by("location_x", order).alias("x"), F.count(F.lit(1)).alias("n_events"),
        (F.max(at) - F.min(at)).cast("decimal(38,3)").alias("duration_seconds"),
        F.max_by(F.coalesce(F.col("event_type") == "Shot", F.lit(False)), order).alias("ended_in_shot"))
    zone = F.when(F.col("x") < 40, "defensive").when(F.col("x") < 80, "middle").otherwise("attacking")
    return chains.select("match_id", "period", "possession", "team", zone.alias("start_zone"), "n_events", "duration_seconds", "ended_in_shot")


def timed_press_regains(event_docs: DataFrame, seconds: int = 5) -> DataFrame:
    """Per team: pressures, those after which it has the ball within `seconds`, and those that the five-event band counts.

    A pressure is regained if its team lacks the ball at that moment and has it at a later event of the
    same match and period. One with no team, time or team on the ball counts but is never regained.
    """
    columns = fl.event_columns()
    wanted = {k: columns[k] for k in ("event_id", "index", "period", "timestamp", "event_type", "team")}
    wanted |= {"holder": text(fl._j().possession_team.getField("name"))}
    events = checkpointed(fl.current_events(event_docs, wanted, needs=("possession",)))
    timed = events.withColumn("at", (clock_seconds(F.col("timestamp")) * 1000).cast("bigint")).where("match_id is not null and period is not null and at is not null")
    soon = Window.partitionBy("match_id", "period").orderBy("at").rangeBetween(1, 1000 * seconds)
    later = timed.select("event_type", "team", "holder", F.collect_set("holder").over(soon).alias("holders")).where("event_type = 'Pressure'")
    regained = later.where((F.col("holder") != F.col("team")) & F.array_contains("holders", F.col("team")))
    approximate = kpis.pressure_success(events)
    rows = approximate.select("team", F.lit(1).alias("pressures"), F.lit(0).alias("regains"), F.col("success").alias("approximate")).unionByName(
        regained.select("team", F.lit(0).alias("pressures"), F.lit(1).alias("regains"), F.lit(0).alias("approximate")))
    sums = rows.groupBy("team").agg(F.sum("pressures").alias("pressures"), F.sum("regains").alias("regains"), F.sum("approximate").alias("approximate_regains"))
    return sums.withColumn("regain_pct", round_div(F.col("regains") * 100, F.col("pressures"), 1))
