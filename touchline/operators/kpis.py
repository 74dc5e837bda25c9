"""The five KPI views and the per-match aggregates beneath them.

player_shooting_stats, player_passing_stats, team_pressing_stats, match_xg_summary and
top_chance_creators, plus pressure_success, team_match_pressing and team_match_xg.

Every ratio is taken on exact decimals and rounded half away from zero. The `by`
argument adds grouping columns in front of the key, which gives the same KPIs per
competition season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchline.functions.expressions import round_dec, round_div

PLAYER_KEY = ["player_id", "player_name", "team"]


def player_shooting_stats(shots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per player key: matches with a shot, shots, on target, goals and xG figures.

    goals_minus_xg subtracts the rounded total; xg_per_shot divides the unrounded sum
    by every shot, NULL-xG shots included. The aggregate is partial, so a player with a
    third of all shots costs one row per map task before the exchange.
    """
    by = list(by)
    g = shots.groupBy(*by, *PLAYER_KEY).agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.count("*").alias("total_shots"),
        F.count_if(F.col("shot_outcome").isin("Saved", "Goal")).alias("shots_on_target"),
        F.count_if(F.col("shot_outcome") == "Goal").alias("goals"),
        F.sum("xg").alias("_sum_xg"),
    )
    return shooting_figures(g, by)


def shooting_figures(g: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The shooting view from the counts of each player key and its exact sum of xG, `_sum_xg`."""
    total_xg = round_dec(F.col("_sum_xg"), 2)
    return g.select(
        *by, *PLAYER_KEY,
        F.col("matches_played").cast("bigint"),
        F.col("total_shots").cast("bigint"),
        F.col("shots_on_target").cast("bigint"),
        F.col("goals").cast("bigint"),
        total_xg.alias("total_xg"),
        round_div(F.col("_sum_xg"), F.col("total_shots"), 3).alias("xg_per_shot"),
        (F.col("goals").cast(DecimalType(20, 0)) - total_xg).cast(DecimalType(38, 2)).alias("goals_minus_xg"),
        round_div(F.col("total_shots"), F.col("matches_played"), 2).alias("shots_per_match"),
    )


def player_match_shooting(shots: DataFrame) -> DataFrame:
    """Per match and player key: shots, on target, goals and rounded xG."""
    g = shots.groupBy("match_id", *PLAYER_KEY).agg(
        F.count("*").alias("shots"),
        F.count_if(F.col("shot_outcome").isin("Saved", "Goal")).alias("shots_on_target"),
        F.count_if(F.col("shot_outcome") == "Goal").alias("goals"),
        F.sum("xg").alias("_sum_xg"),
    )
    return g.select("match_id", *PLAYER_KEY, F.col("shots").cast("bigint"),
                    F.col("shots_on_target").cast("bigint"), F.col("goals").cast("bigint"),
                    round_dec(F.col("_sum_xg"), 2).alias("xg"))


def player_passing_stats(passes: DataFrame, by: Sequence[str] = (), long_pass: int = 25) -> DataFrame:
    """Per player key: passes, completed (NULL outcome), completion rate, average length,
    through balls, switches and progressive passes (length strictly over `long_pass`)."""
    by = list(by)
    g = passes.groupBy(*by, *PLAYER_KEY).agg(
        F.count("*").alias("total_passes"),
        F.count_if(F.col("pass_outcome").isNull()).alias("completed_passes"),
        F.sum("pass_length").alias("_sum_len"),
        F.count("pass_length").alias("_n_len"),
        F.count_if(F.col("pass_through_ball")).alias("through_balls"),
        F.count_if(F.col("pass_switch")).alias("switches"),
        F.count_if(F.col("pass_length") > long_pass).alias("progressive_passes"),
    )
    return passing_figures(g, by)


def passing_figures(g: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The passing view from the counts of each player key and the sum and number of its pass lengths, `_sum_len` and `_n_len`."""
    return g.select(
        *by, *PLAYER_KEY,
        F.col("total_passes").cast("bigint"),
        F.col("completed_passes").cast("bigint"),
        round_div(F.col("completed_passes") * 100, F.col("total_passes"), 1).alias("completion_rate_pct"),
        round_div(F.col("_sum_len"), F.col("_n_len"), 1).alias("avg_pass_length"),
        F.col("through_balls").cast("bigint"),
        F.col("switches").cast("bigint"),
        F.col("progressive_passes").cast("bigint"),
    )


def top_chance_creators(passes: DataFrame) -> DataFrame:
    """Players with at least one through ball: key passes, passes and key pass rate."""
    g = passes.groupBy(*PLAYER_KEY).agg(
        F.count_if(F.col("pass_through_ball")).alias("key_passes"),
        F.count("*").alias("total_passes"),
    )
    return chance_creation_figures(g)


def chance_creation_figures(g: DataFrame) -> DataFrame:
    """The chance-creation view from each player key's key passes and passes."""
    return (
        g.where(F.col("key_passes") > 0)
        .select(*PLAYER_KEY, F.col("key_passes").cast("bigint"), F.col("total_passes").cast("bigint"),
                round_div(F.col("key_passes") * 100, F.col("total_passes"), 2).alias("key_pass_rate_pct"))
    )


def pressure_success(events: DataFrame, window: int = 5) -> DataFrame:
    """Flag each Pressure followed by a same-team Ball Recovery within `window` indexes.

    The band (index, index + window] is over index values: a range frame on a window
    partitioned by match and team, so other teams' events use the band up, one recovery
    can reward several pressures and several recoveries count once. A pressure with a
    NULL match, team or index never succeeds. The input needs only Pressure and Ball
    Recovery events; when it is partitioned by match already, no exchange is added.
    """
    w = Window.partitionBy("match_id", "team").orderBy("index").rangeBetween(1, window)
    recovery = (F.col("event_type") == "Ball Recovery") & F.col("index").isNotNull()
    flagged = events.where(F.col("event_type").isin("Pressure", "Ball Recovery")).select(
        "event_id", "match_id", "team", "index", "event_type",
        F.count_if(recovery).over(w).alias("_recoveries"),
    )
    ok = (F.col("_recoveries") > 0) & F.col("match_id").isNotNull() & F.col("team").isNotNull() & F.col("index").isNotNull()
    return flagged.where(F.col("event_type") == "Pressure").select(
        "event_id", "match_id", "team", F.col("index").alias("press_index"),
        F.when(ok, 1).otherwise(0).alias("success"),
    )


def team_match_pressing(pressures: DataFrame) -> DataFrame:
    """Per (match_id, team): pressures and successful pressures."""
    return pressures.groupBy("match_id", "team").agg(
        F.count("*").cast("bigint").alias("pressures"),
        F.sum("success").cast("bigint").alias("successful_pressures"),
    )


def team_pressing_stats(match_pressing: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per team: matches with a pressure, pressures, pressures per match, pooled success rate."""
    by = list(by)
    g = match_pressing.groupBy(*by, "team").agg(
        F.count("*").alias("matches"),
        F.sum("pressures").alias("total_pressures"),
        F.sum("successful_pressures").alias("_successful"),
    )
    return g.select(
        *by, "team",
        F.col("matches").cast("bigint"),
        F.col("total_pressures").cast("bigint"),
        round_div(F.col("total_pressures"), F.col("matches"), 1).alias("avg_pressures_per_match"),
        round_div(F.col("_successful") * 100, F.col("total_pressures"), 1).alias("press_success_rate_pct"),
    )


def team_match_xg(shots: DataFrame) -> DataFrame:
    """Per (match_id, team): xG of its shots, rounded to two places."""
    return shots.groupBy("match_id", "team").agg(round_dec(F.sum("xg"), 2).alias("xg"))


def match_xg_summary(matches: DataFrame, match_xg: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per match: both sides' xG (0 when missing), the score and the goals-minus-xG gap.

    The per-team xG of a match is gathered into one small map per match (a match has
    a handful of team names at most), so a single join on match_id serves both sides;
    names must match exactly. total_xg_diff is both sides' goals minus both sides' xG.
    `carry` names extra match columns to keep, such as competition and season.
    """
    per_match = (
        match_xg.where(F.col("team").isNotNull())
        .groupBy("match_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("team", "xg"))).alias("_xg"))
    )
    joined = matches.join(per_match, "match_id", "left")
    zero = F.lit(0).cast(DecimalType(38, 2))
    home_xg = F.coalesce(F.try_element_at(F.col("_xg"), F.col("home_team")), zero)
    away_xg = F.coalesce(F.try_element_at(F.col("_xg"), F.col("away_team")), zero)
    out = joined.select(
        "match_id", "match_date", "home_team", "away_team",
        home_xg.cast(DecimalType(38, 2)).alias("home_xg"),
        away_xg.cast(DecimalType(38, 2)).alias("away_xg"),
        F.col("home_score").alias("home_goals"),
        F.col("away_score").alias("away_goals"),
        *carry,
    )
    goals = (F.col("home_goals") + F.col("away_goals")).cast(DecimalType(20, 0))
    return out.withColumn(
        "total_xg_diff", (goals - (F.col("home_xg") + F.col("away_xg"))).cast(DecimalType(38, 2)))


def match_expected_points(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Chances of home win, draw and away win per match with events, and the points to expect.

    events: (match_id, team, period, is_shot, xg). Each shot scores on its own with probability
    xg, from 0 to 1 and 0 if unknown; shoot-outs don't count. Home goals plus away misses
    exceed the number of away shots exactly when the home side wins, so one distribution
    over all shots of a match gives all three chances.
    """
    counts = F.col("is_shot") & ~F.coalesce(F.col("period") == 5, F.lit(False))
    p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.col("xg").cast("double"), F.lit(0.0))))
    shots = events.groupBy("match_id").agg(F.collect_list(F.when(counts, F.struct("team", p.alias("p")))).alias("shots"))
    sides = matches.select("match_id", "home_team", "away_team").join(shots, "match_id")
    of = lambda side: F.transform(F.array_sort(F.filter("shots", lambda s: s.team == F.col(side))), lambda s: s.p)
    sides = sides.select("match_id", of("home_team").alias("home"), F.transform(of("away_team"), lambda q: 1 - q).alias("away"))
    none = F.array(F.lit(0.0))
    step = lambda d, q: F.zip_with(F.concat(d, none), F.concat(none, d), lambda miss, hit: miss * (1 - q) + hit * q)
    chances = sides.select("match_id", F.size("away").alias("n"), F.aggregate(F.concat("home", "away"), F.array(F.lit(1.0)), step).alias("d"))
    total = lambda part: F.aggregate(part, F.lit(0.0), lambda a, b: a + b)
    found = chances.select(
        "match_id", total(F.slice("d", F.col("n") + 2, F.size("d"))).alias("home_win"), F.get("d", F.col("n")).alias("draw"),
        total(F.slice("d", F.lit(1), F.col("n"))).alias("away_win"))
    return found.select("*", (3 * F.col("home_win") + F.col("draw")).alias("home_points"), (3 * F.col("away_win") + F.col("draw")).alias("away_points"))
