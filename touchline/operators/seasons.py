"""KPIs per competition and season, and scale-friendly profiles across many seasons.

Each shot, pass or pressure takes its competition and season from the match row of
its match id (an inner join: rows without a match row are dropped). The fact side is
already hash-partitioned by match id when it comes out of document resolution, so the
join only moves the much smaller match table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchline.operators import kpis

SEASON = ["competition", "season"]


def with_season(facts: DataFrame, matches: DataFrame) -> DataFrame:
    return facts.join(matches.select("match_id", *SEASON), "match_id")


def player_season_shooting(shots: DataFrame, matches: DataFrame) -> DataFrame:
    return kpis.player_shooting_stats(with_season(shots, matches), by=SEASON)


def player_season_passing(passes: DataFrame, matches: DataFrame) -> DataFrame:
    return kpis.player_passing_stats(with_season(passes, matches), by=SEASON)


def team_season_pressing(match_pressing: DataFrame, matches: DataFrame) -> DataFrame:
    return kpis.team_pressing_stats(with_season(match_pressing, matches), by=SEASON)


def team_season_xg(summary: DataFrame) -> DataFrame:
    """Per competition, season and non-null team: matches, goals and xG for and against.

    `summary` is the match xG summary carrying competition and season; only matches
    with both scores count. Both sides come from one pass (inline of a two-element array).
    """
    played = summary.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga"),
                 F.col("home_xg").alias("xf"), F.col("away_xg").alias("xa")),
        F.struct(F.col("away_team").alias("team"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga"),
                 F.col("away_xg").alias("xf"), F.col("home_xg").alias("xa")),
    )
    return (
        played.select(*SEASON, F.inline(sides))
        .where(F.col("team").isNotNull())
        .groupBy(*SEASON, "team")
        .agg(
            F.count("*").cast("bigint").alias("matches"),
            F.sum("gf").cast("bigint").alias("goals_for"),
            F.sum("ga").cast("bigint").alias("goals_against"),
            F.sum("xf").cast(DecimalType(38, 2)).alias("xg_for"),
            F.sum("xa").cast(DecimalType(38, 2)).alias("xg_against"),
        )
    )


def approx_distinct_players(events: DataFrame, matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per competition and season: exact event count, approximate distinct players.

    HyperLogLog++ with relative standard deviation `rsd`; its sketch has a fixed size per
    group, so the cost does not grow with the number of players.
    """
    return with_season(events.select("match_id", "player_id"), matches).groupBy(*SEASON).agg(
        F.count("*").cast("bigint").alias("n_events"),
        F.approx_count_distinct("player_id", rsd).cast("bigint").alias("n_players"),
    )


def approx_xg_quantiles_by_team(shots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per team: shot count, and approximate median and 90th percentile of shot xG.

    A fixed-size quantile summary per team (rank error 1/accuracy), merged across
    tasks, so a team with a tenth of all shots never holds its values in one place.
    """
    q = F.percentile_approx(F.col("xg").cast("double"), [0.5, 0.9], accuracy)
    return (
        shots.where(F.col("team").isNotNull() & F.col("xg").isNotNull())
        .groupBy("team")
        .agg(F.count("*").cast("bigint").alias("n_shots"), q.alias("_q"))
        .select("team", "n_shots", F.col("_q")[0].alias("xg_p50"), F.col("_q")[1].alias("xg_p90"))
    )


def league_table_by_date(matches: DataFrame) -> DataFrame:
    """Each season's table after every date with a match: a row for each team that has played by then.

    Teams with equal points, goal difference and goals share a place. A team's results are first added up
    by date; the table of a date then needs only running sums of them.
    """
    played = matches.where(" and ".join(f"{c} is not null" for c in ("match_date", "home_team", "away_team", "home_score", "away_score")))

    def side(own: str, other: str) -> DataFrame:
        scored, conceded = F.col(f"{own}_score"), F.col(f"{other}_score")
        points = F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)
        return played.select(*SEASON, "match_date", F.col(f"{own}_team").alias("team"), points.alias("points"), (scored - conceded).alias("goal_difference"), scored.alias("goals_for"))

    sums = ["played", "points", "goal_difference", "goals_for"]
    days = side("home", "away").unionByName(side("away", "home")).groupBy(*SEASON, "team", "match_date").agg(
        F.count(F.lit(1)).alias("played"), *[F.sum(c).alias(c) for c in sums[1:]])
    dates = played.groupBy(*SEASON).agg(F.collect_set("match_date").alias("dates"))
    teams = days.groupBy(*SEASON, "team").agg(F.min("match_date").alias("first"))
    same = reduce(lambda a, b: a & b, [teams[c].eqNullSafe(dates[c]) for c in SEASON])
    listed = teams.join(dates, same).select(*[teams[c] for c in SEASON], "team", F.explode(F.filter("dates", lambda d: d >= F.col("first"))).alias("match_date"))
    rows = days.unionByName(listed.select("*", *[F.lit(0).alias(c) for c in sums]))
    so_far = Window.partitionBy(*SEASON, "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = rows.groupBy(*SEASON, "team", "match_date").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *SEASON, "team", "match_date", *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in sums])
    best = Window.partitionBy(*SEASON, "match_date").orderBy(*[F.desc(c) for c in sums[1:]])
    return table.select(*SEASON, "match_date", "team", F.rank().over(best).cast("bigint").alias("place"), *sums)
