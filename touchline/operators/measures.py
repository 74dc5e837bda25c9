"""BI measures: unrounded ratios of sums over the already rounded KPI views.

At team level the denominator of goals and xG per match is player-matches (the sum of
each player's matches with a shot), not team matches, as the BI model defines it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchline.functions.expressions import ratio


def goals_per_match(shooting: DataFrame, by: Sequence[str] = ("team",)) -> DataFrame:
    return shooting.groupBy(*by).agg(ratio(F.sum("goals"), F.sum("matches_played")).alias("goals_per_match"))


def xg_per_match(shooting: DataFrame, by: Sequence[str] = ("team",)) -> DataFrame:
    return shooting.groupBy(*by).agg(ratio(F.sum("total_xg"), F.sum("matches_played")).alias("xg_per_match"))


def xg_overperformance(shooting: DataFrame, by: Sequence[str] = ("team",)) -> DataFrame:
    diff = F.coalesce(F.sum("goals"), F.lit(0)).cast(DecimalType(20, 0)) - F.coalesce(
        F.sum("total_xg"), F.lit(0).cast(DecimalType(38, 2)))
    return shooting.groupBy(*by).agg(diff.cast(DecimalType(38, 2)).alias("xg_overperformance"))


def pass_completion_pct(passing: DataFrame, by: Sequence[str] = ("team",)) -> DataFrame:
    return passing.groupBy(*by).agg(
        ratio(F.sum("completed_passes") * 100, F.sum("total_passes")).alias("pass_completion_pct"))


LEVELS = {"overall": [], "competition": ["competition"], "season": ["competition", "season"], "team": ["team"],
          "team_season": ["competition", "season", "team"]}


def kpi_rollup(shooting: DataFrame, passing: DataFrame) -> DataFrame:
    """All measures at every level of `LEVELS`, from the season views of shooting and passing.

    Players are added up to teams and seasons first, so only these few rows are repeated for each
    level. Sums are 0 where there is nothing to add, ratios of sums are NULL where their denominator is 0.
    """
    by = LEVELS["team_season"]
    sums = ["goals", "total_xg", "matches_played", "completed_passes", "total_passes"]
    rows = shooting.select(*by, *sums[:3]).unionByName(passing.select(*by, *sums[3:]), allowMissingColumns=True)
    add = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]
    teams = rows.groupBy(*by).agg(*add)
    found = teams.groupingSets(list(LEVELS.values()), *by).agg(F.grouping_id().alias("without"), *add)
    level = F.lit(None)
    for name, kept in LEVELS.items():
        level = F.when(F.col("without") == sum(1 << i for i, c in enumerate(reversed(by)) if c not in kept), name).otherwise(level)
    goals, xg, matches = F.col("goals"), F.col("total_xg"), F.col("matches_played")
    return found.select(
        level.alias("level"), *by, goals.cast("bigint").alias("goals"), xg.cast("decimal(38,2)").alias("total_xg"), matches.cast("bigint").alias("player_matches"),
        ratio(goals, matches).alias("goals_per_match"), ratio(xg, matches).alias("xg_per_match"),
        (goals - xg).cast("decimal(38,2)").alias("xg_overperformance"), ratio(100 * F.col("completed_passes"), F.col("total_passes")).alias("pass_completion_pct"))
