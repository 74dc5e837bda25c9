"""Reports and leaderboards built on the KPI views.

Team filters are plain equality filters applied before any ranking; every top-k adds
the player key (or match id) after its sort value, so ties resolve the same way on
every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchline.functions.expressions import round_div, vs_label
from touchline.operators.kpis import PLAYER_KEY
from touchline.operators.rankings import rank_by, top_k
from touchline.session import checkpointed


def filter_team(kpi: DataFrame, team: str | None = None) -> DataFrame:
    """Rows of one team (exact text), or all rows when team is None."""
    return kpi if team is None else kpi.where(F.col("team") == F.lit(team))


def _player_order():
    return [F.col(c).asc_nulls_first() for c in PLAYER_KEY]


def shots_on_target_pct(shooting: DataFrame) -> DataFrame:
    """Per player: share of shots on target in percent, one decimal."""
    return shooting.select(
        *PLAYER_KEY, "shots_on_target", "total_shots",
        round_div(F.col("shots_on_target") * 100, F.col("total_shots"), 1).alias("shots_on_target_pct"),
    )


def shooting_scatter(shooting: DataFrame, team: str | None = None) -> DataFrame:
    """Scatter points (shots, xG, goals) with the shared axis bound on every row.

    axis_max = max(largest total_xg, largest goals) + 0.5 over the remaining rows. It
    is a scalar subquery: computed once and used as a constant, with no join. The
    points are checkpointed, so the view behind them is computed once for both uses.
    """
    pts = checkpointed(filter_team(shooting, team).select(*PLAYER_KEY, "total_shots", "total_xg", "goals"))
    bound = pts.select(
        (F.greatest(F.max("total_xg"), F.max("goals").cast(DecimalType(38, 2))) + F.lit(0.5))
        .cast(DecimalType(38, 2))
    ).scalar()
    return pts.withColumn("axis_max", bound)


def tournament_overview(summary: DataFrame) -> DataFrame:
    """One row: matches, goals (NULL scores skipped) and average xG per match."""
    return summary.agg(
        F.count("*").cast("bigint").alias("total_matches"),
        (F.coalesce(F.sum("home_goals"), F.lit(0)) + F.coalesce(F.sum("away_goals"), F.lit(0))).cast("bigint").alias("total_goals"),
        round_div(F.sum("home_xg") + F.sum("away_xg"), F.count("*"), 2).alias("avg_xg"),
    )


def team_match_sides(summary: DataFrame) -> DataFrame:
    """Each match as two rows, home and away side, with that side's xG and goals.

    Both sides come from one pass over the summary (an inline of a two-element array).
    """
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"),
                 F.col("home_xg").alias("xg"), F.col("home_goals").alias("goals")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"),
                 F.col("away_xg").alias("xg"), F.col("away_goals").alias("goals")),
    )
    return summary.select("match_id", F.inline(sides))


def team_xg_vs_goals(sides: DataFrame) -> DataFrame:
    """Per non-null team: summed match xG and goals, largest xG first."""
    return (
        sides.where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.sum("xg").cast(DecimalType(38, 2)).alias("xg"),
             F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"))
        .orderBy(F.col("xg").desc_nulls_first(), F.col("team"))
    )


def distinct_teams(kpi: DataFrame) -> DataFrame:
    """Sorted distinct non-null teams of a KPI view, for report filters."""
    return kpi.where(F.col("team").isNotNull()).select("team").distinct().orderBy("team")


def qualified_passers(passing: DataFrame, min_passes: int = 50) -> DataFrame:
    """Players with at least `min_passes` passes (inclusive)."""
    return passing.where(F.col("total_passes") >= min_passes).select(
        *PLAYER_KEY, "total_passes", "completed_passes", "completion_rate_pct")


def shot_map(shots: DataFrame, matches: DataFrame, player_name: str) -> DataFrame:
    """All shots of one named player with the match they came in, by date then minute."""
    m = matches.select("match_id", "match_date", vs_label(F.col("home_team"), F.col("away_team")).alias("match"))
    return (
        shots.where(F.col("player_name") == F.lit(player_name))
        .join(m, "match_id")
        .select("event_id", "player_name", "match_date", "minute", "location_x", "location_y", "xg",
                "shot_outcome", "shot_technique", "shot_body_part", "match")
        .orderBy(F.col("match_date").asc_nulls_last(), F.col("minute").asc_nulls_last(), "event_id")
    )


def top_shooters(shooting: DataFrame, k: int = 10, team: str | None = None) -> DataFrame:
    """The k players with the highest total xG (NULL first, as SQL sorts descending)."""
    rows = filter_team(shooting, team).select(*PLAYER_KEY, "total_xg", "goals", "goals_minus_xg")
    return top_k(rows, k, F.col("total_xg").desc_nulls_first(), *_player_order())


def top_passers(passing: DataFrame, k: int = 10, min_passes: int = 50, team: str | None = None) -> DataFrame:
    """The k qualified passers with the best completion rate."""
    rows = filter_team(qualified_passers(passing, min_passes), team)
    return top_k(rows, k, F.col("completion_rate_pct").desc_nulls_first(), *_player_order())


def top_through_balls(passing: DataFrame, k: int = 15, team: str | None = None) -> DataFrame:
    """The k players with the most through balls; no minimum, zeros can appear."""
    rows = filter_team(passing, team).select(*PLAYER_KEY, "through_balls")
    return top_k(rows, k, F.col("through_balls").desc_nulls_first(), *_player_order())


def top_switches(passing: DataFrame, k: int = 15, team: str | None = None) -> DataFrame:
    """The k players with the most switches of play; no minimum."""
    rows = filter_team(passing, team).select(*PLAYER_KEY, "switches")
    return top_k(rows, k, F.col("switches").desc_nulls_first(), *_player_order())


def pressing_intensity_ranking(pressing: DataFrame) -> DataFrame:
    """All teams ranked by pressures per match (NULL counts as greatest); ties share a rank."""
    return rank_by(pressing, "avg_pressures_per_match", descending=True, nulls_first=True).orderBy(
        "rank", F.col("team").asc_nulls_first())


def pressing_success_ranking(pressing: DataFrame) -> DataFrame:
    """All teams ranked by pooled press success rate, NULL rates last; ties share a rank."""
    rows = pressing.select("team", "total_pressures", "press_success_rate_pct")
    return rank_by(rows, "press_success_rate_pct", descending=True, nulls_first=False).orderBy(
        "rank", F.col("team").asc_nulls_first())


def biggest_xg_gaps(summary: DataFrame, k: int | None = 10) -> DataFrame:
    """The k matches whose goals and xG differ most (NULL gaps lead, as SQL sorts them)."""
    return top_k(summary, k, F.abs("total_xg_diff").desc_nulls_first(), F.col("match_id"))


def matches_by_date(summary: DataFrame) -> DataFrame:
    """The match summary as a fixture list: seq = 1 + matches on earlier dates, NULL last."""
    return rank_by(summary, "match_date", descending=False, nulls_first=False, name="seq").orderBy(
        "seq", "match_id")


def chance_creator_ranking(creators: DataFrame, team: str | None = None) -> DataFrame:
    """Chance creators ranked by key passes, optionally within one team; ties share a rank."""
    return rank_by(filter_team(creators, team), "key_passes", descending=True, nulls_first=True).orderBy(
        "rank", *_player_order())
