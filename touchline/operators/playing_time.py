"""Minutes on the pitch from reviewed lineups, and rates per 90 of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import round_div, text
from touchline.operators import flatten as fl
from touchline.operators.seasons import SEASON, with_season
from touchline.sources.documents import parse_lineup_docs, resolve_current

# Minute at which the match clock starts in each period that counts as playing time.
CLOCK_STARTS = {1: 0, 2: 45, 3: 90, 4: 105}

SECONDS = "decimal(18,3)"

_LINEUP = (
    "array<struct<player_id: decimal(38,0), player_name: string, "
    "positions: array<struct<`from`: string, from_period: int, `to`: string, to_period: int>>>>"
)


def clock_seconds(clock: Column) -> Column:
    """`HH:MM:SS.mmm` or `MM:SS` in seconds, exactly; NULL for any other text."""
    parts = F.split(clock, ":")
    seconds = F.aggregate(parts, F.lit(0).cast(SECONDS), lambda acc, p: (acc * 60 + F.trim(p).try_cast(SECONDS)).cast(SECONDS))
    return F.when(F.size(parts) >= 2, seconds)


def period_lengths(events: DataFrame) -> DataFrame:
    """(match_id, p1 to p4): how long each period of a match lasted, in seconds.

    events: (match_id, period, timestamp). A period lasts until its latest event; one without
    events has length 0. Every match with an event has a row.
    """
    at = clock_seconds(F.col("timestamp"))
    return events.groupBy("match_id").agg(
        *[F.coalesce(F.max(F.when(F.col("period") == p, at)), F.lit(0)).cast(SECONDS).alias(f"p{p}") for p in CLOCK_STARTS])


def _moment(clock: Column, period: Column) -> Column:
    """Seconds of play from kick-off to a clock time in a period; times beyond a period count as its end."""
    before, found = F.lit(0).cast(SECONDS), F.lit(None).cast(SECONDS)
    for p, minute in CLOCK_STARTS.items():
        into = F.greatest(F.lit(0), F.least(F.col(f"p{p}"), clock_seconds(clock) - 60 * minute))
        found = F.when(period == p, before + into).otherwise(found)
        before = before + F.col(f"p{p}")
    return F.coalesce(found, before).cast(SECONDS)


def _covered(spells: Column) -> Column:
    """Total length of (start, stop) spells; where they overlap, time counts once."""
    zero = F.lit(0).cast(SECONDS)

    def add(acc: Column, s: Column) -> Column:
        new = F.greatest(zero, s.stop - F.greatest(s.start, acc.until))
        return F.struct((acc.total + new).cast(SECONDS).alias("total"), F.greatest(acc.until, s.stop).alias("until"))

    return F.aggregate(F.array_sort(spells), F.struct(zero.alias("total"), zero.alias("until")), add, lambda acc: acc.total)


def _clock_times(s: Column) -> Column:
    """A spell's start and end by period and match clock; without an end it lasts to the end of the match."""
    return F.struct(
        F.struct(s["from_period"].alias("period"), clock_seconds(s["from"]).alias("clock")).alias("start"),
        F.when(s["to"].isNotNull() & s["to_period"].isNotNull(), F.struct(s["to_period"].alias("period"), clock_seconds(s["to"]).alias("clock"))).alias("stop"))


def _players_with_spells(final_lineup_docs: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of `player_minutes`, each with its spells by the match clock."""
    parsed = parse_lineup_docs(final_lineup_docs, "final_lineups")
    teams = resolve_current(parsed, ["match_id"], [text(F.col("m")["team_name"]).alias("team"), F.from_json(F.col("m")["lineup"], _LINEUP).alias("lineup")])
    listed = teams.select("match_id", "team", F.inline("lineup")).where("player_id is not null")
    spells = listed.select("match_id", F.col("player_id").cast("bigint").alias("player_id"), text(F.col("player_name")).alias("player_name"), "team", F.explode("positions").alias("s"))
    stop = F.when(F.col("s.to").isNotNull(), F.col("s.to_period"))
    timed = spells.join(period_lengths(events), "match_id").select(
        "match_id", "player_id", "player_name", "team",
        F.coalesce((F.col("s.from") == "00:00") & (F.col("s.from_period") == 1), F.lit(False)).alias("started"),
        _clock_times(F.col("s")).alias("times"),
        F.struct(_moment(F.col("s.from"), F.col("s.from_period")).alias("start"), _moment(F.col("s.to"), stop).alias("stop")).alias("spell"),
    )
    return timed.groupBy("match_id", "player_id").agg(
        F.min("player_name").alias("player_name"), F.min("team").alias("team"), F.max("started").alias("started"),
        round_div(_covered(F.collect_list("spell")), F.lit(60), 2).alias("minutes"),
        F.collect_list("times").alias("spells"))


def player_minutes(final_lineup_docs: DataFrame, events: DataFrame) -> DataFrame:
    """Minutes each player was on the pitch, one row per match and player with a spell there.

    Stoppage time counts, breaks and shoot-outs don't. `events` gives the periods' lengths
    (see `period_lengths`); matches without events are left out. Players listed twice in a
    match have one row.
    """
    return _players_with_spells(final_lineup_docs, events).drop("spells")


def player_on_pitch_xg(final_lineup_docs: DataFrame, events: DataFrame) -> DataFrame:
    """Shots and xG of a player's team and of its opponents while the player was on the pitch, by player and team.

    events: (match_id, period, timestamp, team, shot, xg), xg being NULL but for shots. A shot
    counts if a spell starts at or before it and ends after it. Shoot-outs and shots without
    a team or timestamp don't count; players without shots have 0.
    """
    starts = F.element_at(F.create_map(*[F.lit(v) for p, minute in CLOCK_STARTS.items() for v in (p, 60 * minute)]), F.col("period"))
    shots = events.where(F.col("shot") & F.col("period").isin(*CLOCK_STARTS) & F.col("team").isNotNull()).select(
        "match_id", F.col("team").alias("shooting"), F.coalesce("xg", F.lit(0)).alias("xg"),
        F.struct("period", (starts + clock_seconds(F.col("timestamp"))).cast(SECONDS).alias("clock")).alias("at"),
    ).where("at.clock is not null")
    during = F.exists("spells", lambda s: _not_after(s.start, F.col("at")) & (s.stop.isNull() | ~_not_after(s.stop, F.col("at"))))
    players = _players_with_spells(final_lineup_docs, events).select("match_id", "player_id", "team", "minutes", "spells")
    own = F.coalesce(F.col("shooting") == F.col("team"), F.lit(False))
    seen = players.join(shots, "match_id", "left").withColumn("during", F.coalesce(during, F.lit(False)))
    zero = F.lit(0).cast("decimal(38,18)")
    # Players' rows and shots are by match already, so sums by match and player need no exchange of shots.
    matches = seen.groupBy("match_id", "player_id").agg(
        F.min("team").alias("team"), F.max("minutes").alias("minutes"),
        *[part for side, name in ((own, "for"), (~own, "against")) for part in (
            F.count_if(F.col("during") & side).alias(f"shots_{name}"),
            F.coalesce(F.sum(F.when(F.col("during") & side, F.col("xg"))), zero).cast("decimal(38,18)").alias(f"xg_{name}"))])
    return matches.groupBy("player_id", "team").agg(
        F.sum("minutes").cast("decimal(38,2)").alias("minutes"),
        *[F.sum(c).cast(kind).alias(c) for name in ("for", "against") for c, kind in ((f"shots_{name}", "bigint"), (f"xg_{name}", "decimal(38,18)"))])


def _not_after(a: Column, b: Column) -> Column:
    """Whether moment a (period, clock) is at or before moment b; not if it is unknown."""
    return F.coalesce((a["period"] < b["period"]) | ((a["period"] == b["period"]) & (a["clock"] <= b["clock"])), F.lit(False))


def counted_events() -> dict[str, Column]:
    """What `player_per90_rates` reads of each event, besides its period and timestamp."""
    return {
        "player_id": fl.event_columns()["player_id"],
        "shot": fl.is_shot(),
        "xg": F.when(fl.is_shot(), fl.shot_columns(["xg"])["xg"]),
        "pass": fl.is_pass(),
        "pressure": fl.event_columns()["event_type"] == "Pressure",
    }


def player_per90_rates(minutes: DataFrame, events: DataFrame, matches: DataFrame) -> DataFrame:
    """Shots, xG, passes and pressures per 90 minutes, by competition, season and player.

    events: (match_id) with `counted_events`. Only events of matches in which the player has
    minutes count; a player without any has rates of 0.
    """
    own = events.where("player_id is not null").groupBy("match_id", "player_id").agg(
        F.count_if("shot").alias("shots"), F.sum("xg").alias("xg"), F.count_if("pass").alias("passes"), F.count_if("pressure").alias("pressures"))
    played = with_season(minutes.where("minutes > 0"), matches).join(own, ["match_id", "player_id"], "left")
    totals = ("shots", "xg", "passes", "pressures")
    sums = played.groupBy(*SEASON, "player_id").agg(
        F.min("player_name").alias("player_name"), F.sum("minutes").cast("decimal(38,2)").alias("minutes"),
        *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in totals])
    hundredths = (F.col("minutes") * 100).cast("decimal(20,0)")
    return sums.select(*SEASON, "player_id", "player_name", "minutes",
                       *[round_div(F.col(t).cast("decimal(30,18)") * 9000, hundredths, 2).alias(f"{t}_per90") for t in totals])
