"""The value of having the ball in each zone of the pitch, and what players add to it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import flatten as fl
from touchline.operators.kpis import PLAYER_KEY
from touchline.session import checkpointed

# Zones of 10 by 10 yards, numbered along the length first.
LENGTH, WIDTH = 12, 8
ZONES = LENGTH * WIDTH


def _zone(location: Column) -> Column:
    """The zone of a location, or the nearest one; NULL if it lacks a coordinate."""
    along, across = (F.least(F.lit(n - 1), F.greatest(F.lit(0), F.floor(F.get(location, i) / 10))) for i, n in enumerate((LENGTH, WIDTH)))
    # least and greatest skip NULL, so a missing coordinate needs its own test.
    return F.when(F.get(location, 0).isNotNull() & F.get(location, 1).isNotNull(), (along * WIDTH + across).cast("int"))


def action_counts(event_docs: DataFrame) -> DataFrame:
    """(player key, zone, end_zone, goal, n): how often players shot, passed or carried from a zone.

    end_zone is set for moves only: carries and completed passes that end somewhere. Counts
    are partial aggregates, at most a few thousand rows for each player.
    """
    j, columns = fl._j(), fl.event_columns()
    carry = j.type.getField("name") == "Carry"
    end = F.when(carry, j.carry.end_location).when(fl.is_pass() & fl.pass_columns(["pass_outcome"])["pass_outcome"].isNull(), j["pass"].end_location)
    wanted = {k: columns[k] for k in PLAYER_KEY} | {
        "action": fl.is_shot() | fl.is_pass() | carry,
        "zone": _zone(j.location),
        "end_zone": _zone(end),
        "goal": F.coalesce(fl.is_shot() & (j.shot.outcome.getField("name") == "Goal"), F.lit(False)),
    }
    events = fl.current_events(event_docs, wanted, needs=("shot", "pass", "ends"))
    return events.where("action and zone is not null").groupBy(*PLAYER_KEY, "zone", "end_zone", "goal").agg(F.count(F.lit(1)).alias("n"))


def solve_threat(actions: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The chance that play from each zone leads to a goal: goals and the threat where moves end, per action.

    moves[a, b] counts moves from zone a to zone b. Zones from which no chain of moves
    reaches a goal have threat 0, which makes the solution the least one and unique.
    """
    live = goals > 0
    while (more := live | (moves[:, live].sum(1) > 0)).sum() > live.sum():
        live = more
    threat = np.zeros(len(actions))
    left = np.diag(actions[live].astype(float)) - moves[np.ix_(live, live)]
    threat[live] = np.linalg.solve(left, goals[live].astype(float))
    return threat


def _totals(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Actions, goals and moves of all zones; one row for each pair of zones reaches the driver."""
    actions, goals, moves = np.zeros(ZONES, np.int64), np.zeros(ZONES, np.int64), np.zeros((ZONES, ZONES), np.int64)
    for r in counts.groupBy("zone", "end_zone", "goal").agg(F.sum("n").alias("n")).collect():
        actions[r["zone"]] += r["n"]
        goals[r["zone"]] += r["n"] * r["goal"]
        if r["end_zone"] is not None:
            moves[r["zone"], r["end_zone"]] += r["n"]
    return actions, goals, moves


def expected_threat_grid(event_docs: DataFrame) -> DataFrame:
    """Actions, goals and threat of each zone; always one row per zone."""
    actions, goals, moves = _totals(action_counts(event_docs))
    rows = [(*divmod(z, WIDTH), int(actions[z]), int(goals[z]), float(t)) for z, t in enumerate(solve_threat(actions, goals, moves))]
    return event_docs.sparkSession.createDataFrame(rows, "zone_x int, zone_y int, actions bigint, goals bigint, threat double")


def player_threat_added(event_docs: DataFrame) -> DataFrame:
    """Per player, their moves and the threat these added: that of the zone where a move ends less that where it starts."""
    counts = checkpointed(action_counts(event_docs))
    threat = F.array(*[F.lit(float(t)) for t in solve_threat(*_totals(counts))])
    added = F.get(threat, F.col("end_zone")) - F.get(threat, F.col("zone"))
    return counts.where("end_zone is not null").groupBy(*PLAYER_KEY).agg(
        F.sum("n").alias("moves"), F.sum(added * F.col("n")).alias("threat_added"))
