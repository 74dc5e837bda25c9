"""Playing time, assists, possessions, threat and season refreshes. All matches here are made up for the tests."""

import itertools
import json
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import docs_frame, rows
from touchline import jobs
from touchline.operators import kpis, possession, threat
from touchline.operators.playing_time import player_minutes, player_on_pitch_xg
from touchline.plans import refresh
from touchline.plans.store import TableStore


def event(i, kind="Pass", team="A", **more):
    payload = {"Pass": {"pass": {}}, "Shot": {"shot": {"statsbomb_xg": 0.5}}}.get(kind, {})
    return {"id": f"e{i}", "index": i, "period": 1, "type": {"name": kind}, "team": {"name": team}, **payload, **more}


def event_docs(spark, events):
    return docs_frame(spark, [("events/1.json", i, json.dumps(e)) for i, e in enumerate(events)])


def test_minutes_count_stoppage_time_and_overlaps_once(spark):
    spells = {
        1: [("00:00", 1, None, None)],
        2: [("00:00", 1, "46:30", 1), ("40:00", 1, "45:00", 2)],
        3: [("60:00", 2, "99:00", 2), ("10:00", 1, "12:00", 1)],
        4: [],
    }
    lineup = [{"player_id": p, "player_name": f"P{p}", "positions": [dict(zip(("from", "from_period", "to", "to_period"), s)) for s in own]} for p, own in spells.items()]
    docs = docs_frame(spark, [("final_lineups/1.json", 0, json.dumps({"team_name": "A", "lineup": [*lineup, {"player_name": "x", "positions": lineup[0]["positions"]}]})),
                              ("final_lineups/2.json", 0, json.dumps({"team_name": "B", "lineup": lineup}))])
    events = spark.createDataFrame([(1, 1, "00:47:00.500"), (1, 2, "00:48:30.000"), (1, 5, "00:09:00.000"), (1, None, None)], "match_id bigint, period int, timestamp string")
    found = {(r.match_id, r.player_id): (r.started, r.minutes) for r in player_minutes(docs, events).collect()}
    assert found == {(1, 1): (True, Decimal("95.51")), (1, 2): (True, Decimal("47.01")), (1, 3): (False, Decimal("35.50"))}


def test_shots_count_for_players_on_the_pitch(spark):
    spells = {
        1: [("00:00", 1, None, None)],
        2: [("00:00", 1, "45:10", 2), ("40:00", 1, "45:10", 2)],
        3: [("45:10", 2, None, None)],
    }
    lineup = [{"player_id": p, "player_name": f"P{p}", "positions": [dict(zip(("from", "from_period", "to", "to_period"), s)) for s in own]} for p, own in spells.items()]
    docs = docs_frame(spark, [("final_lineups/1.json", 0, json.dumps({"team_name": "A", "lineup": lineup})),
                              ("final_lineups/1.json", 1, json.dumps({"lineup": [{**lineup[0], "player_id": 9}]}))])
    shots = [(1, "00:47:00.000", "A", "0.5"), (2, "00:00:10.000", "A", "0.25"), (2, "00:00:09.999", "B", None), (2, "00:45:00.000", "B", "0.125"),
             (5, "00:01:00.000", "A", "0.75"), (1, None, "A", "0.75"), (1, "00:01:00.000", None, "0.75")]
    events = spark.createDataFrame([(1, p, t, team, True, xg) for p, t, team, xg in shots] + [(1, 1, "00:47:00.000", "A", False, None)],
                                   "match_id bigint, period int, timestamp string, team string, shot boolean, xg string").withColumn("xg", F.col("xg").cast("decimal(38,18)"))
    found = {(r.player_id, r.team): (r.minutes, r.shots_for, float(r.xg_for), r.shots_against, float(r.xg_against)) for r in player_on_pitch_xg(docs, events).collect()}
    assert found == {
        (1, "A"): (Decimal("92.00"), 2, 0.75, 2, 0.125), (2, "A"): (Decimal("47.17"), 1, 0.5, 1, 0.0),
        (3, "A"): (Decimal("44.83"), 1, 0.25, 1, 0.125), (9, None): (Decimal("92.00"), 0, 0.0, 4, 0.875)}


def test_assist_is_the_last_linked_pass_of_the_team_before_the_shot(spark):
    docs = event_docs(spark, [
        event(1, related_events=["e4"]), event(2), event(3, team="B", related_events=["e4"]), event(4, "Shot", related_events=["e2", "e5"]), event(5),
        event(6, "Shot"), {**event(7, "Shot", related_events=["e5"]), "index": None}])
    assert {r.event_id: r.pass_event_id for r in possession.shot_assists(docs).collect()} == {"e4": "e2", "e6": None, "e7": None}


def test_possessions_end_with_their_period_and_leave_opponents_out(spark):
    own = {"possession": 1, "possession_team": {"name": "A"}}
    docs = event_docs(spark, [
        event(1, location=[39.9, 1], timestamp="00:00:01.250", **own), event(2, "Duel", "B", location=[1, 1], **own), event(3, "Shot", location=[110, 1], timestamp="00:00:03.000", **own),
        event(4, "Half End", **own), {**event(5, location=[80, 1], **own), "period": 2}])
    assert rows(possession.possession_chains(docs).collect()) == rows([
        (1, 1, 1, "A", "defensive", 2, Decimal("1.75"), True), (1, 2, 1, "A", "attacking", 1, None, False)])


def test_expected_points_match_all_outcomes(spark):
    shots = [("H", 0.5), ("H", 0.2), ("A", 0.3), ("A", None), ("A", 1.5), ("H", -1.0), ("other", 0.9)]
    events = spark.createDataFrame([(1, t, 1, True, x) for t, x in shots] + [(1, "H", 5, True, 0.9), (2, "H", 1, False, None)], "match_id bigint, team string, period int, is_shot boolean, xg double")
    matches = spark.createDataFrame([(1, "H", "A"), (2, "H", "A"), (3, "H", "A")], "match_id bigint, home_team string, away_team string")
    expected = {"win": 0.0, "draw": 0.0, "loss": 0.0}
    for goals in itertools.product([0, 1], repeat=6):
        p, difference = 1.0, 0
        for goal, (team, x) in zip(goals, shots):
            x = min(1, max(0, x or 0))
            p *= x if goal else 1 - x
            difference += goal * (1 if team == "H" else -1)
        expected["win" if difference > 0 else "loss" if difference < 0 else "draw"] += p
    found = {r.match_id: r for r in kpis.match_expected_points(matches, events).collect()}
    assert found.keys() == {1, 2} and tuple(found[2])[1:] == (0, 1, 0, 1, 1)
    assert tuple(found[1])[1:4] == pytest.approx((expected["win"], expected["draw"], expected["loss"]))
    assert found[1].home_points == pytest.approx(3 * expected["win"] + expected["draw"])


def test_threat_solves_its_equations_and_is_least(spark):
    rng = np.random.default_rng(1)
    moves = rng.integers(0, 4, (6, 6))
    moves[4:, :4] = 0
    goals = np.array([0, 2, 0, 1, 0, 0])
    actions = moves.sum(1) + goals + np.array([1, 0, 3, 2, 0, 0])
    expected = np.zeros(6)
    for _ in range(5000):
        expected = (goals + moves @ expected) / actions
    assert threat.solve_threat(actions, goals, moves) == pytest.approx(expected) and not expected[4:].any()


def test_moves_of_players_add_up_to_those_of_the_grid(spark):
    docs = event_docs(spark, [
        event(1, "Carry", location=[15, 15], carry={"end_location": [115, 79.9]}), event(2, "Shot", location=[120, 80], shot={"outcome": {"name": "Goal"}}),
        event(3, location=[15, 15], **{"pass": {"end_location": [1, 1], "outcome": {"name": "Out"}}}), event(4, location=[5]), event(5, "Carry", location=[-1, 0])])
    grid = {(r.zone_x, r.zone_y): (r.actions, r.goals, r.threat) for r in threat.expected_threat_grid(docs).collect()}
    assert len(grid) == 96 and {z: v for z, v in grid.items() if v[0]} == {(1, 1): (2, 0, 0.5), (11, 7): (1, 1, 1.0), (0, 0): (1, 0, 0.0)}
    added = threat.player_threat_added(docs).collect()
    assert [(r.moves, r.threat_added) for r in added] == [(1, 0.5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_seasons_equal_a_full_run(spark, folder, tmp_path):
    d = os.path.join(data_root(), folder)
    match_docs, events = jobs._match_docs(spark, d), jobs._event_docs(spark, d)
    store = TableStore(spark, str(tmp_path))
    since = refresh.latest_landing(match_docs, events) - F.expr("interval 365 days")
    refresh.store_season_kpis(match_docs.where(F.col("landed_at") <= since), events.where(F.col("landed_at") <= since), store)
    report = refresh.refresh_changed_seasons(match_docs, events, store, since)
    assert report.count() > 0 and report.where("changed_files < 1").count() == 0
    full = {"shooting": jobs.player_season_shooting, "passing": jobs.player_season_passing, "xg": jobs.team_season_xg, "pressing": jobs.team_season_pressing}
    for name, query in full.items():
        assert rows(store.read(name).collect()) == rows(query(spark, d).collect())


def test_compacting_again_removes_nothing(spark):
    from touchline.plans.compact import without_superseded

    docs = jobs._event_docs(spark, os.path.join(data_root(), "odd"))
    once = without_superseded(docs)
    assert once.count() < docs.count() and without_superseded(once).count() == once.count()


def test_dictionary_counts_nulls_and_creates_tables(spark):
    d = os.path.join(data_root(), "odd")
    found = {(r.table_name, r.column_name): r for r in jobs.describe_tables(spark, d).collect()}
    shots = jobs.extract_shots(spark, d)
    for i, (name, kind) in enumerate(shots.dtypes, 1):
        r = found["shots", name]
        assert (r.position, r.data_type, r.row_count, r.null_count) == (i, kind, shots.count(), shots.where(F.col(name).isNull()).count())
    assert spark.catalog.tableExists("touchline.shots") and spark.table("touchline.shots").columns == shots.columns
