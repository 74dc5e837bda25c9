"""Expected rows by hand for league tables, timed pressing, measures at every level and the field catalog. All data is made up for the tests."""

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import docs_frame
from touchline.operators import measures, possession, reports, seasons
from touchline.operators.fields import _packed, _shape, event_field_catalog, fields_of


def test_league_table(spark):
    day = [datetime.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [("C", "S", day[0], "A", "B", 2, 0), ("C", "S", day[1], "C", "A", 1, 1), ("C", "S", day[2], "B", "C", 3, 1), ("C", None, day[2], "A", "B", 0, 0), ("C", "S", day[2], "A", "B", None, 1)]
    made = spark.createDataFrame(rows, "competition string, season string, match_date date, home_team string, away_team string, home_score int, away_score int")
    found = [tuple(r)[1:] for r in seasons.league_table_by_date(made).collect()]
    assert sorted(found, key=str) == sorted([
        ("S", day[0], "A", 1, 1, 3, 2, 2), ("S", day[0], "B", 2, 1, 0, -2, 0),
        ("S", day[1], "A", 1, 2, 4, 2, 3), ("S", day[1], "C", 2, 1, 1, 0, 1), ("S", day[1], "B", 3, 1, 0, -2, 0),
        ("S", day[2], "A", 1, 2, 4, 2, 3), ("S", day[2], "B", 2, 2, 3, 0, 3), ("S", day[2], "C", 3, 2, 1, -2, 2),
        (None, day[2], "A", 1, 1, 1, 0, 0), (None, day[2], "B", 1, 1, 1, 0, 0)], key=str)


def test_regains_by_the_clock(spark):
    def event(i, second, kind, team, holder, period=1):
        return json.dumps({"id": f"e{i}", "index": i, "period": period, "timestamp": second and f"00:00:{second}", "type": {"name": kind}, "team": {"name": team}, "possession_team": {"name": holder}})

    docs = [event(0, "01.000", "Pressure", "A", "B"), event(1, "06.000", "Carry", "A", "A"), event(2, "06.001", "Pressure", "B", "A"), event(3, "11.002", "Carry", "B", "B"),
            event(4, "12.000", "Pressure", "A", "A"), event(5, None, "Pressure", "A", "B"), event(6, "13.000", "Pressure", "B", "A"), event(7, "14.000", "Ball Recovery", "B", "B", 2)]
    found = possession.timed_press_regains(docs_frame(spark, [("events/1.json", i, d) for i, d in enumerate(docs)]))
    assert sorted(tuple(r) for r in found.collect()) == [("A", 3, 1, 0, Decimal("33.3")), ("B", 2, 0, 2, Decimal("0.0"))]


def test_fields():
    doc = {"id": "x", "a b": [1, [True]], "shot": {"xg": 0.5, "frame": [{"p": None}, {"p": {}}]}}
    assert fields_of(json.dumps(doc)) == [
        ("a b", "array"), ("a b[]", "array"), ("a b[]", "number"), ("a b[][]", "boolean"), ("id", "string"), ("shot", "object"), ("shot.frame", "array"),
        ("shot.frame[]", "object"), ("shot.frame[].p", "null"), ("shot.frame[].p", "object"), ("shot.xg", "number")]
    assert fields_of("[1]") == fields_of("{broken") == fields_of("7") == fields_of(None) == []


def test_events_with_the_same_fields_share_one_packed_set():
    one, other = {"id": "x", "at": [1, 2], "lineup": [{"p": 1}, {"p": 2}]}, {"id": "y", "at": [3], "lineup": [{"p": 3}]}
    assert _packed(_shape(json.dumps(one))) is _packed(_shape(json.dumps(other)))
    assert _packed(_shape(json.dumps(one))) != _packed(_shape(json.dumps(one | {"id": None})))


def test_field_catalog_counts_current_events_once(spark):
    def docs(match, at, *found):
        return [(f"events/{match}.json", f"2024-01-0{at} 00:00:00", i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(found)]

    shot, other = {"id": "a", "type": {"name": "Shot"}, "x": 1}, {"id": None, "x": "1"}
    rows = docs(1, 1, shot, shot, {"x": 1}) + docs(1, 2, shot, "{broken") + docs(2, 1, {"old": 1, "id": "b"}) + docs(2, 2, shot, other)
    found = {tuple(r) for r in event_field_catalog(docs_frame(spark, rows + rows[:1])).collect()}
    assert found == {("Shot", "id", "string", 3, 2), ("Shot", "type", "object", 3, 2), ("Shot", "type.name", "string", 3, 2), ("Shot", "x", "number", 3, 2),
                     (None, "id", "null", 1, 1), (None, "x", "string", 1, 1)}


def test_measures_and_reports_by_hand(spark):
    key = "competition string, season string, player_id bigint, player_name string, team string"
    shooting = spark.createDataFrame([("C", "1", 1, "P", "A", 2, Decimal("1.50"), 2), ("C", "2", 1, "P", "A", 0, None, 1), ("C", "1", 2, "Q", "B", 1, Decimal("0.25"), 1)], f"{key}, goals bigint, total_xg decimal(38,2), matches_played bigint")
    passing = spark.createDataFrame([("C", "1", 3, "R", "B", 3, 4), ("C", "1", 1, "P", "A", 1, 4)], f"{key}, completed_passes bigint, total_passes bigint")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in measures.kpi_rollup(shooting, passing).collect()}
    assert len(found) == 1 + 1 + 2 + 2 + 3
    assert found["overall", None, None, None] == (3, Decimal("1.75"), 4, 0.75, 0.4375, Decimal("1.25"), 50.0)
    assert found["season", "C", "2", None] == (0, Decimal("0.00"), 1, 0.0, 0.0, Decimal("0.00"), None)
    assert found["team", None, None, "A"] == (2, Decimal("1.50"), 3, 2 / 3, 0.5, Decimal("0.50"), 25.0)
    assert measures.kpi_rollup(shooting.limit(0), passing.limit(0)).collect() == []
    # One team at a time: the slice comes before the top k.
    board = reports.top_shooters(shooting.withColumn("goals_minus_xg", F.col("goals") - F.col("total_xg")), k=1, team="B")
    assert [(r.player_name, r.goals) for r in board.collect()] == [("Q", 1)]
    assert [r.team for r in reports.distinct_teams(passing).collect()] == ["A", "B"]
