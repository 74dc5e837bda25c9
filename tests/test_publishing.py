"""Publishing is one switch, and stored KPI views follow new landings. All documents here are made up for the tests."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import docs_frame, rows
from touchline.functions import schemas as S
from touchline.operators import flatten as fl
from touchline.operators import reports
from touchline.plans import match_totals, reload
from touchline.plans.store import TableStore

FIRST, SECOND, THIRD = "2024-01-01 10:00:00", "2024-01-08 10:00:00", "2024-01-09 10:00:00"


def event(name, i, kind="Shot", team="H", player=(9, "P"), **payload):
    return json.dumps({"id": name, "index": i, "period": 1, "minute": 1, "second": 0, "type": {"name": kind}, "team": {"name": team},
                       "player": {"id": player[0], "name": player[1]}, **payload})


def shot(name, i, xg=0.25, goal=True, **other):
    return event(name, i, shot={"statsbomb_xg": xg, "outcome": {"name": "Goal" if goal else "Saved"}}, **other)


def match(n, home="H", away="W", score=(1, 0)):
    return json.dumps({"match_id": n, "match_date": "2024-01-01", "home_score": score[0], "away_score": score[1], "home_team": {"home_team_name": home},
                       "away_team": {"away_team_name": away}, "competition": {"competition_name": "C"}, "season": {"season_name": "S"}})


def played(n, at, goals):
    """Events of a match: shots, a pressure with its recovery, and two passes."""
    docs = [shot(f"s{n}-{i}", i, goal=i < goals) for i in range(4)]
    docs += [event(f"p{n}", 10, "Pressure", "W", (3, "Q")), event(f"r{n}", 12, "Ball Recovery", "W", (3, "Q"))]
    docs += [event(f"a{n}-{i}", 20 + i, "Pass", "W", (3, "Q"), **{"pass": {"length": 30.5, "technique": {"name": "Through Ball"}}}) for i in range(2)]
    return [(f"events/{n}.json", at, i, d) for i, d in enumerate(docs)]


def views_of_all(match_docs, event_docs):
    return reload.kpi_views({"matches": fl.flatten_matches(match_docs), "events": fl.flatten_events(event_docs),
                             "shots": fl.extract_shots(event_docs), "passes": fl.extract_passes(event_docs)})


def test_a_publish_stopped_anywhere_leaves_one_version(spark, monkeypatch):
    store, database = TableStore(spark, tempfile.mkdtemp(prefix="store-")), "t_switch"

    def load(n):
        lists = docs_frame(spark, [("matches/1/1.json", i, match(i)) for i in range(n)])
        events = docs_frame(spark, [(f"events/{i}.json", 0, shot(f"e{i}", 0)) for i in range(n)])
        lineups = docs_frame(spark, [(f"lineups/{i}.json", 0, json.dumps({"team_name": "H", "lineup": [{"player_id": 9, "player_name": "P"}]})) for i in range(n)])
        return {r.table_name: r.row_count for r in reload.reload_tables(spark, lists, events, lineups, store, database).collect()}

    def visible():
        return {spark.table(f"{database}.{name}").count() for name in S.FLAT_TABLES if name not in ("players", "passes")}

    assert load(2)["events"] == 2 and visible() == {2}
    steps, run = [], spark.sql

    class Stopped(Exception):
        pass

    for last in (0, 3, 6):  # before, among and after the new partitions
        def stopping(text, *args, last=last, **options):
            if text.startswith(("ALTER", "REFRESH", "ANALYZE")):
                steps.append(text)
                if len(steps) > last:
                    raise Stopped
            return run(text, *args, **options)

        steps.clear()
        monkeypatch.setattr(type(spark), "sql", lambda self, *a, f=stopping, **o: f(*a, **o))
        with pytest.raises(Stopped):
            load(3 + last)
        monkeypatch.undo()
        assert len(visible()) == 1
    assert load(4)["events"] == 4 and visible() == {4}
    assert store.read("player_shooting_stats").first().goals == 4
    assert {r.view_name: r.row_count for r in reload.materialize_kpis(spark, store).collect()}["match_xg_summary"] == 4


def test_a_load_that_fails_its_checks_keeps_tables_and_snapshots(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert {r.row_count for r in reload.materialize_kpis(spark, store).collect()} == {0}
    lists, none = docs_frame(spark, [("matches/1/1.json", 0, match(1))]), docs_frame(spark, [])
    reload.reload_tables(spark, lists, docs_frame(spark, [("events/1.json", 0, shot("a", 0))]), none, store, "t_kept")
    orphan = docs_frame(spark, [("events/2.json", i, shot(f"b{i}", i)) for i in range(5)])
    found = {r.table_name: (r.row_count, r.published) for r in reload.reload_tables(spark, lists, orphan, none, store, "t_kept").collect()}
    assert found["events"] == (1, False)
    assert store.read("player_shooting_stats").first().total_shots == 1


def test_a_catalog_shows_the_store_that_was_loaded_last(spark):
    stores = [TableStore(spark, tempfile.mkdtemp(prefix="store-")) for _ in range(2)]
    lists, none = docs_frame(spark, [("matches/1/1.json", 0, match(1))]), docs_frame(spark, [])
    for n in (0, 1, 0):
        events = docs_frame(spark, [("events/1.json", i, shot(f"e{i}", i)) for i in range(n + 1)])
        reload.reload_tables(spark, lists, events, none, stores[n], "t_stores")
        assert spark.table("t_stores.events").count() == n + 1


def test_refreshed_views_equal_full_ones_and_parse_changed_matches_only(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    lists = docs_frame(spark, [("matches/1/1.json", FIRST, i, match(i)) for i in range(1, 5)])
    old = played(1, FIRST, 1) + played(2, FIRST, 2) + [("events/3.json", FIRST, 0, "{broken")]
    assert {r.match_id for r in match_totals.refresh_views(lists, docs_frame(spark, old), store).collect()} == {1, 2}
    new = played(2, SECOND, 3) + played(4, SECOND, 1) + [("events/1.json", SECOND, 0, "{broken"), ("events/a.json", SECOND, 0, shot("x", 1))]
    full = views_of_all(lists, docs_frame(spark, old + new))
    # The refresh must not look into documents that it covers: here these have lost their content.
    hollow = [(f, at, i, "{}") for f, at, i, _ in old]
    changed = match_totals.refresh_views(lists, docs_frame(spark, hollow + new), store)
    assert {r.match_id for r in changed.collect()} == {2, 4, None}
    for name, view in full.items():
        assert rows(store.read(name).collect()) == rows(view.collect()), name
    assert [r.goals for r in reports.top_shooters(store.read("player_shooting_stats")).collect()] == [6]
    # A late landing of an older state changes nothing, and neither does a rerun.
    late = hollow + new + [(f, THIRD.replace("2024", "2023"), i, d) for f, _, i, d in played(4, FIRST, 4)]
    for _ in range(2):
        assert match_totals.refresh_views(lists, docs_frame(spark, late), store).collect() == []
        assert [r.goals for r in store.read("player_shooting_stats").collect()] == [6]


def test_team_reports(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    lists = docs_frame(spark, [("matches/1/1.json", FIRST, i, match(i)) for i in (1, 2)])
    match_totals.refresh_views(lists, docs_frame(spark, played(1, FIRST, 1)), store)
    both = docs_frame(spark, played(1, FIRST, 1) + played(2, SECOND, 2) + [("events/2.json", SECOND, 90, event("z", 90, "Carry", "X"))])
    found = match_totals.team_reports(store, match_totals.refresh_views(lists, both, store))
    assert {tuple(r) for r in found.withColumn("total_xg", F.col("total_xg").cast("double")).withColumn("press_success_rate_pct", F.col("press_success_rate_pct").cast("double")).collect()} == {
        ("H", 3, 2.0, None, None, None, None, 1), ("W", None, None, 4, 4, 2, 100.0, 1)}
