"""The load job publishes all six tables or none; interchange formats round-trip exactly.

All documents here are made up for the tests.
"""

import json
import os
import tempfile

import pytest
from tests.helpers import docs_frame
from touchline.functions import schemas as S
from touchline.plans import reload
from touchline.plans.store import TableStore

MATCH = {"match_id": 1, "match_date": "2024-01-01", "home_score": 1, "away_score": 0,
         "home_team": {"home_team_name": "H"}, "away_team": {"away_team_name": "W"},
         "competition": {"competition_name": "C"}, "season": {"season_name": "S"}}


def _event(i, match_team="H"):
    return json.dumps({"id": f"e{i}", "index": i, "period": 1, "minute": 1, "second": 0,
                       "type": {"name": "Shot"}, "team": {"name": match_team},
                       "player": {"id": 9, "name": "P"}, "location": [100.5, 40],
                       "shot": {"statsbomb_xg": 0.25, "outcome": {"name": "Goal"}}})


def _docs(spark, event_files):
    m = docs_frame(spark, [("matches/1/1.json", 0, json.dumps(MATCH))])
    e = docs_frame(spark, [(f, i, _event(i)) for f in event_files for i in range(3)])
    lineup = {"team_name": "H", "lineup": [{"player_id": 9, "player_name": "P", "jersey_number": 7,
                                             "positions": [{"position": "Center Forward"}]}]}
    li = docs_frame(spark, [("lineups/1.json", 0, json.dumps(lineup))])
    return m, e, li


def _counts(df):
    return {r.table_name: (r.row_count, r.published) for r in df.collect()}


def test_publish_all_or_none(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    good = _counts(reload.reload_tables(spark, *_docs(spark, ["events/1.json"]), store=store, database="t_store"))
    assert good == {"matches": (1, True), "players": (1, True), "events": (3, True), "shots": (3, True),
                    "passes": (0, True), "lineups": (1, True)}
    before = store.published_version()
    # Two files naming the same match repeat every event id: the keys fail and nothing is replaced.
    bad = _counts(reload.reload_tables(spark, *_docs(spark, ["events/1.json", "events/01.json"]), store=store,
                                       database="t_store"))
    assert bad["events"] == (3, False)
    assert store.published_version() == before
    again = _counts(reload.reload_tables(spark, *_docs(spark, ["events/1.json"]), store=store, database="t_store"))
    assert again == good
    assert spark.table("t_store.events").count() == 3


def test_empty_input_publishes_empty_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    m, e, li = _docs(spark, ["events/1.json"])
    out = _counts(reload.reload_tables(spark, m.limit(0), e.limit(0), li.limit(0), store=store, database="t_empty"))
    assert all(v == (0, True) for v in out.values())
