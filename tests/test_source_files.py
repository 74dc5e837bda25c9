"""Folders of source files and repeated landings. All files and documents here are made up for the tests."""

import datetime
import json
import os

from pyspark.sql import functions as F
from touchline.sources.preview import preview_folder

EVENT = {"id": "a", "index": 1, "type": {"name": "Shot"}, "shot": {}}
PASS = {"id": "b", "type": {"name": "Pass"}, "pass": {}}


def a_match(n, **other):
    return {"match_id": n, "match_date": "2024-01-01", "home_score": 1, "away_score": None, "home_team": {"home_team_name": "H"}, "away_team": {"away_team_name": "W"},
            "competition": {"competition_name": "C"}, "season": {"season_name": "S"}} | other


def test_preview_of_a_folder_with_broken_files(spark, tmp_path):
    unnamed = a_match(9)
    del unnamed["season"]
    files = {
        "matches/1/2.json": json.dumps([a_match(1), unnamed, a_match(2), a_match(3), a_match(1)], indent=2),
        "matches/1/3.json": json.dumps([a_match(4)])[:-9],
        "matches/1/4.json": json.dumps([a_match(5), 7]),
        "events/1.json": json.dumps([EVENT, PASS, PASS, {"type": {"name": "Pass"}, "pass": {}}], indent=1),
        "events/2.json": "[]",
        "events/3.json": json.dumps([EVENT, PASS])[:-4],
        "events/03.json": json.dumps([EVENT]),
        "lineups/1.json": json.dumps([{"team_name": "H", "lineup": [{"player_id": 1, "player_name": "P"}]}, {"team_name": "W", "lineup": None}]),
        "lineups/3.json": "{}",
        "events/1.json.part": json.dumps([EVENT]),
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(tmp_path / path), exist_ok=True)
        (tmp_path / path).write_text(text)
    found = preview_folder(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:3] + tuple(r)[5:] for r in found) == [
        ("matches/1/2.json", 0, 1, 1, None, 3, 1, 2, 1), ("matches/1/2.json", 2, 2, 1, None, 0, 0, 0, None),
        ("matches/1/2.json", 3, 3, 1, None, None, None, None, None), ("matches/1/2.json", 4, 1, 1, None, 3, 1, 2, 1)]
    assert {(r.home_team, r.away_team) for r in found} == {("H", "W")}


def test_lookups_read_few_files(spark, tmp_path):
    from touchline.functions import schemas as S
    from touchline.plans.cluster import lookup_costs, store_clustered
    from touchline.plans.store import TableStore

    n = spark.range(6000).withColumn("match", F.col("id") % 60).withColumn("player", F.xxhash64("id") % 200)
    made = {"event_id": F.col("id").cast("string"), "match_id": F.col("match"), "index": F.col("id").cast("int"), "player_id": F.col("player"),
            "event_type": F.element_at(F.array(*map(F.lit, ["Pass", "50/50", None])), (F.col("id") % 3 + 1).cast("int"))}
    tables = {t: n.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.FLAT_TABLES[t].fields]) for t in ("events", "shots", "passes")}
    store = TableStore(spark, str(tmp_path))
    version = store_clustered(tables, store, file_rows=200)
    for name, rows in tables.items():
        stored = store.read(name, version=version).select(rows.columns)
        assert stored.exceptAll(rows).isEmpty() and stored.count() == 6000
    costs = {(r.table_name, r.looked_up_by): r.mean_files_read / r.files for r in lookup_costs(store, version).collect()}
    assert costs["shots", "player_id"] < 0.1 and costs["passes", "player_id"] < 0.1 and costs["events", "match_id"] < 0.15 and costs["events", "event_type"] < 0.5
