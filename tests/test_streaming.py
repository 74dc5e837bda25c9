"""Streams give the batch results whatever the batching, order, restarts or replays.

Event documents written by the tests are made up; the split inputs are slices of the
test tables.
"""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import docs_frame, rows
from touchline import jobs
from touchline.operators import kpis
from touchline.sources.tables import read_docs
from touchline.streaming import events, matches


def _split_source(spark, docs, n_parts):
    """Write a document table as n files in landed_at order, as a landing folder receives them."""
    src = tempfile.mkdtemp(prefix="landing-")
    bounds = docs.select(F.percentile_approx("landed_at", [i / n_parts for i in range(1, n_parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(n_parts):
        part = docs
        if edges[i] is not None:
            part = part.where(F.col("landed_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("landed_at") <= F.lit(edges[i + 1]))
        tmp = os.path.join(src, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        [f] = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        os.rename(os.path.join(tmp, f), os.path.join(src, f"event_docs-{i:03d}.parquet"))
        paths.append(os.path.join(src, f"event_docs-{i:03d}.parquet"))
    return src, paths


def test_stream_in_batches_with_restart_equals_batch(spark):
    d = os.path.join(data_root(), "sf0.01")
    docs = read_docs(spark, d, "event_docs")
    src, paths = _split_source(spark, docs, 4)
    hidden = tempfile.mkdtemp(prefix="held-")
    for p in paths[2:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    root = tempfile.mkdtemp(prefix="stream-")
    job = events.team_match_xg_job(spark, root)
    job.run(src, "event_docs-*.parquet", max_files_per_trigger=1)
    first = spark.read.parquet(*paths[:2])
    assert rows(job.result().collect()) == rows(
        kpis.team_match_xg(jobs.fl.extract_shots(first)).collect())
    for p in paths[2:]:
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
    again = events.team_match_xg_job(spark, root)  # a restart: progress comes from the checkpoint
    again.run(src, "event_docs-*.parquet", max_files_per_trigger=1)
    want = rows(jobs.team_match_xg(spark, d).collect())
    assert rows(again.result().collect()) == want
    events.team_match_xg_job(spark, root).run(src, "event_docs-*.parquet")
    assert rows(again.result().collect()) == want


def _shot(i, xg, team="A"):
    return json.dumps({"id": f"s{i}", "index": i, "period": 1, "minute": 1, "type": {"name": "Shot"},
                       "team": {"name": team}, "player": {"id": 1, "name": "P"},
                       "shot": {"statsbomb_xg": xg, "outcome": {"name": "Goal"}}})


def test_older_landing_arriving_late_never_wins_and_replay_is_harmless(spark):
    newer = docs_frame(spark, [("events/5.json", "2024-02-01 00:00:00", 0, _shot(1, 0.5))])
    older = docs_frame(spark, [("events/5.json", "2024-01-01 00:00:00", 0, _shot(1, 0.1)),
                               ("events/5.json", "2024-01-01 00:00:00", 1, _shot(2, 0.2))])
    job = events.team_match_xg_job(spark, tempfile.mkdtemp(prefix="stream-"))
    job.apply_batch(newer, 0)
    job.apply_batch(older, 1)
    job.apply_batch(older, 1)
    got = [(r.match_id, r.team, float(r.xg)) for r in job.result().collect()]
    assert got == [(5, "A", 0.5)]


def test_relanded_file_replaces_and_broken_landing_is_ignored(spark):
    first = docs_frame(spark, [("events/5.json", "2024-01-01 00:00:00", 0, _shot(1, 0.1))])
    second = docs_frame(spark, [("events/5.json", "2024-01-02 00:00:00", 0, _shot(1, 0.3)),
                                ("events/5.json", "2024-01-02 00:00:00", 1, _shot(2, 0.3))])
    broken = docs_frame(spark, [("events/5.json", "2024-01-03 00:00:00", 0, _shot(1, 0.9)),
                                ("events/5.json", "2024-01-03 00:00:00", 1, '{"id": "s2", "ty')])
    job = events.team_match_xg_job(spark, tempfile.mkdtemp(prefix="stream-"))
    for i, b in enumerate([first, second, broken]):
        job.apply_batch(b, i)
    got = [float(r.xg) for r in job.result().collect()]
    assert got == [0.6]


def test_match_upsert_keeps_last_values_of_dropped_matches(spark):
    def m(mid, h, a):
        return json.dumps({"match_id": mid, "match_date": "2024-01-01", "home_score": h, "away_score": a,
                           "home_team": {"home_team_name": "H"}, "away_team": {"away_team_name": "W"},
                           "competition": {"competition_name": "C"}, "season": {"season_name": "S"}})

    docs = docs_frame(spark, [
        ("matches/1/1.json", "2024-01-01 00:00:00", 0, m(1, None, None)),
        ("matches/1/1.json", "2024-01-01 00:00:00", 1, m(2, 1, 1)),
        ("matches/1/1.json", "2024-01-02 00:00:00", 0, m(1, 2, 0)),
    ])
    root = tempfile.mkdtemp(prefix="upsert-")
    out = {r.match_id: (r.home_score, r.away_score) for r in matches.upsert_matches_latest(spark, docs, root).collect()}
    assert out == {1: (2, 0), 2: (1, 1)}
    again = {r.match_id: (r.home_score, r.away_score) for r in matches.upsert_matches_latest(spark, docs, root).collect()}
    assert again == out


def test_batch_reads_only_the_buckets_it_touched(spark):
    job = events.team_match_xg_job(spark, tempfile.mkdtemp(prefix="stream-"))
    for i, match in enumerate([5, 6, 7]):
        job.apply_batch(docs_frame(spark, [(f"events/{match}.json", "2024-01-01 00:00:00", 0, _shot(i, 0.1))]), i)
    touched = spark.createDataFrame([(6,)], "match_id bigint")
    read = job.log.read(keys=touched)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan
    assert {r.match_id for r in read.collect()} == {6}
    assert sorted(r.match_id for r in job.result().collect()) == [5, 6, 7]


def test_batches_keep_three_tables_and_replace_matches(spark, monkeypatch):
    def landing(match, day, *docs):
        return [(f"events/{match}.json", f"2024-01-0{day} 00:00:00", i, d) for i, d in enumerate(docs)]

    a_pass = json.dumps({"id": "p1", "type": {"name": "Pass"}, "pass": {"length": 3}})
    batches = [landing(5, 1, _shot(1, 0.1), a_pass) + landing("x", 1, _shot(9, 0.1)), landing(6, 1, _shot(2, 0.2)), landing(5, 2, a_pass), landing(5, 1, _shot(3, 0.3)), landing(5, 3, "{broken")]
    job = events.EventTablesJob(spark, tempfile.mkdtemp(prefix="stream-"))
    held = lambda: {t: sorted((r.match_id or 0, r.event_id) for r in job.result(t).collect()) for t in ("events", "shots", "passes")}
    assert held() == {"events": [], "shots": [], "passes": []}
    expected = [
        {"events": [(0, "s9"), (5, "p1"), (5, "s1")], "shots": [(0, "s9"), (5, "s1")], "passes": [(5, "p1")]},
        {"events": [(0, "s9"), (5, "p1"), (5, "s1"), (6, "s2")], "shots": [(0, "s9"), (5, "s1"), (6, "s2")], "passes": [(5, "p1")]},
        {"events": [(0, "s9"), (5, "p1"), (6, "s2")], "shots": [(0, "s9"), (6, "s2")], "passes": [(5, "p1")]}]
    for i, batch in enumerate(batches):
        docs = docs_frame(spark, batch)
        if i == 2:
            # A batch that stops before its marker changes no table; its replay does.
            with monkeypatch.context() as m:
                m.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    job.apply_batch(docs, i)
            assert held() == expected[1]
        job.apply_batch(docs, i)
        assert held() == expected[min(i, 2)]
        job.apply_batch(docs, i)
        assert held() == expected[min(i, 2)]
