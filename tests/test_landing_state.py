"""Streams, merges and exports over tables of several files. Rows are made up for the tests."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans.store import TableStore
from touchline.session import checkpointed
from touchline.sources import documents
from touchline.streaming import events, matches

from .helpers import docs_frame, rows

STREAMS = {
    "stream_flatten_events": "flatten_events",
    "stream_team_match_xg": "team_match_xg",
    "stream_player_shooting_stats": "player_shooting_stats",
}


def shot(match, i, goal=False, at="2024-01-01 00:00:00"):
    outcome = "Goal" if goal else "Saved"
    return (f"events/{match}.json", at, i, f'{{"id": "{match}-{i}", "index": {i}, "period": 1, "type": {{"name": "Shot"}}, "team": {{"name": "A"}}, '
            f'"player": {{"id": 1, "name": "P"}}, "shot": {{"statsbomb_xg": 0.5, "outcome": {{"name": "{outcome}"}}}}}}')


def same(spark, data_dir, stream):
    found, expected = getattr(jobs, stream)(spark, data_dir), getattr(jobs, STREAMS[stream])(spark, data_dir)
    expected = rows(expected.select(*found.columns).collect())
    assert rows(found.collect()) == expected
    return len(expected)


@pytest.mark.parametrize("stream", STREAMS)
def test_streams_equal_batch_over_part_files_and_rewritten_ones(spark, stream):
    data_dir = tempfile.mkdtemp(prefix="landing-")
    table = f"{data_dir}/event_docs.parquet"
    docs_frame(spark, [shot(m, i, i == 1) for m in range(1, 9) for i in range(3)]).repartition(8).write.parquet(table)
    assert same(spark, data_dir, stream)
    docs_frame(spark, [shot(9, 0), shot(1, 0, True, "2024-02-01 00:00:00")]).write.mode("append").parquet(table)
    assert same(spark, data_dir, stream)
    docs_frame(spark, [shot(50, 0, True)]).coalesce(1).write.mode("overwrite").parquet(table)
    assert same(spark, data_dir, stream) == 1


def test_stream_reads_a_table_of_one_file(spark):
    assert same(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "stream_team_match_xg")


def test_merge_takes_landings_of_one_time_late_ones_and_stopped_batches(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-")
    merged = lambda *found: {r.match_id for r in events.incremental_match_merge(spark, docs_frame(spark, found), root).collect()}
    landed = [shot(1, 0)]
    assert merged(*landed) == {1}
    landed += [shot(2, 0), shot(3, 0, at="2023-01-01 00:00:00")]
    with monkeypatch.context() as m:
        m.setattr(events.AppliedLandings, "complete", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            merged(*landed)
    landed += [shot(4, 0)]
    assert merged(*landed) == {1, 2, 3, 4} == merged(*landed)


def test_match_upsert_takes_a_second_list_of_the_same_time(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "match_docs.parquet"))
    docs = docs.withColumn("landed_at", F.lit(datetime.datetime(2024, 1, 1)))
    name = docs.agg(F.min("file_name")).first()[0]
    matches.upsert_matches_latest(spark, docs.where(F.col("file_name") == name), root).collect()
    found = matches.upsert_matches_latest(spark, docs, root)
    assert rows(found.collect()) == rows(matches.upsert_matches_latest(spark, docs, tempfile.mkdtemp(prefix="upsert-")).collect())


def test_a_stopped_landing_is_completed_without_repeats(spark):
    from touchline.sources import raw_files

    at = datetime.datetime(2024, 1, 1)
    season = '[{"competition_id": 1, "season_id": 2, "season_name": "2023/24", "match_updated": "2024-01-01T10:00:00"}]'
    texts = {"competitions.json": season, "events/1.json": '[{"id": "a"}, {"id": "b"}]', "lineups/1.json": "[]"}
    files = spark.createDataFrame([(p, len(t), at, t) for p, t in texts.items()], "path string, n_bytes bigint, modified_at timestamp, text string")
    whole, stopped = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="landing-")
    landed = raw_files.land_files(files, files, whole).collect()
    assert sorted(map(tuple, landed)) == [("competitions.json", "competitions", 1), ("events/1.json", "events", 2), ("lineups/1.json", "lineups", 0)]
    assert raw_files.land_files(files, files, whole).collect() == []
    # A run that stopped before it wrote the listing leaves the tables only.
    for table in ("event_docs", "competitions"):
        spark.read.parquet(f"{whole}/{table}.parquet").write.parquet(f"{stopped}/{table}.parquet")
    assert raw_files.land_files(files, files, stopped).count() == 3
    for table in ("event_docs", "competitions", "landed_files"):
        assert rows(spark.read.parquet(f"{stopped}/{table}.parquet").collect()) == rows(spark.read.parquet(f"{whole}/{table}.parquet").collect())


def test_published_views_switch_together_for_other_sessions(spark):
    from touchline.plans.views import publish_views

    def tables(n):
        data_dir = tempfile.mkdtemp(prefix="landing-")
        docs_frame(spark, [shot(1, i, goal=True) for i in range(n)]).write.parquet(f"{data_dir}/event_docs.parquet")
        for name in ("match_docs", "lineup_docs"):
            docs_frame(spark, []).write.parquet(f"{data_dir}/{name}.parquet")
        return jobs.stored_flat_tables(spark, data_dir)

    root, other = tempfile.mkdtemp(prefix="views-"), spark.newSession()
    publish_views(spark, tables(2), root, "t_views")
    view = other.table("t_views.player_shooting_stats")
    assert [r.goals for r in view.collect()] == [2]
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(version" in plan
    publish_views(spark, tables(3), root, "t_views")
    assert [r.goals for r in other.table("t_views.player_shooting_stats").collect()] == [3]
    assert other.table("t_views.shots").count() == 3


def test_documents_of_new_landings_are_not_shuffled(spark, monkeypatch):
    docs = docs_frame(spark, [("events/1.json", i, "{}") for i in range(3)] + [("events/2.json", 0, "{}")])
    some = checkpointed(docs.where("file_name = 'events/1.json'").select("file_name", "landed_at").distinct())
    found = documents.documents_of(some, docs)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(documents, "BROADCAST_LANDINGS", 0)
    assert sorted(found.collect()) == sorted(documents.documents_of(some, docs).collect()) == sorted(docs.where("file_name = 'events/1.json'").collect())
