"""Laws the reports must keep, checked on the test tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline import jobs
from touchline.sources import documents, landing
from touchline.sources.tables import read_docs, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_goals_within_on_target_within_shots(spark, folder):
    stats = jobs.player_shooting_stats(spark, os.path.join(data_root(), folder))
    bad = stats.where((F.col("goals") > F.col("shots_on_target")) | (F.col("shots_on_target") > F.col("total_shots")))
    assert bad.count() == 0 and stats.count() > 0


def test_match_grain_adds_up_to_the_view(spark):
    d = os.path.join(data_root(), "sf0.01")
    key = ["player_id", "player_name", "team"]
    per_match = jobs.player_match_shooting(spark, d).groupBy(*key).agg(F.sum("shots").alias("s"))
    view = jobs.player_shooting_stats(spark, d).select(*key, "total_shots")
    joined = view.join(per_match, [view[k].eqNullSafe(per_match[k]) for k in key], "full")
    assert joined.where(~F.col("s").eqNullSafe(F.col("total_shots"))).count() == 0


def test_an_older_landing_changes_no_current_content(spark):
    d = os.path.join(data_root(), "sf0.01")
    m, e, li = (read_docs(spark, d, t) for t in ("match_docs", "event_docs", "lineup_docs"))
    before = {r.file_name: (r.landed_at, r.n_elements) for r in documents.current_file_landings(m, e, li).collect()}
    old = e.where(F.col("element") < 3).withColumn("landed_at", F.lit(datetime.datetime(2000, 1, 1)).cast("timestamp"))
    after = {r.file_name: (r.landed_at, r.n_elements)
             for r in documents.current_file_landings(m, e.unionByName(old), li).collect()}
    assert after == before


def test_nothing_pending_once_everything_listed_has_landed(spark):
    d = os.path.join(data_root(), "sf0.01")
    comps, docs = read_table(spark, d, "competitions"), read_docs(spark, d, "match_docs")
    listed = read_table(spark, d, "landed_files")
    pending = landing.pending_downloads(comps, docs, listed)
    assert pending.count() > 0
    landed = listed.unionByName(pending.select("path", F.lit(0).cast("bigint").alias("n_bytes"),
                                               F.current_timestamp().alias("modified_at")))
    assert landing.pending_downloads(comps, docs, landed).count() == 0


def test_approximate_quantiles_sit_within_the_rank_tolerance(spark):
    import math

    d = os.path.join(data_root(), "sf0.1")
    got = {r.team: r for r in jobs.approx_xg_quantiles_by_team(spark, d).collect()}
    values = {}
    for r in jobs.extract_shots(spark, d).where("team IS NOT NULL AND xg IS NOT NULL").select("team", "xg").collect():
        values.setdefault(r.team, []).append(float(r.xg))
    assert set(got) == set(values)
    for team, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[team].n_shots == n
        for q, v in ((0.5, got[team].xg_p50), (0.9, got[team].xg_p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (team, q)
