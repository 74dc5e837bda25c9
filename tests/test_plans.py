"""Physical plans keep the work in the JVM and partitioned; results ignore input layout.

The documents built here are made up for the tests.
"""

import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import docs_frame, rows
from touchline import jobs
from touchline.operators import kpis

KPI_JOBS = ["player_shooting_stats", "player_passing_stats", "team_pressing_stats", "match_xg_summary",
            "top_chance_creators", "pressure_success", "team_match_xg", "extract_shots", "flatten_events"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", KPI_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            # Window [exprs], [partition keys], [order keys]
            assert not re.search(r"\], \[\], \[", line), line


def test_pressing_shuffles_little(spark):
    """Resolution, the pressing band and the per-match counts share one exchange by match."""
    plan = _plan(jobs.team_pressing_stats(spark, os.path.join(data_root(), "sf0.001")))
    shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert len(shuffles) <= 2, shuffles


def test_results_ignore_input_order_and_partitioning(spark):
    d = os.path.join(data_root(), "odd")
    docs = jobs._event_docs(spark, d)
    shuffled = docs.orderBy(F.rand(7)).repartition(5)
    base = rows(kpis.player_shooting_stats(jobs.fl.extract_shots(docs)).collect())
    again = rows(kpis.player_shooting_stats(jobs.fl.extract_shots(shuffled)).collect())
    assert base == again


def test_pressing_band_equals_brute_force(spark):
    rng = random.Random(3)
    docs = []
    for i in range(1, 400):
        t = rng.choice(["Pressure", "Ball Recovery", "Pass", "Carry"])
        team = rng.choice(["A", "B", None])
        d = {"id": f"e{i}", "index": i if rng.random() > 0.02 else None, "type": {"name": t}}
        if team:
            d["team"] = {"name": team}
        docs.append((f"events/{1 + i % 3}.json", i, json.dumps(d)))
    df = docs_frame(spark, docs)
    ev = jobs.fl.flatten_events(df).collect()
    got = {r.event_id: r.success for r in kpis.pressure_success(jobs.fl.flatten_events(df)).collect()}
    want = {}
    for p in ev:
        if p.event_type != "Pressure":
            continue
        i = p["index"]
        ok = p.match_id is not None and p.team is not None and i is not None and any(
            r.event_type == "Ball Recovery" and r.match_id == p.match_id and r.team == p.team
            and r["index"] is not None and i < r["index"] <= i + 5 for r in ev)
        want[p.event_id] = 1 if ok else 0
    assert got == want
