"""PageRank per team against plain power iteration on the same edges."""

import os

import numpy as np

from tests.conftest import data_root
from touchline import jobs
from touchline.operators import network


def _power_iteration(edges, damping=0.85, steps=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    r = np.full(n, 1 / n)
    for _ in range(steps):
        nxt = np.full(n, (1 - damping) / n) + damping * r[out == 0].sum() / n
        for a, b, w in edges:
            nxt[idx[b]] += damping * r[idx[a]] * w / out[idx[a]]
        r = nxt
    return dict(zip(nodes, r))


def test_small_graph_with_dangling_node(spark):
    # Made-up passes: "c" receives but never passes, "d" only passes.
    rows = [("T", "a", "b", 3), ("T", "b", "a", 1), ("T", "a", "c", 2), ("T", "d", "a", 1)]
    passes = spark.createDataFrame(
        [(t, s, d, None) for t, s, d, w in rows for _ in range(w)],
        "team string, player_name string, pass_recipient string, pass_outcome string")
    got = {r.player_name: (r.pagerank, r.passes_received) for r in network.pass_network_pagerank(passes).collect()}
    want = _power_iteration([(s, d, w) for _, s, d, w in rows])
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k][0] - v) <= 1e-6 * v
    assert got["a"][1] == 2 and got["c"][1] == 2 and got["d"][1] == 0


def test_ranks_sum_to_one_per_team(spark):
    d = os.path.join(data_root(), "sf0.01")
    out = jobs.pass_network_pagerank(spark, d)
    sums = [r[1] for r in out.groupBy("team").sum("pagerank").collect()]
    assert sums and all(abs(s - 1) < 1e-9 for s in sums)
    passes = jobs.extract_passes(spark, d).where("pass_outcome IS NULL AND team IS NOT NULL")
    team = out.first().team
    edges = [(r.player_name, r.pass_recipient, r["count"]) for r in
             passes.where(f"team = '{team}' AND player_name IS NOT NULL AND pass_recipient IS NOT NULL "
                          "AND player_name <> pass_recipient")
             .groupBy("player_name", "pass_recipient").count().collect()]
    want = _power_iteration(edges)
    got = {r.player_name: r.pagerank for r in out.where(out.team == team).collect()}
    assert all(abs(got[k] - v) <= 1e-6 * v for k, v in want.items())
