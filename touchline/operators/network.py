"""PageRank of players over each team's network of completed passes.

Passes are reduced by Spark to weighted edges (team, passer, recipient, passes), a
partial aggregate whatever the number of passes. Each team's graph is bounded by its
roster, not by the data, so the exact fixed point is then found per team in a grouped
pandas step: the PageRank equations are linear, and a dense solve over a few hundred
players is exact and fast where iterating joins would take dozens of shuffles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "team string, player_name string, pagerank double, passes_received bigint"


def pass_edges(passes: DataFrame) -> DataFrame:
    """Completed passes between two different named teammates, counted per direction."""
    return (
        passes.where(
            F.col("pass_outcome").isNull() & F.col("team").isNotNull() & F.col("player_name").isNotNull()
            & F.col("pass_recipient").isNotNull() & (F.col("player_name") != F.col("pass_recipient"))
        )
        .groupBy("team", F.col("player_name").alias("src"), F.col("pass_recipient").alias("dst"))
        .agg(F.count("*").alias("w"))
    )


def solve_pagerank(edges: pd.DataFrame, damping: float = 0.85) -> pd.DataFrame:
    """Exact PageRank of one weighted graph; dangling nodes spread their rank evenly.

    rank = (1 - d) / N + d * (W^T D^-1 rank + dangling_mass / N), solved as a linear
    system, so the ranks sum to 1.
    """
    team = edges["team"].iloc[0]
    nodes = pd.Index(sorted(set(edges["src"]) | set(edges["dst"])))
    n = len(nodes)
    s = nodes.get_indexer(edges["src"])
    t = nodes.get_indexer(edges["dst"])
    w = edges["w"].to_numpy(dtype=float)
    out = np.bincount(s, weights=w, minlength=n)
    m = np.zeros((n, n))
    np.add.at(m, (t, s), w / out[s])
    dangling = (out == 0).astype(float)
    a = np.eye(n) - damping * m - damping * np.outer(np.ones(n), dangling) / n
    rank = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    received = np.bincount(t, weights=w, minlength=n).astype("int64")
    return pd.DataFrame({"team": team, "player_name": list(nodes), "pagerank": rank,
                         "passes_received": received})


def pass_network_pagerank(passes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Per team and player name: PageRank over completed passes and passes received."""
    return pass_edges(passes).groupBy("team").applyInPandas(
        lambda pdf: solve_pagerank(pdf, damping), RESULT_SCHEMA)
