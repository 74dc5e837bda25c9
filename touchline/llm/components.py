"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import saved


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node u to the smallest node around u.

    larger_only: only neighbours above u are moved, else only those below u (with u).
    The minimum is a partial aggregate joined back, so a hub's neighbours spread over tasks.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = pairs.join(least, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(joined.select("u", F.col("low").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (u, v); component is the smallest node reachable.

    Alternates two local rewirings until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then each node and its smaller neighbours do. The
    number of rounds grows with the logarithm of the longest chain. No links: no rows.
    """
    edges = saved(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = saved(_star(_star(both, True), False), "links")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
