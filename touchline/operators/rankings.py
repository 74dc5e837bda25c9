"""Ranks and orderings without moving all rows to one task.

A rank here is 1 + the number of rows that sort strictly before a row, so ties share a
rank. It is computed on a histogram of the distinct sort values, not on the rows: the
histogram is bounded by the value domain (one-decimal rates between 0 and 100, counts,
calendar dates), so its running total is small work, and it is joined back to the
rows by value. Only the histogram, never the rows, passes through a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpointed


def rank_by(df: DataFrame, value: str, descending: bool, nulls_first: bool, name: str = "rank") -> DataFrame:
    """Adds `name` = 1 + rows sorting strictly before, in the given order.

    The rows are read twice (for the histogram and for the join back), so they are
    checkpointed first: the report they come from is computed once.
    """
    df = checkpointed(df)
    v = F.col(value)
    order: Column
    if descending:
        order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    hist = df.groupBy(value).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(F.col(value).alias("_value"), (F.coalesce(before, F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"])).drop("_value")


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """The first k rows in the given order (all rows when k is None).

    Planned as a per-partition top-k followed by a merge of k rows per partition.
    """
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)
