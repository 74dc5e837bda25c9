"""The trie of conversations that begin with the same turns."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from touchline.llm.storage import saved
from touchline.llm.wordhash import mix
from touchline.session import checkpointed

# Turns of distinct conversations that one task sorts and searches.
TASK_TURNS = 500_000

# A turn in a path: the bytes of its digest.
TURN_BYTES = 16

NOBODY = np.iinfo(np.int64).max


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of `counts`, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class SparseTable:
    """Least value of any interval of an array: level k holds the least of each 2**k neighbours."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels, k = [values], 1
        while 2 * k <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-k], last[k:]))
            k *= 2

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from `first` to `last`, both included, for each pair."""
        found, size = np.empty(len(first), np.int64), last - first + 1
        for k, level in enumerate(self.levels):
            at = (size >> k) == 1
            found[at] = np.minimum(level[first[at]], level[last[at] + 1 - (1 << k)])
        return found

    def reach(self, start: np.ndarray, depth: np.ndarray, way: int) -> np.ndarray:
        """How far each place can go right (way 1) or left (-1) over values of at least its depth, by binary search."""
        place = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            begin = place if way > 0 else place - step
            inside = (begin >= 0) & (begin < len(level))
            free = np.zeros(len(place), bool)
            free[inside] = level[begin[inside]] >= depth[inside]
            place[free] += way * step
        return place


def _keys(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """128-bit keys of all prefixes of each path, the empty one (0, 0) first, and each path's number of turns."""
    paths = paths.cast(pa.large_binary())
    offsets = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset : paths.offset + len(paths) + 1]
    turns = np.diff(offsets) // TURN_BYTES
    raw = paths.buffers()[2]
    digests = np.frombuffer(raw[offsets[0] : offsets[-1]] if raw is not None else b"", np.uint64).reshape(-1, 2)
    place = _ranges(turns).astype(np.uint64)[:, None] + np.array([1, 1 << 32], np.uint64)
    sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(mix(digests ^ mix(place)), axis=0, dtype=np.uint64)])
    first = np.cumsum(turns) - turns
    return sums[np.repeat(first, turns + 1) + _ranges(turns + 1)] - np.repeat(sums[first], turns + 1, axis=0), turns


def _int64(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NOBODY).to_numpy(zero_copy_only=False)


def _nodes(paths: pa.Table, shared_before: int, goes_on: bool) -> pa.Table:
    """What the sorted distinct `paths` of one task add to each node that they pass.

    shared_before: turns that the first path shares with the path before it in the task before, -1
    if there is none; goes_on: whether the path after the last one extends it.
    """
    m = len(paths)
    keys, turns = _keys(paths["path"].combine_chunks())
    sizes = np.concatenate([[0], np.cumsum(paths["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False), dtype=np.int64)])
    node = np.cumsum(turns + 1) - turns - 1  # of each path, the place of its empty prefix
    below = sizes[np.repeat(np.cumsum(turns) - turns, turns + 1) + _ranges(turns + 1)] - np.repeat(sizes[np.cumsum(turns) - turns], turns + 1)

    both = np.minimum(turns[:-1], turns[1:]) + 1
    pair, step = np.repeat(np.arange(m - 1), both), _ranges(both)
    same = (keys[node[pair] + step] == keys[node[pair + 1] + step]).all(axis=1)
    common = np.bincount(pair, same, m - 1).astype(np.int64) - 1  # longest common prefixes of neighbours

    path, depth = np.repeat(np.arange(m), turns + 1), _ranges(turns + 1)
    table = SparseTable(common) if m > 1 else None
    left = table.reach(path, depth, -1) if table else path
    right = table.reach(path, depth, 1) if table else path
    before, after = np.append(shared_before, common), np.append(common, turns[-1] if goes_on else -1)
    new = (left == path) & (depth > before[path])  # no earlier path of any task has this prefix
    inner = np.flatnonzero(new & (depth > 0))
    children = np.bincount(node[left[inner - 1]] + depth[inner - 1], minlength=len(path))

    total = lambda values: np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    members = paths["n"].to_numpy()
    full = below[node + turns]
    own = full - below[node + np.maximum(before, 0)]  # bytes in nodes that this path adds to the trie
    sums = [total(members), total(after < turns), total(members * full), total(own)]

    at = np.flatnonzero(left == path)
    one, last, d = path[at], right[at], depth[at]
    n, leaves, read, stored = (s[last + 1] - s[one] for s in sums)
    above = below[at - (d > 0)]
    stored += np.where(new[at], full[one] - above - own[one], 0)
    ids = SparseTable(_int64(paths["conv_id"])).least(one, last)
    parent = keys[at - (d > 0)].view(np.int64)
    key = keys[at].view(np.int64)
    return pa.table({
        "key1": key[:, 0], "key2": key[:, 1], "parent1": pa.array(parent[:, 0], mask=d == 0), "parent2": pa.array(parent[:, 1], mask=d == 0),
        "depth": d, "conv_id": pa.array(ids, mask=ids == NOBODY), "n_convs": n, "n_children": children[at], "n_leaves": leaves, "saved_tokens": read - n * above - stored})


_NODE = "key1 bigint, key2 bigint, parent1 bigint, parent2 bigint, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (path, conv_id) in order, the key of each path and the digest of its ids."""
    current, digest = None, None

    def row() -> pa.RecordBatch:
        key = _keys(pa.array([current], pa.binary()))[0][-1].view(np.int64)
        return pa.RecordBatch.from_pydict({"key1": key[:1], "key2": key[1:], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for path, conv in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if path != current:
                if digest:
                    yield row()
                current, digest = path, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
    if digest:
        yield row()


@F.pandas_udf(LongType())
def _shared(one: pd.Series, other: pd.Series) -> pd.Series:
    """Turns at the start of both paths, or -1 if one is null."""
    return pd.Series([-1 if a is None or b is None else len(os.path.commonprefix([a, b])) // TURN_BYTES for a, b in zip(one, other, strict=True)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns of `turns` (conv_id, turn, role, text).

    conv_id: smallest member, a conversation that starts so; depth: number of turns, 0 for the root that
    all share; parent_conv_id: the parent's conv_id; n_convs: members; n_children; n_leaves: nodes without
    children at or below this one; saved_tokens: UTF-8 bytes that need no second copy at or below it, those of
    each node's last text for all members but one; ends_sha256: digest of the ids, in order and joined by
    commas, of the members that end here.

    conversations (conv_id): counts also those without a turn. Turns go by number, null first, and by digest
    where numbers repeat. A null role or text counts as empty. Conversations with a null conv_id are one, which no
    node is named for unless it has no other member. No conversations give no rows; other columns are ignored.

    Equal conversations become one path before anything else. Sorted paths are split evenly over
    tasks, however many share their first turns. There every prefix searches a sparse table of the
    longest common prefixes of neighbours for the first and the last path that has it. Nodes whose
    members lie in several tasks are then added up.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    each = saved(whole.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes")), "paths")
    distinct = each.groupBy("path", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    tasks = (each.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) // task_turns + 1
    paths = checkpointed(distinct.repartitionByRange(tasks, "path").sortWithinPartitions("path"))

    ends = paths.groupBy(F.spark_partition_id().alias("task")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_task = Window.orderBy("task")
    ends = ends.select("task", _shared("first", F.lag("last").over(by_task)).alias("shared"), F.coalesce(F.startswith(F.lead("first").over(by_task), F.col("last")), F.lit(False)).alias("goes_on"))
    borders = {r.task: (r.shared, r.goes_on) for r in ends.collect()}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := [b for b in batches if len(b)]:
            yield from _nodes(pa.Table.from_batches(own), *borders[TaskContext.get().partitionId()]).to_batches()

    members = each.where("conv_id is not null").select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    found = paths.mapInArrow(nodes, _NODE).unionByName(members.mapInArrow(_ends, "key1 bigint, key2 bigint, ends_sha256 string"), allowMissingColumns=True)
    merged = saved(found.groupBy("key1", "key2").agg(
        *[F.max(c).alias(c) for c in ("parent1", "parent2", "depth")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256")), "trie-nodes")
    parents = merged.where("n_children > 0").select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(parents, ["parent1", "parent2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
