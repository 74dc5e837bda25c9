"""Documents dealt into buckets of bounded size, so a task can compare a bucket's texts in memory.

What buckets have in common is found by an exchange: each bucket sends its distinct hashes
to shards by their leading bits, and each shard answers every bucket that asked. Hashes
travel sorted and compressed, a few bytes each. A hash that every document has is sent
once for each bucket, so shards stay even however often a text repeats.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordhash import words

BUCKET_BYTES = 8_000_000


@dataclass
class Bucketed:
    """Documents with a `bucket` number, and how many buckets there are."""

    docs: DataFrame
    count: int


def in_buckets(docs: DataFrame, *columns: str | Column, bucket_bytes: int = BUCKET_BYTES) -> Bucketed:
    """`doc_id`, `text` and the given columns, in buckets of about `bucket_bytes` of text each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(count)).cast("int")
    return Bucketed(docs.select("doc_id", "text", *columns, bucket.alias("bucket")), count)


def pack(values: np.ndarray) -> bytes:
    """A flat array of whole numbers or truth values, compressed: all first bytes, then all second ones and so on, each by itself.

    Low bits that no value has are left out, as are high bytes; truth values take a bit each.
    """
    kind, count, low = values.dtype, len(values), 0
    if kind == bool:
        values = np.packbits(values)
    elif any_bits := int(np.bitwise_or.reduce(values)):
        low = (any_bits & -any_bits).bit_length() - 1
        values = values >> low
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    planes = [zstandard.compress(planes[:, i].tobytes(), 1) if planes[:, i].any() else b"" for i in range(values.itemsize)]
    while planes and not planes[-1]:
        planes.pop()
    return struct.pack(f"<cBBI{len(planes)}I", kind.char.encode(), low, len(planes), count, *map(len, planes)) + b"".join(planes)


def unpack(packed: bytes) -> np.ndarray:
    kind, low, planes, count = struct.unpack_from("<cBBI", packed)
    kind, at = np.dtype(kind.decode()), 7 + 4 * planes
    values = np.zeros((-(-count // 8) if kind == bool else count, kind.itemsize), np.uint8)
    for i, size in enumerate(struct.unpack_from(f"<{planes}I", packed, 7)):
        if size:
            values[:, i] = np.frombuffer(zstandard.decompress(packed[at : at + size]), np.uint8)
            at += size
    if kind == bool:
        return np.unpackbits(values.ravel(), count=count).astype(bool)
    return values.view(kind).ravel() << low


def _questions(bucket: int, shards: int, keys: np.ndarray, *values: np.ndarray | bytes) -> pa.Table:
    """Sorted 64-bit keys with their values, one row for each shard that has any. Bytes are a note, which the first row carries."""
    notes = [v for v in values if isinstance(v, bytes)]
    values = [v for v in values if not isinstance(v, bytes)]
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    full, starts = np.unique(shard, return_index=True)
    ends = np.append(starts, len(keys))[1:]
    parts = [[pack(np.diff(keys[a:b], prepend=np.uint64(0))), *(pack(v[a:b]) for v in values)] for a, b in zip(starts, ends, strict=True)]
    notes = pa.array((notes + [None] * len(full))[: len(full)], pa.binary())
    return pa.table({"bucket": np.full(len(full), bucket, np.int32), "shard": full.astype(np.int32), "parts": pa.array(parts, pa.list_(pa.binary())), "note": notes})


def _answers(table: pa.Table, answer: Callable[..., tuple[np.ndarray | None, list[np.ndarray]]]) -> pa.Table:
    asked = [[unpack(p) for p in row] for row in table["parts"].to_pylist()]
    counts = [len(row[0]) for row in asked]
    keys = np.concatenate([np.cumsum(row[0], dtype=np.uint64) for row in asked])
    keep, found = answer(keys, *(np.concatenate(v) for v in list(zip(*asked, strict=True))[1:]))
    edges = np.cumsum([0, *counts])
    parts = [[pack(f[a:b] if keep is None else f[a:b][keep[a:b]]) for f in found] for a, b in zip(edges, edges[1:], strict=False)]
    return pa.table({"bucket": table["bucket"], "shard": table["shard"], "parts": pa.array(parts, pa.list_(pa.binary())), "note": table["note"]})


_ROWS = "bucket int, shard int, parts array<binary>, note binary"


def exchange(asked: DataFrame, answer: Callable[..., tuple[np.ndarray | None, list[np.ndarray]]]) -> DataFrame:
    """The shards' answers to `asked`, rows of `questions`.

    answer: gets all keys of a shard, where each bucket's are distinct, and their values; returns arrays
    of the same length and, if only some entries are to be sent back, which.
    """
    return asked.groupBy("shard").applyInArrow(lambda t: _answers(t, answer), _ROWS)


def questions(own: Bucketed, ask: Callable[[pa.Table], tuple[np.ndarray, ...]]) -> DataFrame:
    """What each bucket asks: `ask` returns its sorted keys, values that go with them and, if it likes, a note in bytes, which it gets back."""
    shards = own.count
    return own.docs.groupBy("bucket").applyInArrow(lambda t: _questions(t["bucket"][0].as_py(), shards, *ask(t)), _ROWS)


def questions_after(own: Bucketed, answers: DataFrame, ask: Callable[[pa.Table, pa.Table], tuple[np.ndarray, ...]]) -> DataFrame:
    """The same for a question that depends on earlier answers."""
    shards = own.count
    groups = own.docs.groupBy("bucket").cogroup(answers.groupBy("bucket"))
    return groups.applyInArrow(lambda t, a: _questions(t["bucket"][0].as_py(), shards, *ask(t, a)), _ROWS)


def answered(table: pa.Table, *kinds: type) -> list[np.ndarray]:
    """A bucket's answers from all shards, in the order of its keys; empty arrays of the given types if there are none."""
    rows = [r["parts"] for r in sorted(table.select(["shard", "parts"]).to_pylist(), key=lambda r: r["shard"])]
    return [np.concatenate([np.zeros(0, kind), *(unpack(r[i]) for r in rows)]).astype(kind, copy=False) for i, kind in enumerate(kinds)]


def noted(table: pa.Table) -> bytes:
    """The note that a bucket sent with its questions."""
    return table["note"].drop_null()[0].as_py()


def word_hashes(column: pa.ChunkedArray, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and each text's first word."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for w in words(column, fold=fold):
        hashes.append(w.hashes())
        counts.append(np.diff(w.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as the signed numbers that Spark stores."""
    return pa.array(hashes.view(np.int64))
