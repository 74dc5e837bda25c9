"""Near duplicates by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.exact_dedup import rows_kept
from touchline.llm.storage import saved


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Words are runs of bytes other than white space, A-Z in lower case. A text with fewer
    words than a shingle has one shingle, all its words; one without words gives zero. A bit
    is set when more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * np.add.reduce(bits, 0, np.int64) > len(bits)).tobytes())


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, print): each document's fingerprint as a signed 64-bit number."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_signed(fingerprint(t.as_py(), shingle)) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found, pa.int64())], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, print bigint")


class BKTree:
    """Distinct fingerprints; each child hangs on its parent by their Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert a value and return its node."""
        node = 0
        if self.values:
            while True:
                step = self.children[node].get(d := (self.values[node] ^ value).bit_count())
                if step is None:
                    self.children[node][d] = len(self.values)
                    break
                node = step
        self.values.append(value)
        self.children.append({})
        return len(self.values) - 1

    def near(self, value: int, radius: int) -> list[int]:
        """Nodes within the radius; only edges that the triangle inequality allows are followed."""
        found, ahead = [], [0] if self.values else []
        while ahead:
            node = ahead.pop()
            d = (self.values[node] ^ value).bit_count()
            if d <= radius:
                found.append(node)
            ahead += [child for edge, child in self.children[node].items() if d - radius <= edge <= d + radius]
        return found


def _shard_links(shard: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links that connect the shard's fingerprints as all its close pairs do: at most one per row."""
    prints, owners = shard["print"].tolist(), shard["owner"].tolist()
    tree, root = BKTree(), list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    pairs = []
    for i, value in enumerate(prints):
        for j in tree.near(value & (1 << 64) - 1, radius):
            if (a := top(i)) != (b := top(j)):
                root[a] = b
                pairs.append((owners[i], owners[j]))
        tree.add(value & (1 << 64) - 1)
    return pd.DataFrame(pairs, columns=["u", "v"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents link when their fingerprints differ in at most `radius` bits; component_id
    is the smallest doc_id reachable over links. Null and empty texts have fingerprint zero
    and link like any other. Other columns are ignored; doc_id must be an integer. Rows with
    a null doc_id take part under the smallest other id of their fingerprint.

    Only distinct fingerprints are compared. The 64 bits are cut into radius + 3 fields; two
    prints within the radius agree in at least three of them, so each print goes to one
    shard per choice of three fields, and every shard searches its own BK-tree. A shard
    returns a spanning forest, never all pairs.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    owners = saved(prints.groupBy("print").agg(F.min("doc_id").cast("bigint").alias("owner")).where("owner is not null"), "distinct-fingerprints")
    cuts = [round(64 * i / (radius + 3)) for i in range(radius + 4)]
    fields = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [_signed(sum(c)) for c in combinations(fields, 3)]
    shards = owners.select("*", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "part"))
    shared = shards.groupBy("choice", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("choice", "part")
    links = shards.join(shared, ["choice", "part"]).groupBy("choice", "part").applyInPandas(lambda shard: _shard_links(shard, radius), "u bigint, v bigint")
    found = connected_components(links)
    groups = owners.join(found, F.col("owner") == F.col("node"), "left").select("print", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(groups, "print", "left").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """`docs`, all columns, with the smallest doc_id of each group of near duplicates only; rows of equal id and fingerprint stay once."""

    @F.arrow_udf("string")
    def print_of(column: pa.Array) -> pa.Array:
        return pa.array([f"{fingerprint(t.as_py(), shingle):016x}" for t in column], pa.string())

    found = near_duplicates(docs, shingle, radius)
    return rows_kept(docs, found.select("doc_id", F.col("fingerprint").alias("mark"), F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")), print_of(F.col("text")))
