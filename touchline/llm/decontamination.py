"""Finding short test items inside long documents with size-partitioned MinHash containment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from touchline.llm.wordhash import LOWER, PUNCTUATION, SPACE, inside, mix, runs, words

# Bytes that separate words here: white space and ASCII punctuation.
_SEPARATORS = SPACE | PUNCTUATION

# Items that one pass over the documents searches, and how many characters they may have in all (a longer
# item is searched alone); their sketches go to every task.
ITEMS_PER_PASS = 20_000
CHARS_PER_PASS = 16_000_000

# MinHash functions. Where a document holds 0.8 of an item, each finds it with a probability
# of at least 0.5, so all of them miss with less than 0.5**24 < 1e-7.
HASHES = 24

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_texts(text: str | None, k: int) -> set[bytes]:
    """The text's distinct shingles of k words, in lower case (A-Z) without punctuation.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    parts = bytes(np.where(_SEPARATORS, np.uint8(0x20), LOWER)[np.frombuffer((text or "").encode(), np.uint8)]).split()
    k = min(k, len(parts))
    return {b" ".join(parts[i : i + k]) for i in range(len(parts) - k + 1)} if k else set()


@dataclass
class _SizeClass:
    """Items with about the same number of shingles: for each MinHash function, values in order and their items."""

    stride: int
    values: list[np.ndarray]
    items: list[np.ndarray]


@dataclass
class _Sketches:
    """Long items by size class; items shorter than a shingle by their number of words: their hashes in order, and which they are."""

    classes: list[_SizeClass]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _width(shingles: set[bytes]) -> int:
    """The number of words in each shingle of an item."""
    return next(iter(shingles)).count(b" ") + 1


def _hashes(shingles: set[bytes], k: int) -> np.ndarray:
    return np.concatenate([runs(w.hashes(), k)[w.first[:-1]] for w in words(pa.array([s.decode() for s in shingles]))])


def _sketches(shingles: list[set[bytes]], k: int) -> _Sketches:
    """Partition the items by size and index their MinHash values; items shorter than a shingle by one hash."""
    members, few = defaultdict(list), defaultdict(list)
    for i, own in enumerate(shingles):
        if own and (n := _width(own)) < k:
            few[n].append((_hashes(own, n)[0], i))
        elif own:
            members[(len(own) - 1).bit_length()].append(i)
    classes = []
    for power, items in sorted(members.items()):
        minima = []
        for i in items:
            own = _hashes(shingles[i], k)
            minima.append([mix(own ^ s).min() for s in _SEEDS])
        columns = np.array(minima, np.uint64).T
        order = [c.argsort(kind="stable") for c in columns]
        classes.append(_SizeClass(max(1, (1 << power) // 4), [c[o] for c, o in zip(columns, order, strict=True)], [np.array(items)[o] for o in order]))
    short = {n: tuple(np.array(c, kind) for c, kind in zip(zip(*sorted(own), strict=True), (np.uint64, np.int64), strict=True)) for n, own in few.items()}
    return _Sketches(classes, short)


def _candidates(column: pa.Array, known: _Sketches, k: int) -> Iterator[tuple[int, int]]:
    """(row, item) wherever a piece of a document and an item agree in a MinHash value.

    For each size class the document's shingles are cut into pieces of a quarter of the
    class's size. A piece that holds an item's smallest shingle shows it as its own minimum
    unless one of the few shingles around the item is smaller, however long the document is.
    Items of fewer than k words are looked up among all runs of as many words.
    """
    for w in words(column, _SEPARATORS, LOWER):
        hashes, counts = w.hashes(), np.diff(w.first)
        for n, (values, items) in known.short.items():
            here = inside(w.first, n)
            own = runs(hashes, n)[here]
            low, high = (np.searchsorted(values, own, side) for side in ("left", "right"))
            hit = np.flatnonzero(low < high)
            where = w.text_of_word()[: len(here)][here][hit] + w.row
            yield from {(int(row), int(i)) for row, a, b in zip(where, low[hit], high[hit], strict=True) for i in items[a:b]}
        own = runs(hashes, k)[inside(w.first, k)]
        if not len(own):
            continue
        counts = np.maximum(counts - k + 1, 0)
        text = np.repeat(np.arange(w.texts), counts)
        place = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        cuts = [np.flatnonzero(place % c.stride == 0) for c in known.classes]
        found = set()
        for j, seed in enumerate(_SEEDS):
            mixed = mix(own ^ seed)
            for c, at in zip(known.classes, cuts, strict=True):
                minima = np.minimum.reduceat(mixed, at)
                low, high = (np.searchsorted(c.values[j], minima, side) for side in ("left", "right"))
                for piece in np.flatnonzero(low < high):
                    found.update((int(text[at[piece]]) + w.row, int(i)) for i in c.items[j][low[piece] : high[piece]])
        yield from found


def contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds at least `least` of an item's shingles.

    items: (item_id, text). Texts are compared in lower case (A-Z) without ASCII
    punctuation. An item with fewer words than a shingle is found wherever a document has all its
    words in a row. Items without words match nothing, and so do null and empty
    documents. Rows that repeat are reported as often.
    An empty table on either side gives no rows; other columns are ignored.

    Every item is searched in every whole document: blocks of at most ITEMS_PER_PASS items and
    CHARS_PER_PASS characters go to the tasks, and the documents are never shuffled. Candidates from the MinHash
    search are confirmed with the shingles themselves.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, containment double"
    found, block, chars = [], [], 0

    def search(rows: list) -> DataFrame:
        ids, shingles = [r["item_id"] for r in rows], [shingle_texts(r["text"], shingle) for r in rows]
        known = docs.sparkSession.sparkContext.broadcast((ids, shingles, _sketches(shingles, shingle)))

        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, shingles, sketches = known.value
            for b in parts:
                hits, read, own = [], None, set()
                found = ((row, _width(shingles[item]), item) for row, item in _candidates(b["text"], sketches, shingle))
                for row, width, item in sorted(found):
                    if (row, width) != read:
                        read, own = (row, width), shingle_texts(b["text"][row].as_py(), width)
                    share = len(shingles[item] & own) / len(shingles[item])
                    if share >= least:
                        hits.append((row, ids[item], share))
                rows, items, shares = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays([b["doc_id"].take(pa.array(rows, pa.int64())), pa.array(items, item_type), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])

        return docs.select("doc_id", "text").mapInArrow(batches, kinds)

    item_type = to_arrow_type(items.schema["item_id"].dataType)
    for row in items.select("item_id", "text").toLocalIterator():
        size = len(row["text"] or "")
        if block and (len(block) == ITEMS_PER_PASS or chars + size > CHARS_PER_PASS):
            found.append(search(block))
            block, chars = [], 0
        block.append(row)
        chars += size
    if block or not found:
        found.append(search(block))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """`docs`, all columns, without the documents that `contaminated` reports."""
    hit = contaminated(docs, items, shingle, least).select(F.col("doc_id").alias("hit_doc_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_doc_id"]), "left_anti")
