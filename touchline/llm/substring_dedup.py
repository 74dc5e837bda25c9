"""Removal of passages that an earlier document has already."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.buckets import BUCKET_BYTES, answered, exchange, in_buckets, questions, questions_after, word_hashes
from touchline.llm.wordhash import inside, runs

_SECOND = 0xD1B54A32D192ED03


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a missing one counts as larger than all others."""
    return pc.fill_null(table["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()


def _blocks(table: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket's distinct rolling blocks, and which of them are reference blocks there.

    A block has half a window's words. Reference blocks don't overlap, and each window holds
    one. Hashes have 48 bits here, as a wrong hit only adds a window to compare.
    """
    size = (span + 1) // 2
    hashes, first = word_hashes(table["text"])
    blocks, own = _short(runs(hashes, size)), inside(first, size)
    place = np.arange(len(own)) - np.repeat(first[:-1], np.diff(first))[: len(own)]
    references = np.unique(blocks[own & (place % size == 0)])
    blocks = np.unique(blocks[own])
    return blocks, np.isin(blocks, references, assume_unique=True)


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(0xFFFF)


def _shared(blocks: np.ndarray, reference: np.ndarray) -> tuple[None, list[np.ndarray]]:
    """Which blocks are in several buckets and a reference in one of them."""
    _, which, n = np.unique(blocks, return_inverse=True, return_counts=True)
    return None, [((n > 1) & (np.bincount(which, reference) > 0))[which]]


def _windows(table: pa.Table, answers: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows around shared blocks, by a 96-bit hash, with the smallest doc_id that has each."""
    size = (span + 1) // 2
    hits = _blocks(table, span)[0][answered(answers, bool)[0]]
    hashes, first = word_hashes(table["text"])
    before = np.concatenate([[0], np.cumsum(np.isin(_short(runs(hashes, size)), hits))])
    at = np.flatnonzero(inside(first, span))
    at = at[before[at + span - size + 1] > before[at]]
    one, two, docs = runs(hashes, span)[at], _second(hashes, span)[at], np.repeat(_ids(table), np.diff(first))[at]
    order, new = _in_order(one, two, docs)
    return tuple(v[order][new] for v in (one, two, docs))


def _second(hashes: np.ndarray, span: int) -> np.ndarray:
    return (runs(hashes, span, _SECOND) >> np.uint64(32)).astype(np.uint32)


def _in_order(one: np.ndarray, two: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by window and doc_id, and where in it a new window starts."""
    order = np.lexsort((docs, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    return order, new


def _least(one: np.ndarray, two: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry the smallest doc_id that has its window."""
    order, new = _in_order(one, two, docs)
    least = np.empty(len(order), np.int64)
    least[order] = docs[order][new][np.cumsum(new) - 1]
    return least


def _earlier(one: np.ndarray, two: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The windows that another bucket has in a document with a smaller id than the asking one."""
    least = _least(one, two, docs)
    return least < docs, [one, two, least]


def _kept(table: pa.Table, answers: pa.Table, span: int) -> pa.Table:
    """Each document without the words that repeated windows cover."""
    hashes, first = word_hashes(table["text"])
    own = np.flatnonzero(inside(first, span))
    docs = np.repeat(_ids(table), np.diff(first))
    other = answered(answers, np.uint64, np.uint32, np.int64)
    least = _least(*(np.concatenate(v) for v in zip((runs(hashes, span)[own], _second(hashes, span)[own], docs[own]), other, strict=True)))
    repeated = own[least[: len(own)] < docs[own]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + span, -1)
    stays = np.cumsum(edges)[:-1] == 0
    kept = []
    for text, a, b in zip(table["text"], first, first[1:], strict=False):
        parts = (text.as_py() or "").encode().split()
        kept.append(b" ".join(parts if stays[a:b].all() else [p for p, s in zip(parts, stays[a:b], strict=True) if s]))
    removed = np.diff(np.concatenate([[0], np.cumsum(~stays)])[first])
    return pa.table({"doc_id": table["doc_id"], "kept_text": pa.array([d.decode() for d in kept], pa.string()), "n_words": np.diff(first), "n_removed": removed})


def remove_repeats(docs: DataFrame, span: int = 13, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed): each document without repeated passages.

    A word goes if one of the windows of `span` consecutive words around it also occurs in a
    document with a smaller doc_id. Words are separated by white space and compared as they
    are. Windows are judged on the input. kept_text has the other words with one space
    between them; null and empty texts have none. Rows that repeat a doc_id don't remove
    each other. doc_id must be an integer; a null one counts as the largest. Other columns are ignored.

    Reference blocks of half a window, which don't overlap, are matched with every rolling
    block of all other documents. Only windows around a hit are compared between buckets of
    documents; neighbouring ones make up the maximal repeats. Texts are shuffled once.
    """
    own = in_buckets(docs, bucket_bytes=bucket_bytes)
    hits = exchange(questions(own, lambda t: _blocks(t, span)), _shared)
    earlier = exchange(questions_after(own, hits, lambda t, a: _windows(t, a, span)), _earlier)
    kind = docs.schema["doc_id"].dataType.simpleString()
    groups = own.docs.groupBy("bucket").cogroup(earlier.groupBy("bucket"))
    return groups.applyInArrow(lambda t, a: _kept(t, a, span), f"doc_id {kind}, kept_text string, n_words bigint, n_removed bigint")
