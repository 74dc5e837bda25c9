"""Byte-pair encoding that encodes passages shared between documents once."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# How byte-level BPE splits a text before it merges: contractions, then runs of letters,
# digits or other characters with one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that the rolling hash sees, and the mean number of bytes between two cuts.
WINDOW = 8
MEAN_CHUNK = 256

# Bytes of text whose encodings a task keeps at once.
KEPT_BYTES = 16_000_000


@lru_cache(1)
def load_encoding(ranks_file: str, special_tokens: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    """A tokenizer from a file of lines `base64-token rank`."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(special_tokens))


def chunk_cuts(text: bytes, mean: int = MEAN_CHUNK) -> np.ndarray:
    """Where to cut a text: after each window whose rolling hash is in the lowest 1/mean of values.

    A cut depends on the WINDOW bytes before it only, so equal passages are cut alike
    wherever they stand.
    """
    if len(text) < WINDOW:
        return np.zeros(0, np.int64)
    windows = np.ndarray(len(text) - WINDOW + 1, "<u8", text, strides=(1,))
    return np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) < np.uint64((1 << 64) // mean)) + WINDOW


class ChunkEncoder:
    """Encodes texts chunk by chunk, with exactly the ids that they have as a whole.

    The split pattern always breaks before a single space between two printable ASCII
    characters, whatever surrounds them. The part of a chunk between its first and last such
    place therefore has the same ids in every text and is encoded once. What is left around a
    cut is joined and encoded anew, reaching outwards until it ends at such a place on both
    sides; there the ids agree exactly with those of the whole text.
    """

    def __init__(self, encoding: tiktoken.Encoding, mean: int = MEAN_CHUNK) -> None:
        self.encoding, self.mean = encoding, mean
        self.specials = [s.encode() for s in encoding.special_tokens_set]
        self.known: dict[bytes, list[int]] = {}
        self.size = 0

    def pieces(self, text: bytes) -> list[bytes]:
        """The text in pieces whose ids don't depend on what surrounds them."""
        data = np.frombuffer(text, np.uint8)
        printable = (data > 0x20) & (data < 0x7F)
        safe = np.flatnonzero((data[1:-1] == 0x20) & printable[:-2] & printable[2:]) + 1
        cuts = chunk_cuts(text, self.mean)
        if not len(safe) or not len(cuts) or any(b" " in s and s in text for s in self.specials):
            return [text] if text else []
        after = np.searchsorted(safe, cuts)
        edges = np.unique(np.concatenate([safe[np.maximum(after - 1, 0)], safe[np.minimum(after, len(safe) - 1)], [0, len(text)]])).tolist()
        return [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    def _ids(self, piece: bytes) -> list[int]:
        ids = self.known.get(piece)
        if ids is None:
            text = piece.decode()
            special = any(s in piece for s in self.specials)
            ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
            self.size += len(piece)
            if self.size > KEPT_BYTES:
                self.known, self.size = {}, len(piece)
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._ids, self.pieces(text.encode()))))


def encode_documents(docs: DataFrame, ranks_file: str, special_tokens: Mapping[str, int], texts_per_batch: int = 256) -> DataFrame:
    """(doc_id, ids, decoded) for each document: its token ids and the text they decode to.

    A special token's string in a text becomes its id. A null text counts as empty and has
    no ids. Rows that repeat are encoded again; other columns are ignored. Spark ships
    ranks_file to the tasks. Documents are never shuffled: each task keeps the chunks it has seen.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name, specials = os.path.basename(ranks_file), tuple(special_tokens.items())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_encoding(SparkFiles.get(name), specials))
        for b in parts:
            for at in range(0, len(b), texts_per_batch):
                part = b.slice(at, texts_per_batch)
                ids = [encoder.encode(t.as_py() or "") for t in part["text"]]
                decoded = [encoder.encoding.decode(i) for i in ids]
                lengths = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, int(lengths[-1])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(lengths), flat), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids array<int>, decoded string")
