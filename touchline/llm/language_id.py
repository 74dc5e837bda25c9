"""Language identification that treats each document as a mixture of languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordhash import LOWER, PUNCTUATION, blocks, buffers

UNDETERMINED = "und"

# Byte trigrams are counted in this many hashed cells, so a language's model has a fixed size.
CELLS = 1 << 16

# Languages a model may hold; it is sent to every task.
MAX_LANGUAGES = 1000

# ASCII letters in lower case, digits and punctuation as a space, other bytes as they are.
_FOLD = np.where(PUNCTUATION | np.isin(np.arange(256), range(ord("0"), ord("9") + 1)), np.uint8(0x20), LOWER)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the trigrams that hold a letter next to another or to one space; and each text's first trigram."""
    folded = _FOLD[data]
    if len(folded) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    a, b, c = (folded[i : len(folded) - 2 + i].astype(np.uint32) for i in range(3))
    keep = (b != 0x20) | ((a != 0x20) & (c != 0x20))
    for shift in (1, 2):
        ends = offsets[1:-1] - shift
        keep[ends[(ends >= 0) & (ends < len(keep))]] = False
    at = np.flatnonzero(keep)
    codes = (a[at] << np.uint32(16) | b[at] << np.uint32(8) | c[at]) * np.uint32(2654435761)
    return (codes >> np.uint32(16)).astype(np.int64), np.searchsorted(at, offsets)


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes with a space before and after each text, so short words have trigrams too."""
    data, offsets = buffers(column)
    rows = np.arange(len(offsets))
    return np.insert(data, np.repeat(offsets, 2)[1:-1], 0x20), offsets + 2 * rows


@dataclass
class LanguageModel:
    """Languages in order and the log probability of each trigram cell under each of them."""

    languages: list[str]
    log_p: np.ndarray


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram counts of all texts by `lang`, as smoothed probabilities.

    Rows without text or lang teach nothing. Only counts reach the driver: a fixed number of
    cells for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            data, offsets = _padded(batch["text"])
            for row, part, at in blocks(data, offsets):
                cells, first = _trigrams(part, at)
                names = langs[row : row + len(at) - 1]
                for name in set(names):
                    mask = np.repeat(names == name, np.diff(first))
                    totals[name] = totals.get(name, 0) + np.bincount(cells[mask], minlength=CELLS)
        for name, n in totals.items():
            cells = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(cells, pa.int32()), pa.array(n[cells], pa.int64())], ["lang", "cell", "n"])

    seen = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = seen.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    packed = counts.groupBy("lang").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("counts")).orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(packed) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    n = np.full((len(packed), CELLS), 0.5)
    for i, r in enumerate(packed):
        n[i, r["cells"]] += r["counts"]
    return LanguageModel([r["lang"] for r in packed], np.log(n / n.sum(1, keepdims=True)))


def _mixture(p: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the columns' languages by expectation-maximisation, and the log likelihood."""
    share = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(steps):
        part = p * share
        new = (part / part.sum(1, keepdims=True)).mean(0)
        done = np.abs(new - share).max() < 1e-4
        share = new
        if done:
            break
    return share, float(np.log(p @ share).sum())


def _identify(log_p: np.ndarray, penalty: float) -> tuple[int, float]:
    """The leading language of one text and how sure it is, from its trigrams' log probabilities.

    Starts with the likeliest single language. Another joins while it raises the log
    likelihood by more than the penalty times the logarithm of the number of trigrams. As the likelihood is
    concave in the proportions, its slope bounds what any one language can add, and most texts stop there.
    """
    alone = log_p.sum(0)
    chosen = [int(alone.argmax())]
    top = log_p.max(1, keepdims=True)
    p = np.exp(log_p - top)
    share, fit = np.ones(1), float(np.log(p[:, chosen[0]] + 1e-300).sum())
    cost = penalty * np.log(len(log_p) + 1)
    while len(chosen) < p.shape[1]:
        gain = (p / (p[:, chosen] @ share)[:, None]).sum(0) - len(p)
        gain[chosen] = -np.inf
        if gain.max() <= cost:
            break
        more = [*chosen, int(gain.argmax())]
        new, better = _mixture(p[:, more])
        if better - fit <= cost:
            break
        chosen, share, fit = more, new, better
    if len(chosen) == 1:
        return chosen[0], float(1 / np.exp(alone - alone.max()).sum())
    return chosen[int(share.argmax())], float(share.max())


def language_of(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """A struct (lang, score) for a text column.

    lang is the language with the largest proportion, score that proportion, or for a text
    of one language its posterior probability. Null texts, texts without a letter, and all
    texts when the model has no language are `und` with score 0.
    """
    languages, log_p = model.languages, np.ascontiguousarray(model.log_p.T)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(column: pa.Array) -> pa.Array:
        names, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        data, offsets = _padded(column)
        for row, part, at in blocks(data, offsets) if languages else ():
            cells, first = _trigrams(part, at)
            latin = np.add.reduceat(np.isin(_FOLD[part], range(ord("a"), ord("z") + 1)), at[:-1]) if len(part) else ()
            for i in range(len(at) - 1):
                if first[i] < first[i + 1] and (latin[i] or any(map(str.isalpha, column[row + i].as_py() or ""))):
                    best, scores[row + i] = _identify(log_p[cells[first[i] : first[i + 1]]], penalty)
                    names[row + i] = languages[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs`, all columns, without texts that are `und`. Texts in several languages stay, however even their shares."""
    return docs.where(language_of(docs["text"], model)["lang"] != UNDETERMINED)
