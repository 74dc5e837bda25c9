"""Document quality by attention over passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordhash import Words, words

# Words in a passage.
PASSAGE = 48

# Labelled documents that a model is fitted on: those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 6000

FEATURES = 132


def passages(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each passage's feature row, and each text's first passage.

    Features are the square roots of the shares of each ASCII character and of other bytes, the shares of
    words that repeat the last or the last but one, and the mean word length. A text
    without words has one passage of zeros.
    """
    counts = np.diff(w.first)
    own = np.maximum(-(-counts // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(own)])
    x = np.zeros((first[-1], FEATURES), np.float32)
    if len(w.starts):
        text = w.text_of_word()
        of_word = first[text] + (np.arange(len(text)) - w.first[text]) // PASSAGE
        words_in = np.maximum(np.bincount(of_word, minlength=first[-1]), 1)
        of_byte = np.repeat(of_word, np.diff(np.append(w.starts, len(w.data))))
        seen = np.minimum(w.data[w.starts[0] :], 128)
        shares = np.bincount(of_byte * 129 + seen, minlength=first[-1] * 129).reshape(-1, 129)
        x[:, :129] = np.sqrt(shares / np.maximum(shares.sum(1, keepdims=True), 1))
        hashes = w.hashes()
        for lag in (1, 2):
            again = of_word[lag:][(hashes[lag:] == hashes[:-lag]) & (text[lag:] == text[:-lag])]
            x[:, 128 + lag] = np.bincount(again, minlength=first[-1]) / words_in
        x[:, 131] = np.log1p(np.bincount(of_word, w.ends - w.starts, first[-1]) / words_in) / 4
    return x, first


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the output.

    A passage x becomes h = tanh(x E). Its weight within the document is the softmax of
    (tanh(h V) * sigmoid(h U)) a, and the document's score is sigmoid(sum(weight * h) o + b).
    """

    weights: dict[str, np.ndarray]

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _forward(self.weights, x, first)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    starts, counts = first[:-1], np.diff(first)
    h = np.tanh(x @ w["E"])
    v, u = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
    raw = (v * u) @ w["a"]
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
    weight = raw / np.repeat(np.add.reduceat(raw, starts), counts)
    z = np.add.reduceat(weight[:, None] * h, starts)
    return {"h": h, "v": v, "u": u, "weight": weight, "z": z, "score": _sigmoid(z @ w["o"] + w["b"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy."""
    f, counts = _forward(w, x, first), np.diff(first)
    error = (f["score"] - label) / len(label)
    up = np.repeat(error, counts)[:, None] * w["o"]
    to_weight = (up * f["h"]).sum(1)
    to_raw = f["weight"] * (to_weight - np.repeat(np.add.reduceat(f["weight"] * to_weight, first[:-1]), counts))
    gate = to_raw[:, None] * w["a"]
    to_v, to_u = gate * f["u"] * (1 - f["v"] ** 2), gate * f["v"] * f["u"] * (1 - f["u"])
    to_h = (f["weight"][:, None] * up + to_v @ w["V"].T + to_u @ w["U"].T) * (1 - f["h"] ** 2)
    return {"E": x.T @ to_h, "V": f["h"].T @ to_v, "U": f["h"].T @ to_u, "a": (f["v"] * f["u"]).T @ to_raw, "o": f["z"].T @ error, "b": error.sum()}


def fit(x: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 40, width: int = 24, seed: int = 7) -> QualityModel:
    """Fit by Adam in batches of 64 documents. Without both labels the score is the share of label 1, or 0.5."""
    rng = np.random.default_rng(seed)
    shapes = {"E": (FEATURES, width), "V": (width, 16), "U": (width, 16), "a": (16,), "o": (width,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
    share = float(label.mean()) if len(label) else 0.5
    w["b"] = np.array(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if share in (0.0, 1.0) or not len(label):
        w["o"] = np.zeros(width)
        return QualityModel(w)
    w["E"] *= 4
    m, s, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        for part in np.array_split(order := rng.permutation(len(label)), max(1, len(order) // 64)):
            counts = np.diff(first)[part]
            at = np.concatenate([[0], np.cumsum(counts)])
            rows = np.arange(at[-1]) - np.repeat(at[:-1] - first[part], counts)
            step += 1
            for k, g in _gradients(w, x[rows], at, label[part]).items():
                m[k], s[k] = 0.9 * m[k] + 0.1 * g, 0.999 * s[k] + 0.001 * g * g
                w[k] = w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w)


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    Fits on at most `limit` labelled documents, chosen by a hash of their ids; only those
    documents' passage features reach the driver. Null labels are ignored; of several labels
    for one document the smallest counts.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in words(b["text"]):
                x, first = passages(w)
                rows = b.slice(w.row, w.texts)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["quality"], pa.array([x[i:j].tobytes() for i, j in zip(first, first[1:], strict=False)])], ["doc_id", "quality", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int"))), "doc_id")
    found = sorted(rows.select("doc_id", "quality", "text").mapInArrow(features, f"doc_id {kind}, quality int, passages binary").collect())
    x = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in found]
    first = np.concatenate([[0], np.cumsum([len(p) for p in x])]).astype(int)
    return fit(np.concatenate([np.zeros((0, FEATURES), np.float32), *x]), first, np.array([r["quality"] for r in found], float))


def quality_of(text: Column, model: QualityModel) -> Column:
    """The text's quality from 0 to 1; null counts as empty, and an empty text has a score too."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [model.score(*passages(w)) for w in words(column)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return score(text)
