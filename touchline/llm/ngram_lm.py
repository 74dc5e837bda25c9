"""Language-model scores from n-gram tries with Elias-Fano pointers and quantised probabilities."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.buckets import Bucketed, answered, exchange, in_buckets, noted, pack, questions, questions_after, signed, unpack, word_hashes
from touchline.llm.wordhash import LOWER, runs

BUCKET_BYTES = 8_000_000

# Stands for the end of a text among the word hashes.
END = np.uint64(0x5BD1E9955BD1E995)

# What each token's count in the training texts gains, so that unseen tokens have a probability.
ADDED = 0.1

# Share of a longer n-gram's relative frequency in a token's probability.
WEIGHT = 0.25

# Stored log10 probabilities are whole multiples of -1 / STEPS in 16 bits, down to -21.8.
STEPS = 3000

# n-grams up to this length are first asked for by short hashes.
SHORT = 3


class EliasFano:
    """A sorted array of integers, repeats included, in about 2 + log2(last / n) bits each.

    Each value's upper part is a one bit after as many zero bits as the part says; its lower
    part is stored as it is, in whole bytes. Arrays are written to a file and mapped.
    """

    def __init__(self, values: np.ndarray, folder: str) -> None:
        n, universe = len(values), int(values[-1]) + 1
        self.shift = max(0, (universe // n).bit_length() - 1)
        self.size = (universe >> self.shift) + n + 1
        bits = np.zeros(self.size, np.uint8)
        bits[(values >> self.shift) + np.arange(n)] = 1
        self.bits = mapped(np.packbits(bits), folder)
        self.low = mapped(narrow(values & ((1 << self.shift) - 1)), folder)

    def values(self) -> np.ndarray:
        """All values: where a one bit stands, less the one bits before it, is the upper part."""
        place = np.flatnonzero(np.unpackbits(self.bits, count=self.size))
        return (place - np.arange(len(place)) << self.shift) | self.low


def narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def order_of(keys: np.ndarray) -> np.ndarray:
    """The order that sorts whole numbers from 0 on, equal ones as they stand.

    Numbers sort several times faster than np.argsort finds their order. So the leading bits are
    sorted with the positions behind them; numbers that only differ further on are put right after.
    """
    unused = np.uint64(64 - int(keys.max(initial=0)).bit_length())
    place = np.uint64((1 << len(keys).bit_length()) - 1)
    marked = keys.astype(np.uint64) << unused & ~place | np.arange(len(keys), dtype=np.uint64)
    order = (np.sort(marked) & place).astype(np.int64)
    ordered = keys[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else order[np.argsort(ordered, kind="stable")]


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, in the order of the keys, and the number of each entry's key in that order."""
    order = order_of(keys)
    ordered, number = keys[order], np.zeros(len(keys), np.int64)
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number[order] = np.cumsum(new) - 1
    return order[new], number


def places(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """np.searchsorted for many keys, which are looked up in their order."""
    order, found = order_of(keys), np.zeros(len(keys), np.int64)
    found[order] = np.searchsorted(ordered, keys[order])
    return found


def mapped(values: np.ndarray, folder: str) -> np.ndarray:
    """The array as a memory-mapped file in the folder."""
    handle, path = tempfile.mkstemp(".npy", dir=folder)
    os.close(handle)
    np.save(path, values)
    return np.load(path, mmap_mode="r")


@dataclass
class Level:
    """The n-grams of one length: each context's next words in order, with their probabilities.

    starts[c] is where the words after context c begin, c being its index in the level above.
    """

    starts: EliasFano
    words: np.ndarray
    log_p: np.ndarray

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each context the index of its first next word not below `word`, or of its last one, and whether it is that word."""
        starts = self.starts.values()
        at, end = starts[context], starts[context + 1]
        several = np.flatnonzero(end - at > 1)
        if len(several):
            # Context and word as one number, in which the whole level is in order.
            size = 1 + max(int(self.words.max()), int(word.max()))
            level = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * size + self.words
            at[several] = np.minimum(places(level, context[several] * size + word[several]), end[several] - 1)
        found = at < end
        found[found] = self.words[at[found]] == word[found]
        return at, found


@dataclass
class Trie:
    """A language model by levels of n-grams; words are numbers, and unseen ones have the probability `unseen`."""

    folder: str
    unseen: float
    levels: list[Level] = field(default_factory=list)

    def add(self, contexts: int, context: np.ndarray, word: np.ndarray, log_p: np.ndarray) -> None:
        """A level with the given n-grams, sorted by context and word, under the `contexts` n-grams of the last one."""
        starts = np.concatenate([[0], np.cumsum(np.bincount(context, minlength=contexts))])
        quantised = np.minimum(np.rint(-log_p * STEPS), 65535).astype(np.uint16)
        self.levels.append(Level(EliasFano(starts, self.folder), mapped(narrow(word), self.folder), mapped(quantised, self.folder)))

    def score(self, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each token's log10 probability after the tokens before it in its text.

        It is that of the longest n-gram in the trie that ends there, less what each longer context
        that is in the trie, but never before this token, takes away.
        """
        log_p, context = np.full(len(word), self.unseen), np.zeros(len(word), np.int64)
        for k, level in enumerate(self.levels):
            known = np.flatnonzero(context >= 0)
            if k:
                at, found = level.find(context[known], word[known])
            else:
                every = np.arange(word.max() + 1)
                at, found = (a[word] for a in level.find(np.zeros_like(every), every))
            log_p[known[found]] = level.log_p[at[found]] / -STEPS
            if k:
                log_p[known[~found]] += np.log10(1 - WEIGHT)
            context = np.full(len(word) + 1, -1)
            context[known[found] + 1] = at[found]
            context[first] = -1
            context = context[:-1]
        return log_p


@dataclass
class Tokens:
    """A bucket's tokens as hashes, A-Z in lower case, each text with an end; text i has tokens first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Tokens:
        hashes, first = word_hashes(table["text"], LOWER)
        return cls(np.insert(hashes, first[1:], END), first + np.arange(len(first)))

    def each(self, of_text: np.ndarray) -> np.ndarray:
        return np.repeat(of_text, np.diff(self.first))

    def keys(self, last: np.ndarray, k: int, bits: int) -> np.ndarray:
        """The leading bits of the hashes of the k tokens up to each of `last`."""
        keys = self.hashes[last] if k == 1 else runs(self.hashes, k, at=last - (k - 1))
        return keys & ~np.uint64((1 << (64 - bits)) - 1)


@dataclass
class Grams:
    """A bucket's distinct n-grams of one length, in the order of their contexts and then of their last words.

    context: the n-gram of all tokens but the last, by its number among those one token shorter;
    last: a token where each ends; of_token: which one ends at each token, -1 if its text began later.
    """

    context: np.ndarray
    last: np.ndarray
    of_token: np.ndarray

    @classmethod
    def words(cls, tokens: Tokens) -> Grams:
        last, word = numbered(tokens.hashes)
        return cls(np.zeros(len(last), np.int64), last, word)

    def longer(self, word: np.ndarray, first: np.ndarray) -> Grams:
        """Those of one more token. Only what follows a context that occurs several times has to be sorted."""
        before = np.concatenate([[-1], self.of_token[:-1]])
        before[first[:-1]] = -1
        last = np.flatnonzero(before >= 0)
        context, size = before[last], int(word.max(initial=0)) + 1
        times = np.bincount(context, minlength=len(self.last))
        several = times[context] > 1
        repeated = context[several]
        pairs, of_pair = numbered(repeated * size + word[last[several]])
        once, pairs = times == 1, repeated[pairs]
        of_context = once + np.bincount(pairs, minlength=len(times))
        number = (np.cumsum(of_context) - 1)[context]
        number[several] = (np.arange(len(pairs)) + np.cumsum(once)[pairs])[of_pair]
        one, of_token = np.zeros(int(of_context.sum()), np.int64), np.full(len(word), -1)
        one[number], of_token[last] = last, number
        return Grams(np.repeat(np.arange(len(times)), of_context), one, of_token)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's rows for one bucket as a single compressed row."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        batch = batch.sort_by("bucket")
        buckets, starts = np.unique(batch["bucket"].to_numpy(), return_index=True)
        rows = []
        for a, b in zip(starts, np.append(starts, len(batch))[1:], strict=True):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                stream.write_batch(batch.slice(a, b - a))
            rows.append(out.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(rows, pa.binary())], ["bucket", "rows"])


def _unpacked(table: pa.Table) -> pa.Table:
    """A bucket's rows by text: shuffled rows come in any order, but notes on tokens need the same one in every step."""
    return pa.concat_tables(pa.ipc.open_stream(r.as_buffer()).read_all() for r in table["rows"]).sort_by("text")


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct keys; sorting is several times faster here than the hash table of np.unique."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _ends(tokens: Tokens, k: int) -> np.ndarray:
    """The tokens at which an n-gram of k tokens ends."""
    return np.flatnonzero(np.arange(len(tokens.hashes)) - tokens.each(tokens.first[:-1]) >= k - 1)


def _short(tokens: Tokens, order: int, bits: int) -> np.ndarray:
    """Sorted short hashes of the n-grams from two tokens up to SHORT."""
    return _distinct(np.concatenate([np.zeros(0, np.uint64), *(tokens.keys(_ends(tokens, k), k, bits) for k in range(2, min(order, SHORT) + 1))]))


def _shared(keys: np.ndarray) -> tuple[None, list[np.ndarray]]:
    """Which keys several buckets have."""
    by_key = order_of(keys)
    same = np.diff(keys[by_key]) == 0
    found = np.zeros(len(keys), bool)
    found[by_key[1:][same]] = found[by_key[:-1][same]] = True
    return None, [found]


def _elsewhere(tokens: Tokens, answers: pa.Table, order: int, bits: int) -> np.ndarray:
    """For each length from two to SHORT, whether other buckets may have the n-gram that ends at a token."""
    keys, (flags,) = _short(tokens, order, bits), answered(answers, bool)
    found = np.zeros((min(order, SHORT) - 1, len(tokens.hashes)), bool)
    for k, elsewhere in enumerate(found, 2):
        last = _ends(tokens, k)
        if k > 2:
            # Only where those in it are elsewhere.
            last = last[found[k - 3][last] & found[k - 3][last - 1]]
        elsewhere[last] = flags[places(keys, tokens.keys(last, k, bits))]
    return found


def _of_each_length(elsewhere: np.ndarray, order: int) -> list[np.ndarray]:
    """The same for all lengths: words may be anywhere, n-grams longer than SHORT only where all those in them are."""
    found = [np.ones(elsewhere.shape[1], bool), *elsewhere]
    while len(found) < order:
        found.append(np.append(False, found[-1][:-1] & found[-1][1:]))
    return found


def _asked(tokens: Tokens, learn: np.ndarray, elsewhere: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """What other buckets may have too: sorted hashes and how often the bucket's training texts have them."""
    last, learn = [np.flatnonzero(e) for e in elsewhere], tokens.each(learn).astype(np.uint64)
    # The hashes' last bit is free.
    marked = np.sort(np.concatenate([tokens.keys(at, k, bits) | learn[at] for k, at in enumerate(last, 1)]))
    starts = np.flatnonzero(np.diff(marked >> np.uint64(1), prepend=~np.uint64(0)))
    return marked[starts] & ~np.uint64(1), narrow(np.add.reduceat(marked & np.uint64(1), starts))


def _ask(table: pa.Table, shared: pa.Table, order: int, short_bits: int, bits: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The bucket's second question, with a note of where its texts have n-grams that may be elsewhere."""
    table = _unpacked(table)
    tokens = Tokens.of(table)
    elsewhere = _elsewhere(tokens, shared, order, short_bits)
    return *_asked(tokens, table["learn"].to_numpy(), _of_each_length(elsewhere, order), bits), pack(elsewhere.ravel())


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[None, list[np.ndarray]]:
    """Each n-gram's count in all buckets."""
    by_key = order_of(keys)
    starts = np.flatnonzero(np.diff(keys[by_key], prepend=~keys[by_key[:1]]))
    totals = np.zeros(len(keys), np.int64)
    totals[by_key] = np.repeat(np.add.reduceat(counts[by_key], starts, dtype=np.int64), np.diff(starts, append=len(keys)))
    return None, [narrow(totals)]


def _scores(table: pa.Table, answers: pa.Table, order: int, bits: int, total: int, distinct: int) -> pa.Table:
    """Scores of a bucket's texts by the part of the model that they need: the n-grams of these
    texts that any training text has, with probabilities from their counts over the whole corpus."""
    table = _unpacked(table)
    tokens, learn = Tokens.of(table), table["learn"].to_numpy()
    elsewhere = _of_each_length(unpack(noted(answers)).reshape(-1, len(tokens.hashes)), order)
    asked, _ = _asked(tokens, learn, elsewhere, bits)
    totals, = answered(answers, np.int64)
    learn, texts, bottom = tokens.each(learn), tokens.first[:-1], total + ADDED * (distinct + 1)
    with tempfile.TemporaryDirectory() as folder:
        trie = Trie(folder, np.log10(ADDED / bottom))
        # Of each n-gram: its index in the trie, its count in all training texts and its last token's probability.
        index, contexts = np.zeros(1, np.int64), 1
        for k in range(1, order + 1):
            grams = Grams.words(tokens) if k == 1 else shorter.longer(word, tokens.first)
            n = np.bincount(grams.of_token[learn & (grams.of_token >= 0)], minlength=len(grams.last))
            several = np.flatnonzero(elsewhere[k - 1][grams.last])
            n[several] = totals[places(asked, tokens.keys(grams.last[several], k, bits))]
            if k == 1:
                word, p = grams.of_token, (n + ADDED) / bottom
                base, n_known = (np.add.reduceat(of_word[word], texts) for of_word in (np.log10(p), (n > 0).astype(np.int64)))
            else:
                p, before = p[shorter.of_token[grams.last]], times[grams.context]
                p = np.where(before > 0, (1 - WEIGHT) * p + WEIGHT * n / np.maximum(before, 1), p)
            above = index[grams.context]
            seen = np.flatnonzero((n > 0) & (above >= 0))
            trie.add(contexts, above[seen], word[grams.last[seen]], np.log10(p[seen]))
            index, contexts, shorter, times = np.full(len(n), -1), len(seen), grams, n
            index[seen] = np.arange(len(seen))
            if not len(seen):
                break
        # Scoring takes about as much memory as building did.
        del asked, totals, grams, shorter
        score = np.add.reduceat(trie.score(word, tokens.first), texts)
    return pa.table({"doc_id": table["doc_id"], "n_tokens": np.diff(tokens.first), "n_known": n_known, "base_score": base, "score": score})


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        keys, n = np.unique(Tokens.of(pa.Table.from_batches([b])).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], ["gram", "n"])


def score_texts(docs: DataFrame, learn: Column, order: int = 2, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each document.

    Learns from all documents where `learn` holds. Tokens are the words between white space with A-Z in
    lower case, then one end. base_score is the log10 probability by single tokens, score by
    n-grams up to `order`: a token's probability is that of the next shorter n-gram, mixed with the relative
    frequency after its context where the context was seen. Probabilities in the model are rounded, which
    moves a score by at most 1 / 6000 a token. Null and empty texts are just an end. Rows that repeat count and
    are scored each; other columns are ignored. Without training texts every token has the same probability.

    Each bucket of documents builds a trie of the n-grams its texts need, in memory-mapped files that go
    when the bucket is done. Their counts over the corpus come from two exchanges. Short hashes tell
    which n-grams other buckets may have; only those are then asked for. The hashes' lengths grow with
    the corpus, so that about one in a million unseen n-grams is taken for another.
    """
    train = docs.where(learn).select("text")
    distinct, total = train.mapInArrow(_vocabulary, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    own = in_buckets(docs, F.coalesce(learn, F.lit(False)).alias("learn"), bucket_bytes=bucket_bytes)
    own = Bucketed(own.docs.mapInArrow(_packed, "bucket int, rows binary"), own.count)
    short_bits, bits = min(total.bit_length() + 6, 62), min(total.bit_length() + 22, 62)
    shared = exchange(questions(own, lambda t: (_short(Tokens.of(_unpacked(t)), order, short_bits),)), _shared)
    totals = exchange(questions_after(own, shared, lambda t, a: _ask(t, a, order, short_bits, bits)), _totals)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = own.docs.groupBy("bucket").cogroup(totals.groupBy("bucket")).applyInArrow(
        lambda t, a: _scores(t, a, order, bits, total, distinct), f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
