"""Corpus operators on small tables against plain Python, with odd rows. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import bpe, decontamination, exact_dedup, jobs, language_id, ngram_lm, quality, simhash, substring_dedup
from touchline.llm.buckets import pack, unpack
from touchline.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "no", "é", "Zu"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts with copies, shared passages, one long text, empty, null and blank ones."""
    rng = random.Random(5)
    shared, long = sentence(rng, 30), sentence(rng, 6000)
    found = {i: sentence(rng, rng.randint(1, 60)) for i in range(60)}
    for i in range(5, 60, 5):
        found[i] = f"{sentence(rng, 6)} {shared}\n{sentence(rng, 4)}"
    found |= {70: long, 71: long.replace(" ", "\t \n", 3), 72: None, 73: "", 74: " \n ", 75: "...", 76: found[1], 77: found[1]}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, "x", i, "y", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string, bucket int, hash string, lang string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda text: F.length(text) % 3])
def test_exact_duplicates_survive_colliding_hashes(docs, texts, hash_of):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    found = by_id(exact_dedup.exact_duplicates(docs, hash_of))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in found.items()} == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()
    }


def test_exact_duplicates_with_missing_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id bigint, text string")
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows).collect())
    assert found == Counter({(3, 3, 3, True): 2, (None, 3, 3, False): 1, (None, None, 1, True): 1})


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_each_text_is_kept_once_though_ids_repeat(spark, drop):
    one, two, three = "ka lo mi ten ra", "su vel no ka ka", "mi mi lo ten su"
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (None, two)]
    assert sorted(tuple(r) for r in drop(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()) == [(1, one), (2, two), (3, three)]


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    def plain(text):
        words = [w.encode().lower() for w in WORD.findall(text or "")]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    found = by_id(simhash.near_duplicates(docs))
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group


def test_bk_trees_link_what_all_pairs_link(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 2))) for b in base for _ in range(6)})
    tree = simhash.BKTree()
    for p in prints:
        tree.add(p)
    for p in prints:
        assert sorted(tree.near(p, 2)) == [i for i, q in enumerate(prints) if (p ^ q).bit_count() <= 2]


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 150)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 150, 150: 150}


def test_encoding_equals_the_tokenizers_library(docs, texts, spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(bpe.encode_documents(docs, jobs.default_ranks(), jobs.SPECIAL_TOKENS))
    for i, t in texts.items():
        ids = whole.encode(t or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].decoded) == (ids, whole.decode(ids, skip_special_tokens=False))
    encoder = bpe.ChunkEncoder(bpe.load_encoding(jobs.default_ranks(), tuple(jobs.SPECIAL_TOKENS.items())), mean=4)
    rng = random.Random(1)
    parts = ["<|endoftext|>", " ", "  ", "\n", "a", "é", "the", " of", "'s", "12", "漢字", "🙂", "\u3000", "!", "\x00", "x" * 30, "<|"]
    for _ in range(2000):
        t = "".join(rng.choices(parts, k=rng.randrange(40)))
        assert encoder.encode(t) == whole.encode(t, add_special_tokens=False).ids


def test_repeated_passages_match_brute_force(docs, texts):
    words, first = {i: WORD.findall(t or "") for i, t in texts.items()}, {}
    for i in sorted(words):
        for a in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][a : a + 13]), i)
    found = by_id(substring_dedup.remove_repeats(docs, bucket_bytes=4000))
    removed = 0
    for i, own in words.items():
        gone = {b for a in range(len(own) - 12) if first[tuple(own[a : a + 13])] < i for b in range(a, a + 13)}
        removed += len(gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), len(gone), " ".join(w for b, w in enumerate(own) if b not in gone))
    assert removed > 6000


def test_language_model_counts_and_probabilities(docs, texts):
    tokens = {i: [w.lower() if w.isascii() else w.replace("Z", "z") for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    count = Counter(w for i, own in tokens.items() if i % 4 for w in own)
    pairs = Counter(p for i, own in tokens.items() if i % 4 for p in zip(own, own[1:]))
    n, bottom = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    found = by_id(ngram_lm.score_texts(docs, F.col("doc_id") % 4 != 0, bucket_bytes=4000))
    for i, own in tokens.items():
        single = [math.log10((count[w] + 0.1) / bottom) for w in own]
        both = single[:1]
        for (a, b), p in zip(zip(own, own[1:]), single[1:]):
            both.append(math.log10(0.75 * 10**p + 0.25 * pairs[a, b] / count[a]) if count[a] else p)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(single), abs=1e-6)
        assert r.score == pytest.approx(sum(both), abs=2e-4 * len(own))


@pytest.mark.parametrize("order", [3, 5])
def test_language_model_uses_long_contexts(spark, docs, texts, order):
    tokens = {i: [w.lower() if w.isascii() else w.replace("Z", "z") for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    grams = Counter(tuple(own[j : j + k]) for i, own in tokens.items() if i % 4 for k in range(1, order + 1) for j in range(len(own) - k + 1))
    n = sum(c for g, c in grams.items() if len(g) == 1)
    bottom = n + 0.1 * (sum(len(g) == 1 for g in grams) + 1)
    found = by_id(ngram_lm.score_texts(docs, F.col("doc_id") % 4 != 0, order=order, bucket_bytes=4000))
    for i, own in tokens.items():
        score = 0
        for j, w in enumerate(own):
            p = (grams[w,] + 0.1) / bottom
            for k in range(1, min(order - 1, j) + 1):
                if before := grams[tuple(own[j - k : j])]:
                    p = 0.75 * p + 0.25 * grams[tuple(own[j - k : j + 1])] / before
            score += math.log10(p)
        # Each stored probability is off by half a step at most.
        assert found[i].score == pytest.approx(score, abs=1e-6 + len(own) / (2 * ngram_lm.STEPS))
    short = spark.createDataFrame([(1, ""), (2, None)], "doc_id bigint, text string")
    assert ngram_lm.score_texts(short, F.lit(True), order=order).count() == 2
    single = ngram_lm.score_texts(short, F.lit(True), order=1).first()
    assert single.score == pytest.approx(single.base_score, abs=1 / ngram_lm.STEPS)
    untrained = by_id(ngram_lm.score_texts(docs, F.lit(False), order=order, bucket_bytes=4000))
    # Without training texts all tokens share one chance, which the smoothing makes certain.
    assert all(untrained[i].score == pytest.approx(0, abs=1e-9) for i in tokens)


def test_packed_numbers_come_back_and_take_few_bits():
    some = np.random.default_rng(3)
    for values in [np.array([5, -8, 0]), np.array([0, 0]), np.array([], np.uint64), np.array([1 << 63, 3], np.uint64), np.array([7, 300], np.uint16), np.arange(13) % 3 == 0, np.zeros(0, bool)]:
        back = unpack(pack(values))
        assert back.dtype == values.dtype and back.tolist() == values.tolist()
    # Steps between sorted hashes of 34 bits; no code gets below 14.6 bits for each.
    steps = np.diff(np.sort(some.integers(0, 1 << 27, 18_000, np.uint64)) << np.uint64(30))
    assert len(pack(steps)) * 8 < 15.2 * len(steps)
    assert len(pack(some.random(80_000) < 0.4)) < 10_100


def test_numbers_of_keys_that_differ_in_their_last_bits_only():
    keys = np.random.default_rng(4).integers(0, 50, 5000, np.uint64) + np.uint64(1 << 63)
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    found = ngram_lm.numbered(keys)
    assert (found[0].tolist(), found[1].tolist()) == (first.tolist(), number.tolist())


def test_language_model_buckets_are_read_in_one_order():
    rows = pa.record_batch({"bucket": pa.array([0] * 4, pa.int32()), "text": ["b", None, "a c", ""]})
    packed = [ngram_lm._packed(iter([part])) for part in (rows[:1], rows[1:3], rows[3:])]
    packed = [batch for part in packed for batch in part]
    orders = [ngram_lm._unpacked(pa.Table.from_batches(some))["text"].to_pylist() for some in (packed, packed[::-1])]
    assert orders[0] == orders[1] == ["", "a c", "b", None]


@pytest.mark.parametrize("chars", [100, 16_000_000])
def test_contamination_matches_brute_force(spark, docs, texts, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "CHARS_PER_PASS", chars)
    long = texts[70].split()
    items = {1: " ".join(long[3000:3030]), 2: " ".join([*long[50:90], "other", "words"]), 3: "Not in, any document at all, this one", 4: None, 5: "", 6: texts[1],
             7: "ka lo", 8: " ".join(texts[5].upper().split()[6:30]), 9: "!" + ", ".join(long[4000:4004]) + "?", 10: " ".join(long[4000:4004]), 11: "zzz", 12: long[7]}
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()}

    def grams(text, n):
        plain = "".join(c.lower() if c.isascii() and c.isalnum() else " " if c.isascii() else c for c in text or "").split()
        return {tuple(plain[i : i + n]) for i in range(len(plain) - n + 1)}, len(plain)

    expected = {}
    for i, item in items.items():
        n = min(5, grams(item, 1)[1])
        own = grams(item, n)[0] if n else ()
        for d, t in texts.items():
            share = len(own & grams(t, n)[0]) / len(own) if own else 0
            if share >= 0.8:
                expected[d, i] = share
    assert found == expected and {(70, 1), (71, 2), (70, 9), (71, 10)} <= set(found)


def test_languages_are_told_apart_and_mixed(spark):
    rng = random.Random(2)
    make = {"aa": lambda n: sentence(rng, n), "bb": lambda n: " ".join("".join(rng.choices(["qui", "wob", "ß", "ex", "yt"], k=2)) for _ in range(n))}
    rows = [(i, make[name](rng.randint(3, 50)), name) for i, name in enumerate(["aa", "bb"] * 60)]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (900, None, "aa"), (901, "wob", None)], "doc_id bigint, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    odd = [(1, None), (2, ""), (3, "12 ... !"), (4, make["aa"](2)), (5, make["bb"](3000)), (6, make["aa"](60) + " " + make["bb"](140))]
    tried = spark.createDataFrame(odd, "doc_id bigint, text string")
    found = {r.doc_id: r.l for r in tried.select("doc_id", language_id.language_of(F.col("text"), model).alias("l")).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert found[1].score == 0 and found[5].score > 0.99 and 0.55 < found[6].score < 0.85
    assert {r.doc_id for r in language_id.drop_unidentified(tried, model).collect()} == {4, 5, 6}
    untaught = language_id.learn_languages(tried.withColumn("lang", F.lit(None).cast("string")))
    assert {r.l.lang for r in tried.select(language_id.language_of(F.col("text"), untaught).alias("l")).collect()} == {"und"}


def test_filters_keep_columns_of_any_name(spark):
    names = ["_language", "_mark", "mark", "kept", "kept_doc_id", "hit_doc_id", "n", "hash"]
    rows = [(1, "wob tik wob"), (1, "lam sul lam"), (1, "lam sul lam"), (2, "wob tik wob"), (3, "nor fex gil")]
    docs = spark.createDataFrame([(i, t, *(f"{c}{i}" for c in names)) for i, t in rows], ["doc_id", "text", *names])
    model = language_id.learn_languages(spark.createDataFrame([("aa", "wob tik lam sul nor fex gil")], "lang string, text string"))
    items = spark.createDataFrame([(1, "nor fex gil")], "item_id bigint, text string")
    kept = {
        language_id.drop_unidentified(docs, model): [1, 1, 1, 2, 3], exact_dedup.drop_exact_duplicates(docs): [1, 1, 3],
        simhash.drop_near_duplicates(docs): [1, 1, 3], decontamination.drop_contaminated(docs, items): [1, 1, 1, 2]}
    for found, ids in kept.items():
        assert found.columns == docs.columns
        assert sorted(r.doc_id for r in found.collect()) == ids


def test_texts_in_many_languages_are_kept(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["qui", "wob", "ex"], "cc": ["zy", "jun", "dept"], "dd": ["fah", "grr", "vel"]}
    make = {name: " ".join("".join(rng.choices(own, k=3)) for _ in range(80)) for name, own in parts.items()}
    model = language_id.learn_languages(spark.createDataFrame(list(make.items()), "lang string, text string"))
    tried = spark.createDataFrame([(1, " ".join(make.values())), (2, "12")], "doc_id bigint, text string")
    assert tried.select(language_id.language_of(F.col("text"), model).alias("l")).first().l.score < 0.5
    assert [r.doc_id for r in language_id.drop_unidentified(tried, model).collect()] == [1]


def test_quality_finds_the_bad_passage(spark, empty):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        parts = [sentence(rng, 48) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] = sentence(rng, 48).replace(" ", " | ")
        rows.append((i, " ".join(parts), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = docs.where("doc_id % 5 != 0").select("doc_id", "quality").union(spark.createDataFrame([(7, None), (None, 1)], "doc_id bigint, quality int"))
    model = quality.learn_quality(docs.select("doc_id", "text"), labels)
    found = docs.where("doc_id % 5 = 0").select("quality", quality.quality_of(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in found) >= 0.95 * len(found)
    blank = spark.createDataFrame([(None,), ("",)], "text string").select(quality.quality_of(F.col("text"), model).alias("s")).collect()
    assert blank[0] == blank[1] and 0 <= blank[0].s <= 1
    assert quality.learn_quality(empty, labels).score(*quality.passages(next(quality.words(pa.array(["a b"]))))) == pytest.approx(0.5)


def test_empty_tables_give_no_rows(spark, empty):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id bigint, text string")
    for found in (
        exact_dedup.exact_duplicates(empty), simhash.near_duplicates(empty), substring_dedup.remove_repeats(empty), ngram_lm.score_texts(empty, F.lit(True)),
        decontamination.contaminated(empty, items), bpe.encode_documents(empty, jobs.default_ranks(), {}),
    ):
        assert found.count() == 0


def test_pipeline_keeps_clean_documents_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    leaks = {r.doc_id for r in jobs.find_benchmark_leaks(spark, folder).collect()}
    copies = {r.doc_id for r in jobs.find_exact_duplicates(spark, folder).where("not kept").collect()}
    assert ids and not ids & (leaks | copies) and len(ids) > 0.7 * docs.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == ids
