"""The corpus operators applied to a folder of tables.

Every job takes a session and a folder that holds `documents.parquet` (doc_id, text, lang,
source), `labels.parquet` (doc_id, quality), `benchmark.parquet` (item_id, text) and
`pages.parquet` (page_id, url, html), and returns a DataFrame over whole tables and texts. Jobs on
conversations take their turns (conv_id, turn, role, text) as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    bpe,
    conversation_repair,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    ngram_lm,
    prefix_trie,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    url_rules,
)
from touchline.llm.storage import saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


URL_RULES = [
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
]

# A document counts as good from this score on.
GOOD_QUALITY = 0.3

SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Tokens that fit into the context of the model to train.
TOKEN_LIMIT = 512


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of four of five folds."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = quality.learn_quality(docs.where(~held_out), _table(spark, data_dir, "labels"))
    found = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return html_text.main_text(_table(spark, data_dir, "pages"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one with a smaller id, white space aside."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def tokenize(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the text they decode to."""
    found = bpe.encode_documents(_table(spark, data_dir, "documents"), ranks_file or default_ranks(), SPECIAL_TOKENS)
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, with the share of the item's shingles found."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three of four folds."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = language_id.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=2)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, those in passages that an earlier document has, and a digest of the others."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), span=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a 5-gram model of nine of ten folds."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(10) == 0
    found = ngram_lm.score_texts(docs, ~held_out, order=5)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds the context."""
    found = token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the repaired turns.

    conversations (conv_id): those that get a row even if no turn of theirs is left.
    """
    repairs = saved(conversation_repair.repair_conversations(turns), "repairs")
    digests = conversation_repair.conversation_digests(conversation_repair.repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "of")
    found = repairs.withColumnRenamed("conv_id", "repaired")
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(found, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def share_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of first turns that conversations share, and what storing them once would save."""
    return prefix_trie.prefix_trie(turns, conversations)
