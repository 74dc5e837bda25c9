"""From raw documents to the token ids of a clean corpus.

STAGES lists the steps in order. Each takes (spark, docs, data_dir) and returns the
documents it keeps, with all their columns; the last returns token ids. `run` applies them
to `<data_dir>/documents.parquet`, writing each step's result as Parquet in the shared
folder and reading it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import bpe, decontamination, exact_dedup, jobs, language_id, simhash
from touchline.llm.storage import saved


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a language, such as empty ones and those without a letter."""
    return language_id.drop_unidentified(docs, language_id.learn_languages(docs.where(jobs.fold(4) != 2)))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of texts with linked fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document left, and the text they decode to."""
    return bpe.encode_documents(docs, jobs.default_ranks(), jobs.SPECIAL_TOKENS)


STAGES = [
    ("language ID", keep_identified),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
