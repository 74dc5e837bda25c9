"""Token counts of documents, from the counts of their distinct pre-tokens."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.storage import saved

# White space as Unicode defines it. Byte-level BPE never merges a character with white space after it,
# so a text falls into words with the white space before them, whatever its script.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"

# Pre-tokens that are sent to all tasks: how many at most, and how many bytes each may have.
COMMON = 200_000
COMMON_BYTES = 32

# Distinct pre-tokens that a task counts before it passes them on.
HELD = 500_000


@lru_cache(1)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with truncation and padding off."""
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def tokens_in(text: Column, name: str) -> Column:
    """How many tokens each text has; name: of a tokenizer file that Spark has shipped to the tasks."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        return pd.Series([len(e) for e in tokenizer.encode_batch_fast(texts.tolist(), add_special_tokens=False)], dtype="int64")

    return count(text)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of `counts` with the largest n: at most `most`, and all rows of one order of size or none."""
    size = F.floor(8 * F.log2("n"))
    least, rows = 0, 0
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        rows += r["count"]
        if rows > most:
            least = r["size"] + 1
            break
    return counts.where(size >= least)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pre-tokens with their frequencies, HELD of them at a time."""
    words, found = re.compile(PRE_TOKEN), Counter()
    row = lambda: pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])
    for batch in batches:
        for text in batch["text"]:
            found.update(words.findall(text.as_py() or ""))
            if len(found) > HELD:
                yield row()
                found.clear()
    yield row()


def token_counts(docs: DataFrame, tokenizer_file: str, common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each document, as the tokenizer of a byte-level BPE file counts them.

    A null text counts as empty and has no tokens; a special token's string in a text is one token.
    Rows that repeat get a row each, also where doc_id is null; other columns are ignored.
    Special tokens must not hold white space.

    Each distinct pre-token is encoded once. Frequent ones reach the documents by a broadcast of at
    most `common` short strings, so most of a text is summed where it is read. Only the rare ones of
    each document are shuffled to their counts, and no pre-token among them is hot.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(tokenizer_file)
    counted = docs.select("text").mapInArrow(_words, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    known = saved(counted.select("piece", "n", tokens_in(F.col("piece"), os.path.basename(tokenizer_file)).alias("tokens")), "pre-tokens")
    short = most_frequent(known.where(F.octet_length("piece") <= COMMON_BYTES), common)
    frequent = context.broadcast({r.piece: r.tokens for r in short.select("piece", "tokens").collect()})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens = re.compile(PRE_TOKEN), frequent.value.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                pieces = words.findall(text.as_py() or "")
                found = list(map(tokens, pieces))
                rows.append((sum(filter(None, found)), [p for p, n in zip(pieces, found, strict=True) if n is None]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["doc_id", "n_bytes", "tokens", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    found = sized.mapInArrow(summed, f"doc_id {kind}, n_bytes bigint, tokens bigint, rare array<string>")
    each = saved(found.withColumn("row", F.monotonically_increasing_id()), "token-counts")
    rare = each.select("row", F.explode("rare").alias("piece")).join(known.select("piece", "tokens"), "piece").select("row", "tokens")
    return each.drop("rare").unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens")).drop("row")
