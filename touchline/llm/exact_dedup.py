"""Exact duplicates: group by a 128-bit content hash, confirm with the bytes, keep the smallest id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import saved


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after `normalised`. keep_id is the smallest
    doc_id of the group. Other columns of `docs` are ignored. Rows that repeat a doc_id
    and text each get a row and count in group_size; a null doc_id never becomes keep_id
    unless its group has no other id. An empty table gives no rows.

    Texts are grouped by hash and by their own bytes, with copies collapsed before the
    shuffle, so a hot text costs one row per task. A hash that turns out to cover several
    texts is resolved by comparing the texts themselves; every other hash stands for one
    text and only the hash travels back to the documents.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("hash", hash_of(F.col("body")))
    groups = saved(
        texts.groupBy("hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")),
        "text-groups",
    )
    shared = groups.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    found = texts.select("doc_id", "hash").join(groups, "hash")
    if not shared.isEmpty():
        by_text = texts.join(shared, "hash", "left_semi").select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"), "body")
        leaders = texts.join(shared, "hash", "left_semi").groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.join(shared, "hash", "left_anti").select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(
            by_text.join(leaders, ["hash", "body"]).select("doc_id", "keep_id", "group_size", "text_sha256")
        )
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def rows_kept(docs: DataFrame, found: DataFrame, mark: Column) -> DataFrame:
    """`docs`, all columns, where `found` (doc_id, mark, kept) keeps the row; of rows with the same doc_id and mark, one.

    mark: what tells texts with the same doc_id apart, as computed from `docs`. Only rows whose
    doc_id repeats need it.
    """
    found = saved(found.select("doc_id", "mark", "kept"), "kept-rows")
    kept = found.where("kept").select(F.col("doc_id").alias("kept_doc_id"), F.col("mark").alias("kept_mark"))
    repeated = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias("repeated_doc_id"))
    by_id = docs["doc_id"].eqNullSafe(kept["kept_doc_id"])
    if repeated.isEmpty():
        return docs.join(kept, by_id, "left_semi")
    again = docs["doc_id"].eqNullSafe(repeated["repeated_doc_id"])
    # Longer than the name of any column, so it clashes with none.
    name = max(docs.columns, key=len) + "_"
    marked = docs.join(repeated, again, "left_semi").withColumn(name, mark)
    one = marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_doc_id"]) & (marked[name] == kept["kept_mark"]), "left_semi").dropDuplicates(["doc_id", name])
    return docs.join(repeated, again, "left_anti").join(kept, by_id, "left_semi").unionByName(one.drop(name))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, with one row of each text: one with its smallest doc_id."""
    found = exact_duplicates(docs).withColumn("mark", F.unhex("text_sha256"))
    return rows_kept(docs, found, F.unhex(F.sha2(normalised(F.col("text")), 256)))
