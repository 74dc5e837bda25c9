"""Parsing raw documents and resolving each landed file to its current content.

A file may land several times; each landing repeats all of its elements. The current
content of a file is its latest *valid* landing, one in which every element is a JSON
object. Rows repeated within a landing count once.

Every document is parsed once, on the map side, into the few typed fields the flat
tables need; only those narrow columns are shuffled. Resolution then happens in one
hash exchange on the file's partition key (the match id for event and lineup files,
the file name for season match lists) followed by one sort, on which three windows
stream: landing validity, the latest valid landing of the file, and the duplicate
flag. A file is bounded in size (one match, or one season list), so no window
partition grows with the data, and the exchange on the match id is reused by every
later per-match window or aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.functions.expressions import corrupt_of, file_number, is_json_object, kind_of
from touchline.session import checkpointed

_LANDING = ["file_name", "landed_at"]

# Up to so many landings go to every task; more are joined with their documents.
BROADCAST_LANDINGS = 1_000_000


def parse_event_docs(docs: DataFrame, payloads=frozenset({"shot", "pass", "outcomes"})) -> DataFrame:
    """Event documents with the match id from the file name and the parsed struct `j`.

    `payloads` selects the payload objects to parse (see `schemas.event_doc_schema`).
    """
    j = F.from_json("doc", S.event_doc_schema(payloads), {"columnNameOfCorruptRecord": S.CORRUPT})
    keyed = docs.select(file_number(F.col("file_name"), "events").alias("match_id"),
                        "file_name", "landed_at", "element", "doc")
    return (
        spread_small_input(keyed, ["match_id"]).select(
            "match_id", "file_name", "landed_at", "element", "doc", j.alias("j"),
        )
        .withColumn("is_object", is_json_object(F.col("doc"), corrupt_of(F.col("j"))))
    )


def parse_match_docs(docs: DataFrame) -> DataFrame:
    """Season match-list documents with the parsed struct `j` and the top-level key map `m`.

    The key map tells a key that is absent from one present with JSON null, which the
    required-field check needs; match lists are small next to event lists.
    """
    j = F.from_json("doc", S.MATCH_DOC, {"columnNameOfCorruptRecord": S.CORRUPT})
    return (
        spread_small_input(docs, ["file_name"]).select("file_name", "landed_at", "element", "doc", j.alias("j"),
                    F.from_json("doc", "map<string,string>").alias("m"))
        .withColumn("is_object", is_json_object(F.col("doc"), corrupt_of(F.col("j"))))
    )


def parse_lineup_docs(docs: DataFrame, folder: str = "lineups") -> DataFrame:
    """Lineup documents (one per team) of `<folder>/<match_id>.json` as a top-level key map `m`, with the match id."""
    m = F.from_json("doc", "map<string,string>")
    keyed = docs.select(file_number(F.col("file_name"), folder).alias("match_id"),
                        "file_name", "landed_at", "element", "doc")
    return spread_small_input(keyed, ["match_id"]).select(
        "match_id", "file_name", "landed_at", "element", "doc", m.alias("m"),
    ).withColumn("is_object", m.isNotNull() & is_json_object(F.col("doc"), F.lit(None)))


def landing_rows(parsed: DataFrame, part: Sequence[str], columns: Sequence[Column | str],
                 keep: Column | None = None, reduce: bool = True) -> DataFrame:
    """The rows resolution works on: part, file_name, landed_at, element, is_object, _kept, columns.

    Without `keep` every element is a kept row. With `keep`, rows it does not select
    are reduced map-side (a partial aggregate) to one marker per landing that still
    carries the landing's validity, and kept rows lose their repeats in the same step.
    Such rows can be stored per batch and resolved later together (see
    `touchline.streaming`). With `reduce=False` every row is kept as it is and only
    flagged, for selections that keep nearly all rows anyway.
    """
    keys = list(dict.fromkeys([*part, *_LANDING]))
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    if keep is None:
        rows = parsed.select(*keys, "element", "is_object", *cols)
        return rows.withColumn("_kept", F.lit(True))
    keep = F.coalesce(keep, F.lit(False))
    if not reduce:
        return parsed.select(*keys, "element", "is_object", keep.alias("_kept"), *cols)
    pre = parsed.select(*keys, F.when(keep, F.col("element")).alias("element"),
                        "is_object", keep.alias("_kept"), *cols)
    value_cols = [c for c in pre.columns if c not in (*keys, "element", "is_object", "_kept")]
    pre = pre.select(*keys, "element", "is_object", "_kept",
                     *[F.when(F.col("_kept"), F.col(c)).alias(c) for c in value_cols])
    return pre.groupBy(*keys, "element", "_kept", *value_cols).agg(
        F.min("is_object").alias("is_object"))


def current_of(rows: DataFrame, part: Sequence[str]) -> DataFrame:
    """Kept rows of each file's latest valid landing, each element once (see `landing_rows`)."""
    return _current_rows(rows, list(part)).where(F.col("_kept")).drop("_kept")


def resolve_current(parsed: DataFrame, part: Sequence[str], columns: Sequence[Column | str],
                    keep: Column | None = None) -> DataFrame:
    """Rows of each file's current landing, each element once.

    `parsed` has file_name, landed_at, element and is_object plus whatever `columns`
    read. `part` names the partition key columns, a function of the file name.

    Without `keep` the rows are shuffled once, by `part`. With it, only the rows it selects
    are returned and all other rows are first reduced map-side to one marker per landing, so
    a query on shots shuffles shots and landing markers rather than every event; landing
    validity still sees every row.
    """
    return current_of(landing_rows(parsed, part, columns, keep), part)


def _current_rows(rows: DataFrame, part: list[str]) -> DataFrame:
    """Keep the rows of each file's latest valid landing, each element once.

    All three windows are partitioned by the partition key alone, so they need one hash
    exchange on it (none when the input is partitioned that way already) and, with the
    longest ordering planned first, one sort on which the others stream.
    """
    w_seq = Window.partitionBy(*part).orderBy("file_name", "landed_at", "element")
    w_landing = Window.partitionBy(*part).orderBy("file_name", "landed_at").rangeBetween(
        Window.currentRow, Window.currentRow)
    w_file = Window.partitionBy(*part).orderBy("file_name").rangeBetween(Window.currentRow, Window.currentRow)
    flagged = rows.select(
        "*",
        F.lag("element").over(w_seq).alias("_prev_element"),
        F.lag("landed_at").over(w_seq).alias("_prev_landed_at"),
        F.lag("file_name").over(w_seq).alias("_prev_file"),
    )
    flagged = flagged.withColumn("_landing_ok", F.min("is_object").over(w_landing))
    flagged = flagged.withColumn(
        "_current_at", F.max(F.when(F.col("_landing_ok"), F.col("landed_at"))).over(w_file))
    repeated = ((F.col("_prev_element") == F.col("element")) & (F.col("_prev_landed_at") == F.col("landed_at"))
                & (F.col("_prev_file") == F.col("file_name")))
    return flagged.where(
        (F.col("landed_at") == F.col("_current_at")) & ~F.coalesce(repeated, F.lit(False))
    ).drop("_landing_ok", "_prev_element", "_prev_landed_at", "_prev_file", "_current_at", "is_object")


def spread_small_input(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a raw document table by `keys` when its scan is narrower than the cluster.

    A small table stored as one Parquet row group would be parsed by a single task.
    Spreading it by the resolution key first lets every core parse, and the exchange is
    the one resolution needs anyway. A large table already scans as many partitions;
    it is parsed where it is read, and only the parsed narrow columns are shuffled.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores, *keys)
    return docs


def documents_of(landings: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents of some landings, filtered where they are read: texts are far larger than the list of landings."""
    few = landings.limit(BROADCAST_LANDINGS + 1).count() <= BROADCAST_LANDINGS
    return docs.join(F.broadcast(landings) if few else landings, _LANDING, "left_semi")


def landing_summary(parsed: DataFrame) -> DataFrame:
    """One row per landing: distinct elements, distinct bad elements, first bad element.

    A partial aggregate: the map side reduces each landing to a few rows before the
    exchange, whatever the size of the file. The reports below read it twice and
    checkpoint it, one row per landing, so the documents are read once.
    """
    per_element = parsed.groupBy(*_LANDING, "element").agg(F.min("is_object").alias("ok"))
    return per_element.groupBy(*_LANDING).agg(
        F.count("*").alias("n_elements"),
        F.count_if(~F.col("ok")).alias("bad_elements"),
        F.min(F.when(~F.col("ok"), F.col("element"))).alias("first_bad_element"),
    )


def validity_flags(docs: DataFrame) -> DataFrame:
    """file_name, landed_at, element and is_object for any raw document table.

    Validity needs no typed fields, so a cheap parse of the document as a map of its
    top-level keys is enough, with the strict check only for the rows it rejects.
    """
    m = F.from_json("doc", "map<string,string>")
    strict = F.try_parse_json("doc").isNotNull() & F.ltrim("doc").startswith("{")
    ok = F.when(m.isNotNull() & F.rtrim("doc").endswith("}"), F.lit(True)).otherwise(F.coalesce(strict, F.lit(False)))
    return docs.select(*_LANDING, "element", ok.alias("is_object"))


def current_file_landings(match_docs: DataFrame, event_docs: DataFrame, lineup_docs: DataFrame) -> DataFrame:
    """Each landed file resolved to its current content.

    One row per file with at least one valid landing: kind, the current landing's time,
    its distinct element count, how often the file landed and how many landings were
    invalid.
    """
    flags = validity_flags(match_docs.unionByName(event_docs).unionByName(lineup_docs))
    lands = checkpointed(landing_summary(flags))
    per_file = lands.groupBy("file_name").agg(
        F.max(F.when(F.col("bad_elements") == 0, F.col("landed_at"))).alias("current_at"),
        F.count("*").alias("n_landings"),
        F.count_if(F.col("bad_elements") > 0).alias("invalid_landings"),
    ).where(F.col("current_at").isNotNull())
    cur = lands.select("file_name", F.col("landed_at").alias("current_at"), "n_elements")
    return per_file.join(cur, ["file_name", "current_at"]).select(
        "file_name",
        kind_of(F.col("file_name")).alias("kind"),
        F.col("current_at").alias("landed_at"),
        F.col("n_elements").cast("bigint"),
        F.col("n_landings").cast("bigint"),
        F.col("invalid_landings").cast("bigint"),
    )


def rejected_landings(match_docs: DataFrame, event_docs: DataFrame, lineup_docs: DataFrame) -> DataFrame:
    """Landings holding at least one element that is not a JSON object.

    These never reach the flat tables: resolution only picks landings whose every
    element is an object. `superseded` tells whether a later valid landing of the same
    file replaces the broken one.
    """
    flags = validity_flags(match_docs.unionByName(event_docs).unionByName(lineup_docs))
    lands = checkpointed(landing_summary(flags))
    latest_ok = lands.groupBy("file_name").agg(
        F.max(F.when(F.col("bad_elements") == 0, F.col("landed_at"))).alias("latest_ok"))
    return (
        lands.where(F.col("bad_elements") > 0)
        .join(latest_ok, "file_name", "left")
        .select(
            "file_name", "landed_at",
            F.col("bad_elements").cast("bigint"),
            F.col("first_bad_element").cast("int"),
            F.coalesce(F.col("latest_ok") > F.col("landed_at"), F.lit(False)).alias("superseded"),
        )
    )
