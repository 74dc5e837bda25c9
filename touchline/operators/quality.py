"""Integrity checks and data-stewardship reports over the flat tables.

Keys are checked before publication, because Parquet enforces none: duplicate or NULL
primary keys, and references without a parent row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.functions.expressions import round_div
from touchline.sources.documents import parse_match_docs


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_text(cols: list[str]) -> F.Column:
    """Key columns as text joined by |; NULL when any of them is NULL."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return F.when(present, F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def check_event_keys(events: DataFrame) -> DataFrame:
    """`check_primary_keys` of events, shots and passes in one aggregate over flagged events.

    `events` has event_id and the flags _is_shot and _is_pass.
    """
    counts = events.groupBy(F.col("event_id").alias("key_value")).agg(
        F.count("*").alias("events"), F.count_if("_is_shot").alias("shots"), F.count_if("_is_pass").alias("passes"))
    wrong = counts.where(F.col("key_value").isNull() | (F.col("events") > 1))
    return wrong.unpivot("key_value", ["events", "shots", "passes"], "table_name", "n_rows").where(
        (F.col("n_rows") > 1) | (F.col("key_value").isNull() & (F.col("n_rows") > 0))).select("table_name", "key_value", "n_rows")


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or duplicate primary keys of the given tables: table, key as text, rows holding it."""
    out = []
    for name, key in S.PRIMARY_KEYS.items():
        if name not in tables:
            continue
        counted = tables[name].select(key_text(key).alias("key_value")).groupBy("key_value").agg(
            F.count("*").alias("n_rows"))
        out.append(counted.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
            F.lit(name).alias("table_name"), "key_value", F.col("n_rows").cast("bigint")))
    return _union(out)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan references: child table, column, value as text and rows holding it.

    Children are first reduced to one row per referenced value (a partial aggregate),
    then anti-joined with the parent keys; a NULL reference is legal.
    """
    out = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        refs = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n_rows"))
        keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        out.append(refs.join(keys, col, "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("key_value"), F.col("n_rows").cast("bigint")))
    return _union(out)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per flat table; an empty table gives 0."""
    return _union([
        tables[name].agg(F.count("*").cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in S.FLAT_TABLES
    ])


def event_type_mix(events: DataFrame) -> DataFrame:
    """Per event type (NULL is a group): events, matches and share of all events.

    The total is summed over the per-type rows, one per event type of the event
    vocabulary, so that window holds a few dozen rows however many events there are.
    """
    per_type = events.groupBy("event_type").agg(
        F.count("*").alias("n_events"), F.count_distinct("match_id").alias("n_matches"))
    total = F.sum("n_events").over(Window.partitionBy())
    return per_type.select(
        "event_type", F.col("n_events").cast("bigint"), F.col("n_matches").cast("bigint"),
        round_div(F.col("n_events") * 100, total, 2).alias("share_pct"))


def player_identity_conflicts(events: DataFrame) -> DataFrame:
    """Player ids seen under more than one (name, team) pair, with the names seen.

    Events are first counted per player, name, team and match, so only those few rows
    reach the distinct counts.
    """
    per_match = events.where(F.col("player_id").isNotNull()).groupBy("player_id", "player_name", "team", "match_id").agg(
        F.count("*").alias("n"))
    return (
        per_match.groupBy("player_id")
        .agg(
            F.count_distinct(F.struct("player_name", "team")).alias("n_variants"),
            F.array_sort(F.collect_set("player_name")).alias("names"),
            F.sum("n").alias("n_events"),
            F.count_distinct("match_id").alias("n_matches"),
        )
        .where(F.col("n_variants") > 1)
        .select("player_id", F.col("n_variants").cast("bigint"), "names",
                F.col("n_events").cast("bigint"), F.col("n_matches").cast("bigint"))
    )


def score_vs_shot_goals(matches: DataFrame, shot_goals: DataFrame) -> DataFrame:
    """Published score against goals counted from shots, per played match.

    `shot_goals` holds one row per goal shot (match_id, team) outside the shoot-out.
    Goals are counted per match and team, gathered into one small map per match, and
    joined once on match_id; names must match exactly.
    """
    per_team = shot_goals.groupBy("match_id", "team").agg(F.count("*").alias("n"))
    per_match = per_team.where(F.col("team").isNotNull()).groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("team", "n"))).alias("_goals"))
    played = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    j = played.join(per_match, "match_id", "left")
    home = F.coalesce(F.try_element_at(F.col("_goals"), F.col("home_team")), F.lit(0)).cast("bigint")
    away = F.coalesce(F.try_element_at(F.col("_goals"), F.col("away_team")), F.lit(0)).cast("bigint")
    return j.select(
        "match_id", "home_score", "away_score",
        home.alias("home_shot_goals"), away.alias("away_shot_goals"),
    ).withColumn("agrees", (F.col("home_shot_goals") == F.col("home_score")) & (F.col("away_shot_goals") == F.col("away_score")))


def match_score_corrections(match_docs: DataFrame) -> DataFrame:
    """Matches whose published score changed between valid landings of their season file.

    One row per match and earlier valid landing that listed it with both scores, when
    that pair differs from the current content's pair (NULL when the current content
    lacks the match or its score). Season lists are small, so the windows over one
    file's landings stay small.
    """
    p = parse_match_docs(match_docs)
    rows = p.select(
        "file_name", "landed_at", "element", "is_object",
        F.col("j.match_id").alias("match_id"), F.col("j.home_score").alias("home_score"),
        F.col("j.away_score").alias("away_score"),
        F.coalesce(F.map_contains_key(F.col("m"), F.lit("match_id")), F.lit(False)).alias("_has_id"),
    )
    w_landing = Window.partitionBy("file_name", "landed_at")
    w_file = Window.partitionBy("file_name")
    rows = rows.withColumn("_ok", F.min("is_object").over(w_landing))
    rows = rows.withColumn("_cur", F.max(F.when(F.col("_ok"), F.col("landed_at"))).over(w_file))
    listed = rows.where(F.col("_ok") & F.col("_has_id") & F.col("match_id").isNotNull())
    current = listed.where(F.col("landed_at") == F.col("_cur")).select(
        "file_name", "match_id", "home_score", "away_score").distinct()
    earlier = listed.where(
        (F.col("landed_at") < F.col("_cur")) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    ).select("file_name", "match_id", "landed_at",
             F.col("home_score").alias("old_home_score"), F.col("away_score").alias("old_away_score")).distinct()
    j = earlier.join(current, ["file_name", "match_id"], "left")
    same = (F.col("old_home_score") == F.col("home_score")) & (F.col("old_away_score") == F.col("away_score"))
    return j.where(~F.coalesce(same, F.lit(False))).select(
        "match_id", "landed_at", "old_home_score", "old_away_score", "home_score", "away_score")


def describe_tables(tables: dict[str, DataFrame], comments: dict[str, str]) -> DataFrame:
    """The tables' data dictionary: one row per column with its type, NULL count and table comment.

    One aggregate per table counts the NULLs of all its columns.
    """
    def described(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("data_type"),
                     F.col("row_count"), (F.col("row_count") - F.col(f"n{i}")).alias("null_count"))
            for i, (c, kind) in enumerate(df.dtypes)])
        return counts.select(F.inline(rows)).select(F.lit(name).alias("table_name"), "*", F.lit(comments[name]).alias("table_comment"))

    return reduce(DataFrame.unionByName, [described(n, df) for n, df in tables.items()])
