"""What a folder of source files would bring, before anything lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import file_number
from touchline.operators import flatten as fl
from touchline.session import checkpointed
from touchline.sources.landing import read_source_files


def documents_of(files: DataFrame) -> DataFrame:
    """(file_name, landed_at, elements) of the valid files among `files` (path, text): JSON arrays of objects only."""
    elements = F.from_json("text", "array<string>")
    objects = F.forall("elements", lambda e: F.coalesce(F.try_parse_json(e).isNotNull() & F.ltrim(e).startswith("{"), F.lit(False)))
    parsed = files.select(F.col("path").alias("file_name"), F.lit("1970-01-01").cast("timestamp").alias("landed_at"), elements.alias("elements"))
    return parsed.where(F.col("elements").isNotNull() & objects)


def preview_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per match that the match lists of a folder name, with the events, shots, passes and listed players its files hold.

    Each file counts as it is, whatever landed earlier. A count is NULL where the match has no
    valid file. A broken file costs only its own matches or counts.
    """
    valid = checkpointed(documents_of(read_source_files(spark, source_dir)))
    elements = lambda files: files.select("file_name", "landed_at", F.posexplode("elements").alias("element", "doc"))

    def of_matches(folder: str) -> DataFrame:
        number = file_number(F.col("file_name"), folder)
        return valid.where(F.col("file_name") == F.format_string(f"{folder}/%d.json", number)).withColumn("match_id", number)

    def counted(folder: str, rows: DataFrame, **counts: F.Column) -> DataFrame:
        """Counts for each match with a valid file, 0 where it has no such row."""
        none = of_matches(folder).select("match_id", *[F.lit(0).alias(c) for c in counts])
        some = rows.groupBy("match_id").agg(*[c.alias(n) for n, c in counts.items()])
        return none.unionByName(some).groupBy("match_id").agg(*[F.sum(c).alias(c) for c in counts])

    lists = elements(valid.where(F.col("file_name").rlike(r"^matches/[0-9]+/[0-9]+\.json$")))
    wanted = ["match_id", "home_team", "away_team", "home_score", "away_score"]
    matches = fl.current_matches(lists, {k: c for k, c in fl.match_columns().items() if k in wanted})
    events = fl.current_events(elements(of_matches("events")), {"is_shot": fl.is_shot(), "is_pass": fl.is_pass()}, needs=("shot", "pass"))
    players = fl.flatten_lineups(elements(of_matches("lineups")))
    in_events = counted("events", events, n_events=F.count(F.lit(1)), n_shots=F.count_if("is_shot"), n_passes=F.count_if("is_pass"))
    in_lineups = counted("lineups", players, n_players=F.count(F.lit(1)))
    return matches.join(in_events, "match_id", "left").join(in_lineups, "match_id", "left").select(
        F.col("file_name").alias("path"), "element", *wanted, "n_events", "n_shots", "n_passes", "n_players")
