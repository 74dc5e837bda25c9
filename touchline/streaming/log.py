"""The landing log and the stream runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from touchline.plans.store import new_version_id
from touchline.session import checkpointed
from touchline.sources.tables import stored

DOC_SCHEMA = "file_name string, landed_at timestamp, element int, doc string"


class LandingLog:
    """Parsed landing rows, one Parquet folder per batch: `<root>/batch=<id>/bucket=<b>`.

    Rows are bucketed by a hash of `key` (the match id or file name), so a reader that
    needs the rows of a few matches lists and reads only their buckets.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "match_id", buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucket_of(self, key: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def write_batch(self, batch_id: str | int, rows: DataFrame) -> None:
        (rows.withColumn("bucket", self.bucket_of(F.col(self.key)))
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/batch={batch_id}"))

    def read(self, empty_schema=None, keys: DataFrame | None = None) -> DataFrame | None:
        """All logged rows, or only the buckets holding `keys` (a one-column frame of key values).

        The bucket list of `keys` is collected: it has at most `buckets` entries, and it
        turns into a partition filter, so unneeded buckets are never listed or read.
        """
        rows = stored(self.spark, f"{self.root}/batch=*", self.root)
        if rows is None:
            if empty_schema is None:
                return None
            return self.spark.createDataFrame([], empty_schema)
        if keys is not None:
            wanted = [r[0] for r in keys.select(self.bucket_of(keys[keys.columns[0]])).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(wanted))
        return rows.drop("batch", "bucket")


class MatchTables:
    """Stored tables of rows by match, of which a batch replaces the matches it touched in all tables at once.

    Rows lie in buckets by match. A touched bucket is written anew in each table, as
    `<root>/<table>/version=<id>/bucket=<b>`. One marker, written last, then names the new version of all these
    buckets. Readers see each bucket's newest version only, so a stopped batch changes nothing and
    replaced rows are gone.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("match_id"), F.lit(self.buckets)).cast("int")

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The table's current rows, or only those of the given buckets."""
        schema, published = self.schemas[table], stored(self.spark, f"{self.root}/published")
        if published is None:
            return self.spark.createDataFrame([], schema)
        newest = published.groupBy("bucket").agg(F.max("version").alias("version")).collect()
        wanted = [f"{r.version}/{r.bucket}" for r in newest if buckets is None or r.bucket in buckets]
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("version", StringType()), StructField("bucket", IntegerType())]))
        return rows.parquet(f"{self.root}/{table}").where(F.concat_ws("/", "version", "bucket").isin(wanted)).select(*schema.fieldNames())

    def replace(self, matches: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Replace all rows of `matches` (match_id) by those in `tables`."""
        version = new_version_id()
        touched = [r.bucket for r in matches.select(self._bucket().alias("bucket")).distinct().collect()]
        ids = matches.select(F.col("match_id").alias("replaced"))
        for name, rows in tables.items():
            old = self.read(name, touched)
            kept = old.join(ids, old["match_id"].eqNullSafe(ids["replaced"]), "left_anti")
            kept.unionByName(rows.select(*old.columns)).withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{name}/version={version}")
        self.spark.createDataFrame([(version, b) for b in touched], "version string, bucket int").coalesce(1).write.mode("append").parquet(f"{self.root}/published")


class AppliedLandings:
    """Which landings (file_name, landed_at) a merge has applied, one folder per completed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def pending(self, docs: DataFrame) -> tuple[int, DataFrame]:
        """The next batch's number and its landings: all that no completed batch holds, whenever they landed."""
        landings = docs.select("file_name", "landed_at").distinct()
        applied = stored(self.spark, f"{self.root}/batch=*", self.root)
        if applied is None:
            return 0, checkpointed(landings)
        last = applied.agg(F.max("batch")).first()[0]
        return last + 1, checkpointed(landings.join(applied, ["file_name", "landed_at"], "left_anti"))

    def complete(self, batch_id: int, landings: DataFrame) -> None:
        """Record a batch, after its results are stored; a batch stopped earlier is applied again."""
        landings.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")


def stream_state(spark: SparkSession, root: str, table: str) -> str:
    """The folder with the state of a stream over a table's files.

    A stream takes every file once, so its state holds only while the files it has read
    stay as they were. If one was rewritten or removed, the stream starts anew in the next folder.
    """
    file = ["file_path", "file_modification_time", "file_size"]
    now = checkpointed(spark.read.schema(DOC_SCHEMA).parquet(table).select(*[f"_metadata.{c}" for c in file]).distinct())
    number = 0
    while (seen := stored(spark, f"{root}/{number}/files")) is not None and not seen.join(now, file, "left_anti").isEmpty():
        number += 1
    (now if seen is None else now.join(seen, file, "left_anti")).write.mode("append").parquet(f"{root}/{number}/files")
    return f"{root}/{number}"


def run_document_stream(spark: SparkSession, source: str, file_glob: str | None, checkpoint: str,
                        on_batch: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Read raw document files as a stream and hand each batch over.

    `source` is a Parquet file or a folder of them, such as a table; `file_glob` picks files of a mixed folder.

    Runs until everything now in the folder is processed (available-now trigger);
    progress lives in `checkpoint`, so the next run starts where this one stopped.
    """
    # Files are taken however old they are: a late one may carry an early time.
    reader = spark.readStream.schema(DOC_SCHEMA).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may be one file as well as a folder.
    parent, name = source.rstrip("/").rsplit("/", 1)
    stream = reader.parquet(f"{parent}/{{{name}}}")
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
