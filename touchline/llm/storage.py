"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from touchline.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under `spark.checkpoint.dir` and read back.

    Cuts the lineage, so a table that several branches or rounds read is computed once
    and survives lost executors. Every call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/text-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
