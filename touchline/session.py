"""Session settings the jobs rely on, and the shared folder for checkpoints and tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution, which sizes
# shuffle partitions at run time and turns a join into a broadcast only when the
# measured side is under the broadcast threshold.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "touchline", **conf: str) -> SparkSession:
    """A session with the settings above plus any overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_SETTINGS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables (`spark.checkpoint.dir`).

    On a cluster the setting must name a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own, since there
    every task runs on this machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")
        d = tempfile.mkdtemp(prefix="touchline-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def checkpointed(df):
    """`df` written to the shared checkpoint folder and read back, cutting its lineage.

    Used where one small intermediate feeds several branches of a plan: it is computed
    once, survives lost executors, and unlike a cache can never be matched by a later
    query over changed inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
