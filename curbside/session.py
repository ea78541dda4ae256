"""Spark session settings and the shared folder that jobs write into.

Every job that writes a table (a cleaned table, a profile, a model, a stream's
checkpoint) writes below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables survive the loss of an
executor and cut long lineages.  Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job on this library expects; all are standard Spark options.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running counts per business, open days per business)
    # grows with the keys; RocksDB keeps it on local disk instead of the heap
    # and checkpoints it to the stream's checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "curbside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The SparkContext's checkpoint folder wins when it is set, since
    ``DataFrame.checkpoint`` writes there.  Raises when neither is set: jobs
    never fall back to a machine-local temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/curbside/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table.

    The path must not exist yet: jobs write into fresh run folders and never
    replace data they did not make.

    Reading the written files back gives later steps a short lineage: a lost
    executor re-reads files instead of recomputing the whole plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
