"""Session settings and shared work folders.

The caller owns the session. Jobs only pin the time zone to UTC, because
all instants in the feeds and the mart are UTC, accept JSON objects that
repeat a key, and find a shared folder for the tables they write.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Timestamps in UTC, as the mart declares them; of a repeated JSON key, the last value counts."""
    for name, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally only when unset.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can
    reach; written tables and checkpoints go below it. A local session
    without one (tests, a laptop) gets a fresh temporary folder; a cluster
    without one is an error, because executors could not read each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        configured = current if current else None
    if not configured and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="dockmart-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one job's outputs."""
    return f"{shared_root(spark)}/dockmart/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once, as a table in a new shared folder, and read them from there."""
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
