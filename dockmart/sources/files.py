"""Reading a collector's snapshot folder into landed-file rows.

A snapshot folder holds ``networks.json`` and a ``stations_output`` folder
of ``stations_<network>.json`` files. These readers turn it into the same
rows as the ``network_dumps`` and ``station_dumps`` tables (one row per
file with its whole body), so every job runs on files as it does on
tables. File contents are read by the executors; only the folder listing
(names and sizes) passes through Spark's driver.

Spark's file scans leave out zero-byte files; listing the folder first
keeps them, so an empty file is reported as corrupt rather than silently
missing. Names starting with ``_`` or ``.`` are hidden files to Spark (job
markers and the like) and are not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATIONS_FOLDER = "stations_output"
NETWORKS_FILE = "networks.json"


def _listed(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]] | None:
    """Path, name, length and time in ms of a file or of each file directly in a folder; None if there is no such path.

    Spark's own readers leave out files without content, which here stand for networks without an answer.
    """
    context = spark.sparkContext
    at = context._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(context._jsc.hadoopConfiguration())
    if not system.exists(at):
        return None
    return [(f.getPath().toString(), f.getPath().getName(), int(f.getLen()), int(f.getModificationTime()))
            for f in system.listStatus(at) if f.isFile()]


def _json_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int, int]]:
    files = _listed(spark, folder)
    if files is None:
        raise FileNotFoundError(f"station folder not found: {folder}")
    found = [f for f in files
             if f[1].endswith(".json") and not f[1].startswith((".", "_"))]
    if not found:
        raise FileNotFoundError(f"no *.json file in {folder}")
    return sorted(found, key=lambda f: f[1])


def _bodies(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (spark.read.format("binaryFile").load(paths)
            .select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                    F.col("modificationTime").alias("modified"),
                    F.decode("content", "UTF-8").alias("body")))


def read_station_folder(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """Every ``*.json`` file directly in ``folder`` as a ``station_dumps`` row.

    A missing folder, or one without any JSON file, is an error: a run
    whose station files never arrived must not look like a run without
    stations.
    """
    found = _json_files(spark, folder)
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("modified", T.TimestampType()),
                           T.StructField("body", T.StringType())])
    empty = spark.createDataFrame(
        [(name, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), "")
         for _, name, size, ms in found if size == 0], schema)
    nonempty = [path for path, _, size, _ in found if size > 0]
    rows = _bodies(spark, nonempty).unionByName(empty) if nonempty else empty
    return rows.select(F.lit(run_id).cast("bigint").alias("run_id"), "file_name",
                       F.col("modified").alias("landed_at"), "body")


def read_network_directory(spark: SparkSession, snapshot: str, run_id: int) -> DataFrame:
    """The snapshot's ``networks.json`` as a ``network_dumps`` row; missing is an error."""
    path = f"{snapshot.rstrip('/')}/{NETWORKS_FILE}"
    if _listed(spark, path) is None:
        raise FileNotFoundError(f"network directory not found: {path}")
    return _bodies(spark, [path]).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.col("modified").alias("fetched_at"),
        "file_name", "body")


def read_snapshot(spark: SparkSession, snapshot: str, run_id: int) -> tuple[DataFrame, DataFrame]:
    """Both landed tables of one snapshot folder: network and station rows."""
    return (read_network_directory(spark, snapshot, run_id),
            read_station_folder(spark, f"{snapshot.rstrip('/')}/{STATIONS_FOLDER}", run_id))
