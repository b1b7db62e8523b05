"""The daily refresh: load runs, build the mart, audit it, publish it.

Every step reads pinned table versions and writes new ones, so a failed
or repeated refresh never leaves a reader looking at a half-written table,
and lineage is cut at each written table.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockmart.operators.keyed import (
    merge_networks,
    merge_stations,
    network_merge_counts,
    station_merge_counts,
    with_station_keys,
)
from dockmart.operators.mart import build_mart
from dockmart.operators.quality import (
    CHECK_SCHEMA,
    Check,
    ReconciliationError,
    checks_frame,
    checks_of,
    mart_counts,
    reconcile,
    source_counts,
)
from dockmart.schemas import NETWORK_COLUMNS, STATION_COLUMNS
from dockmart.session import written as materialized
from dockmart.sources.landed import (
    conform_network_records,
    is_station_file,
    network_id_from_file,
    null_id_counts,
    parse_station_records,
    scan_network_directory,
    report_from_records,
    station_raw_records,
    station_records_with_status,
)
from dockmart.sources.stores import (
    KeyedTables,
    MartStore,
    StoredTable,
    read_mart_declared,
    write_mart_parquet,
)

log = logging.getLogger(__name__)


# Columns of parsed station rows kept during a load.
LOAD_COLUMNS = ["run_id", "file_name", "network_id", "status", "position", *STATION_COLUMNS[1:]]


def conformed_networks(network_dumps: DataFrame) -> DataFrame:
    """Directory records with an id, shaped as stored rows, with run and position."""
    return conform_network_records(scan_network_directory(network_dumps))


def keyed_station_records(station_dumps: DataFrame, strict_coordinates: bool = True) -> DataFrame:
    """Station records of readable files with their station key."""
    raw = station_raw_records(station_dumps)
    return with_station_keys(parse_station_records(raw, strict_coordinates))


def ingest_networks(stored: DataFrame, network_dumps: DataFrame) -> DataFrame:
    """Stored networks with every landed directory merged in (provenance kept)."""
    return merge_networks(stored, conformed_networks(network_dumps))


def ingest_stations(stored: DataFrame, station_dumps: DataFrame) -> DataFrame:
    """Stored stations with every landed station file merged in (provenance kept)."""
    return merge_stations(stored, keyed_station_records(station_dumps))


def run_ids(dumps: DataFrame) -> list[int]:
    """Distinct runs of a dump table, ascending (one small row per run)."""
    return sorted(r[0] for r in dumps.select("run_id").distinct().collect())


def landed_files(dumps: DataFrame) -> dict[int, int]:
    """How many files of each run have landed (one small row per run)."""
    return dict(dumps.groupBy("run_id").agg(F.count(F.lit(1))).orderBy("run_id").collect())


@dataclass
class LoadResult:
    network_runs: list[int]
    station_runs: list[int]
    network_version: int | None
    station_version: int | None


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep rows that several steps read, and release them even if a step fails."""
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def load_runs(keyed: KeyedTables, network_dumps: DataFrame, station_dumps: DataFrame,
              runs: Sequence[int] | None = None, report: bool = True,
              tables: Sequence[str] = ("networks", "stations"),
              first: tuple[DataFrame, DataFrame] | None = None) -> LoadResult:
    """Merge landed runs with files not yet applied into the keyed tables.

    Each table's merge is committed atomically together with the runs it
    applied and their file counts, so a stopped load restarts exactly where
    it stopped. A run counts as applied only with the files that were there:
    when more of them land, the run is merged again, which changes nothing
    for the files that had been. Runs may come in any grouping or order;
    provenance decides precedence. ``first`` holds the networks and stations
    that tables without a version start from.
    """
    def todo(name: str, table: StoredTable, dumps: DataFrame) -> dict[int, int]:
        if name not in tables:
            return {}
        applied = table.runs()
        return {run: files for run, files in landed_files(dumps).items()
                if (runs is None or run in runs) and applied.get(run) != files}

    todo_n = todo("networks", keyed.networks, network_dumps)
    todo_s = todo("stations", keyed.stations, station_dumps)
    networks, stations = first or (None, None)
    keyed.seed(None if todo_n or "networks" not in tables else networks,
               None if todo_s or "stations" not in tables else stations)
    nv = _load_networks(keyed, network_dumps, todo_n, networks, report) if todo_n else None
    sv = _load_stations(keyed, station_dumps, todo_s, stations, report) if todo_s else None
    return LoadResult(list(todo_n), list(todo_s), nv, sv)


def _load_networks(keyed: KeyedTables, network_dumps: DataFrame, runs: dict[int, int],
                   first: DataFrame | None, report: bool) -> int:
    dumps = network_dumps.filter(F.col("run_id").isin(list(runs)))
    with persisted(conformed_networks(dumps)) as conformed:
        before = keyed.read_networks(provenance=True) if keyed.networks.exists() else first
        if report:
            ids = null_id_counts(scan_network_directory(dumps), dumps)
            for row in network_merge_counts(before, conformed, ids).orderBy("run_id").collect():
                log.info("networks run %s: %s", row.run_id, row.asDict())
        if keyed.networks.exists():
            return keyed.networks.add(merge_networks(before.limit(0), conformed), keyed.networks.runs() | runs)
        return keyed.networks.write(merge_networks(before, conformed), runs)


def _load_stations(keyed: KeyedTables, station_dumps: DataFrame, runs: dict[int, int],
                   first: DataFrame | None, report: bool) -> int:
    dumps = station_dumps.filter(F.col("run_id").isin(list(runs)))
    # The bodies are parsed once; report, counts and merge reuse the rows without the raw record text.
    parsed = with_station_keys(parse_station_records(station_records_with_status(dumps), strict_coordinates=True))
    with persisted(parsed.select(*LOAD_COLUMNS)) as rows:
        records = rows.filter(F.col("status") == "ok")
        before = keyed.read_stations(provenance=True) if keyed.stations.exists() else first
        if report:
            for row in (report_from_records(rows).filter(F.col("status") != "ok")
                        .groupBy("run_id", "status").count().orderBy("run_id", "status").collect()):
                log.warning("run %s: %d station files %s", row.run_id, row["count"], row.status)
            for row in station_merge_counts(before, records, dumps).orderBy("run_id").collect():
                log.info("stations run %s: %s", row.run_id, row.asDict())
        if keyed.stations.exists():
            return keyed.stations.add(merge_stations(before.limit(0), records), keyed.stations.runs() | runs)
        return keyed.stations.write(merge_stations(before, records), runs)


def audit_and_publish(spark: SparkSession, networks: DataFrame, stations: DataFrame,
                      mart: DataFrame, store: MartStore, output_path: str,
                      raise_on_failure: bool = True) -> DataFrame:
    """Write, stage and reconcile the mart; publish it only if all six checks pass.

    Returns the six check rows. On failure the live mart stays as it was
    and, with ``raise_on_failure``, a ``ReconciliationError`` lists every
    failing check.
    """
    write_mart_parquet(mart, output_path)
    written = read_mart_declared(spark, output_path)
    version = store.stage(written)
    candidate = store.read_candidate()
    checks = reconcile(source_counts(networks, stations), mart_counts(candidate, written))
    if not publish_if_passed(store, version, checks) and raise_on_failure:
        raise ReconciliationError(checks)
    return checks_frame(spark, checks)


def publish_if_passed(store: MartStore, version: int, checks: list[Check]) -> bool:
    """Make a staged mart the live one, unless a check failed."""
    if not all(c.passed for c in checks):
        log.error("mart version %d not published: %s", version, ReconciliationError(checks))
        return False
    live, rows = store.publish(version)
    log.info("published mart version %d with %d rows", live, rows)
    return True


def full_refresh(spark: SparkSession, location: str, network_dumps: DataFrame,
                 station_dumps: DataFrame, raise_on_failure: bool = True,
                 first: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The daily job: ensure tables, load all runs, build, stage, check, publish.

    ``location`` holds the keyed tables (``keyed/``), mart versions
    (``mart/``) and the plain Parquet mart output (``mart_output/``).
    Repeating it on the same input applies nothing new and returns the same
    checks. Missing tables start empty, or from the networks and stations in
    ``first``.
    """
    keyed = KeyedTables(spark, f"{location}/keyed")
    if first is None:
        keyed.create_if_absent()
    load_runs(keyed, network_dumps, station_dumps, first=first)
    networks, stations = keyed.read_networks(), keyed.read_stations()
    mart = build_mart(networks, stations)
    store = MartStore(spark, f"{location}/mart")
    return audit_and_publish(spark, networks, stations, mart, store,
                             f"{location}/mart_output", raise_on_failure)


def reported_networks(network_dumps: DataFrame, station_dumps: DataFrame) -> DataFrame:
    """Ids of the networks that runs list or have station files for: no others change when the runs are loaded."""
    listed = scan_network_directory(network_dumps).select("id")
    fetched = station_dumps.where(is_station_file(F.col("file_name"))).select(network_id_from_file(F.col("file_name")))
    return listed.union(fetched).where("id is not null").distinct().select(F.col("id").alias("_reported"))


def refresh_each_run(spark: SparkSession, location: str, network_dumps: DataFrame,
                     station_dumps: DataFrame) -> DataFrame:
    """Replay the refresh once per run in run order, keeping each run's checks.

    A run's files only affect that run and later ones. The live mart after
    each run is the last mart that passed all checks. The first refresh builds
    the whole mart. Later ones build, write and count again only the networks that
    their run reports, and keep the rows and counts of all others.
    """
    keyed = KeyedTables(spark, f"{location}/keyed")
    keyed.create_if_absent()
    store = MartStore(spark, f"{location}/mart")
    output = f"{location}/mart_output-{uuid.uuid4().hex}"
    source, mart = Counter(), Counter()
    rows = []
    for number, run in enumerate(sorted(set(run_ids(network_dumps)) | set(run_ids(station_dumps)))):
        reported = materialized(reported_networks(*(dumps.where(F.col("run_id") == run) for dumps in (network_dumps, station_dumps))), "reported")

        def tables(ids: DataFrame = reported) -> tuple[DataFrame, DataFrame]:
            return (keyed.networks.read_of("id", ids).select(*NETWORK_COLUMNS),
                    keyed.stations.read_of("network_id", ids).select(*STATION_COLUMNS))

        if number:
            replaced = store.candidate.read_of("network_id", reported)
            source.subtract(source_counts(*tables()).first().asDict())
            mart.subtract(mart_counts(replaced, replaced).first().asDict())
        load_runs(keyed, network_dumps, station_dumps, runs=[run], report=False)
        after = tables() if number else (keyed.read_networks(), keyed.read_stations())
        write_mart_parquet(build_mart(*after), f"{output}/{run}")
        built = read_mart_declared(spark, f"{output}/{run}")
        version = store.stage(built, whole=not number)
        candidate = store.candidate.read_of("network_id", reported) if number else store.read_candidate()
        source.update(source_counts(*after).first().asDict())
        mart.update(mart_counts(candidate, built).first().asDict())
        checks = checks_of(source, mart)
        publish_if_passed(store, version, checks)
        rows += [(run, c.check, c.expected, c.actual, c.passed) for c in checks]
    return spark.createDataFrame(rows, T.StructType([T.StructField("run_id", T.LongType()), *CHECK_SCHEMA]))
