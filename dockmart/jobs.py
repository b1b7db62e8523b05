"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per name: ``network_dumps`` and
``station_dumps`` (landed files, one row per file with its whole body) and
``networks`` and ``stations`` (the keyed tables as stored before the landed
runs). Every job returns a DataFrame; jobs that write do so below the
session's shared checkpoint folder, in a new folder per call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockmart.functions.parsing import json_field_text, parse_flag, parse_timestamp
from dockmart.operators import areas
from dockmart.operators import dashboard as cards
from dockmart.operators import diagnostics as diag
from dockmart.operators import history
from dockmart.operators import keyed as keyops
from dockmart.operators import nearby
from dockmart.operators import quality
from dockmart.operators import rebalancing
from dockmart.operators import runs as run_reports
from dockmart.operators.mart import build_mart as build_mart_frame
from dockmart.operators.mart import join_with_markers as join_with_markers_frame
from dockmart.operators.mart import parse_extra, parse_networks
from dockmart.plans import refresh
from dockmart.schemas import NETWORK_COLUMNS, STATION_COLUMNS, STATION_KEY
from dockmart.session import fresh_dir, prepare_session, written
from dockmart.sources import landed
from dockmart.sources import stores
from dockmart.sources.stores import (
    KeyedTables,
    MartStore,
    read_mart_by_country,
    read_mart_declared,
    write_mart_by_country,
)

# Countries that a card is limited to; all if None.
Countries = Sequence[str] | None
# Country list used to show the dashboard filter at work.
EXAMPLE_COUNTRIES = ["FR"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, tables_dir, "networks"), read_table(spark, tables_dir, "stations")


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    networks, stations = _stored(spark, tables_dir)
    return build_mart_frame(networks, stations)


def _seeded(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[str, KeyedTables]:
    """A new location whose keyed tables start as the stored ones."""
    location = fresh_dir(spark, purpose)
    keyed = KeyedTables(spark, f"{location}/keyed")
    keyed.seed(*_stored(spark, tables_dir))
    return location, keyed


# ---------------------------------------------------------------- dashboard


def total_networks(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.total_networks(_mart(spark, tables_dir), countries)


def total_stations(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.total_stations(_mart(spark, tables_dir), countries)


def pct_networks_without_stations(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.pct_networks_without_stations(_mart(spark, tables_dir), countries)


def pct_unnamed_stations(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.pct_unnamed_stations(_mart(spark, tables_dir), countries)


def pct_missing_bikes(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.pct_missing_bikes(_mart(spark, tables_dir), countries)


def free_bikes_and_docks(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.free_bikes_and_docks(_mart(spark, tables_dir), countries)


def ebikes_by_country(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.ebikes_by_country(_mart(spark, tables_dir), countries)


def payment_by_city(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.payment_by_city(_mart(spark, tables_dir), countries)


def top_networks(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.top_networks(_mart(spark, tables_dir), countries)


def top_countries(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.top_countries(_mart(spark, tables_dir), countries)


def depleted_stations(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.depleted_stations(_mart(spark, tables_dir), countries)


def international_operators(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.international_operators(_mart(spark, tables_dir), countries)


def station_grid(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.station_grid(_mart(spark, tables_dir), countries)


def top_networks_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.top_networks_in_country(_mart(spark, tables_dir), EXAMPLE_COUNTRIES)


def country_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.country_coverage(_mart(spark, tables_dir))


def capacity_by_city(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    return cards.capacity_by_city(_mart(spark, tables_dir), countries)


def approx_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.approx_country_counts(_mart(spark, tables_dir))


def dashboard_for_country(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    """Publish the mart of the stored tables, then compute every card from the live version."""
    location = fresh_dir(spark, "dashboard")
    store = MartStore(spark, f"{location}/mart")
    version = store.stage(_mart(spark, tables_dir))
    store.publish(version)
    return cards.dashboard(store.read_live(countries))


# ---------------------------------------------------------------- mart and listings


def build_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart of the stored tables, written as Parquet and read back."""
    path = f"{fresh_dir(spark, 'mart')}/mart"
    stores.write_mart_parquet(_mart(spark, tables_dir), path)
    return read_mart_declared(spark, path)


def join_with_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    networks, stations = _stored(spark, tables_dir)
    return join_with_markers_frame(networks, stations)


def orphan_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.orphan_stations(*_stored(spark, tables_dir))


def orphan_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.orphan_networks(*_stored(spark, tables_dir))


def marker_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.marker_networks(*_stored(spark, tables_dir))


def stations_per_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.stations_per_network(_mart(spark, tables_dir))


def outlier_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.outlier_stations(_mart(spark, tables_dir))


def unusable_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.unusable_coordinates(_mart(spark, tables_dir))


def nearest_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby.nearest_bikes(_mart(spark, tables_dir))


def rebalancing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebalancing.rebalancing_plan(_mart(spark, tables_dir))


def service_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.service_areas(_mart(spark, tables_dir))


def duplicate_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby.duplicate_networks(ingest_networks(spark, tables_dir))


def station_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.station_labels(_mart(spark, tables_dir))


def coordinate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.coordinate_cells(_mart(spark, tables_dir))


def unnest_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.unnest_companies(_mart(spark, tables_dir))


def parse_loss_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.parse_loss_rows(*_stored(spark, tables_dir))


# ---------------------------------------------------------------- parsing


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, stations = _stored(spark, tables_dir)
    raw = stations.select("network_id", "station_id",
                          F.col("timestamp").alias("raw_timestamp"),
                          json_field_text(F.col("extra"), "last_updated").alias("raw_last_updated"))
    return raw.select("network_id", "station_id",
                      "raw_timestamp", parse_timestamp(F.col("raw_timestamp")).alias("timestamp"),
                      "raw_last_updated", parse_timestamp(F.col("raw_last_updated")).alias("last_updated"))


def parse_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, stations = _stored(spark, tables_dir)
    raw = stations.select("network_id", "station_id",
                          json_field_text(F.col("extra"), "renting").alias("raw_renting"),
                          json_field_text(F.col("extra"), "returning").alias("raw_returning"))
    return raw.select("network_id", "station_id",
                      "raw_renting", parse_flag(F.col("raw_renting")).alias("renting"),
                      "raw_returning", parse_flag(F.col("raw_returning")).alias("returning"))


def parse_network_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    networks, _ = _stored(spark, tables_dir)
    return parse_networks(networks).select(
        "id", "name", "latitude", "longitude", "city", "country", "system",
        "company", "companies_count")


def parse_station_extra(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, stations = _stored(spark, tables_dir)
    return parse_extra(stations)


def extra_field_text(spark: SparkSession, tables_dir: str, field: str = "renting") -> DataFrame:
    _, stations = _stored(spark, tables_dir)
    return stations.select("network_id", "station_id",
                           json_field_text(F.col("extra"), field).alias("value"))


# ---------------------------------------------------------------- landed files


def _dumps(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def scan_network_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.scan_network_directory(_dumps(spark, tables_dir, "network_dumps"))


def scan_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.scan_station_files(_dumps(spark, tables_dir, "station_dumps"))


def station_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.station_file_report(_dumps(spark, tables_dir, "station_dumps"))


def network_id_from_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    dumps = _dumps(spark, tables_dir, "station_dumps")
    return (dumps.filter(landed.is_station_file(F.col("file_name")))
            .select("run_id", "file_name",
                    landed.network_id_from_file(F.col("file_name")).alias("network_id")))


def normalize_counter_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_station_files(spark, tables_dir).select(
        "run_id", "file_name", "position", "bikes", "free")


def reject_null_network_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    dumps = _dumps(spark, tables_dir, "network_dumps")
    return landed.null_id_counts(landed.scan_network_directory(dumps), dumps)


def conform_network_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.conformed_networks(_dumps(spark, tables_dir, "network_dumps"))


def _keyed_records(spark: SparkSession, tables_dir: str, strict: bool) -> DataFrame:
    return refresh.keyed_station_records(_dumps(spark, tables_dir, "station_dumps"), strict)


def _records_and_report(spark: SparkSession, tables_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Station records with keys and bike counts, and the report of their files, from one parse of the bodies."""
    raw = landed.station_records_with_status(_dumps(spark, tables_dir, "station_dumps"))
    rows = written(keyops.with_station_keys(landed.parse_station_records(raw, strict)).select(
        "run_id", "file_name", "position", *STATION_KEY, "bikes", "status"), "reported")
    return rows.where(F.col("status") == landed.STATUS_OK), landed.report_from_records(rows)


def station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed_records(spark, tables_dir, False).select(
        "run_id", "file_name", "position", "network_id", "station_id")


def dedup_networks_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    conformed = refresh.conformed_networks(_dumps(spark, tables_dir, "network_dumps"))
    return keyops.dedup_networks_first(conformed).select("run_id", "position", *NETWORK_COLUMNS)


def dedup_stations_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = _keyed_records(spark, tables_dir, False)
    return keyops.dedup_stations_first(keyed).select("run_id", *STATION_COLUMNS)


def duplicate_station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.duplicate_station_records(_keyed_records(spark, tables_dir, False))


def duplicate_network_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    dumps = _dumps(spark, tables_dir, "network_dumps")
    return diag.duplicate_network_records(landed.scan_network_directory(dumps))


def field_profile_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    dumps = _dumps(spark, tables_dir, "network_dumps")
    return quality.field_profile(landed.scan_network_directory(dumps))


def field_profile_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    dumps = _dumps(spark, tables_dir, "station_dumps")
    return quality.field_profile(landed.station_raw_records(dumps))


def late_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.late_station_files(_dumps(spark, tables_dir, "station_dumps"),
                                   _dumps(spark, tables_dir, "network_dumps"))


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    network_dumps = _dumps(spark, tables_dir, "network_dumps")
    station_dumps = _dumps(spark, tables_dir, "station_dumps")
    return diag.run_coverage(landed.scan_network_directory(network_dumps),
                             landed.station_file_report(station_dumps))


def station_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = keyops.dedup_stations_first(_keyed_records(spark, tables_dir, False))
    return run_reports.station_freshness(stations, _dumps(spark, tables_dir, "network_dumps"))


def snapshot_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    network_dumps = _dumps(spark, tables_dir, "network_dumps")
    records, report = _records_and_report(spark, tables_dir)
    return run_reports.snapshot_comparison(network_dumps, landed.scan_network_directory(network_dumps), report,
                                           keyops.dedup_stations_first(records))


def _reported_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each run and station key."""
    return keyops.dedup_stations_first(_keyed_records(spark, tables_dir, False)).select("run_id", *STATION_COLUMNS)


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which stations kept their name, position and size, as a stored table."""
    _, stations = _stored(spark, tables_dir)
    return written(history.station_periods(stations, _reported_stations(spark, tables_dir)), "station-history")


def silent_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    network_dumps = _dumps(spark, tables_dir, "network_dumps")
    return history.silent_feeds(network_dumps, landed.scan_network_directory(network_dumps),
                                landed.station_file_report(_dumps(spark, tables_dir, "station_dumps")))


def rekeyed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    changed = history.changed_keys(written(_reported_stations(spark, tables_dir).drop("extra", "timestamp"), "reported"))
    return history.rekeyed_stations(written(changed, "changed-keys"))


def current_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart of what still exists after all landed runs, written as Parquet and read back."""
    location = fresh_dir(spark, "current-mart")
    keyed = KeyedTables(spark, f"{location}/keyed")
    network_dumps, station_dumps = (_dumps(spark, tables_dir, name) for name in ("network_dumps", "station_dumps"))
    refresh.load_runs(keyed, network_dumps, station_dumps, report=False, first=_stored(spark, tables_dir))
    reported = written(_keyed_records(spark, tables_dir, False).select("run_id", *STATION_KEY), "reported")
    networks = history.existing_networks(keyed.read_networks(), network_dumps, landed.scan_network_directory(network_dumps))
    stations = history.existing_stations(keyed.read_stations(), reported)
    stores.write_mart_parquet(build_mart_frame(networks, stations), f"{location}/mart")
    return read_mart_declared(spark, f"{location}/mart")


def unusual_bike_counts(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    """Replay the runs in order; each is judged by the counts stored after those before, and stores those of its own stations."""
    _, stations = _stored(spark, tables_dir)
    # In the order of runs, so that reading one run skips the files of others.
    reported = written(_reported_stations(spark, tables_dir).select("run_id", *STATION_KEY, "bikes").repartitionByRange("run_id", *STATION_KEY), "reported")
    folder = fresh_dir(spark, "bike-counts")
    first = history.first_bike_counts(stations)
    first.write.parquet(f"{folder}/after=0")
    for number, run in enumerate(refresh.run_ids(reported), 1):
        earlier = spark.read.schema(first.schema).parquet(folder)
        history.next_bike_counts(earlier, reported.where(F.col("run_id") == run), least).write.parquet(f"{folder}/after={number}")
    unusual = spark.read.schema(first.schema).parquet(folder).where("run_id is not null")
    return unusual.select("run_id", *STATION_KEY, "bikes", "earlier", "usual_low", "usual_high")


def vanished_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.vanished_stations(*_records_and_report(spark, tables_dir))


# ---------------------------------------------------------------- keyed loading


def ingest_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed directory into the stored networks; returns the new version."""
    keyed = KeyedTables(spark, f"{fresh_dir(spark, 'ingest-networks')}/keyed")
    refresh.load_runs(keyed, _dumps(spark, tables_dir, "network_dumps"), _dumps(spark, tables_dir, "station_dumps"),
                      tables=["networks"], first=_stored(spark, tables_dir))
    return keyed.read_networks()


def ingest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed station file into the stored stations; returns the new version."""
    keyed = KeyedTables(spark, f"{fresh_dir(spark, 'ingest-stations')}/keyed")
    refresh.load_runs(keyed, _dumps(spark, tables_dir, "network_dumps"), _dumps(spark, tables_dir, "station_dumps"),
                      tables=["stations"], first=_stored(spark, tables_dir))
    return keyed.read_stations()


def network_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    networks, _ = _stored(spark, tables_dir)
    dumps = _dumps(spark, tables_dir, "network_dumps")
    ids = landed.null_id_counts(landed.scan_network_directory(dumps), dumps)
    return keyops.network_merge_counts(networks, refresh.conformed_networks(dumps), ids)


def station_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, stations = _stored(spark, tables_dir)
    dumps = _dumps(spark, tables_dir, "station_dumps")
    return keyops.station_merge_counts(stations, _records_and_report(spark, tables_dir, strict=True)[0], dumps)


def network_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    networks, _ = _stored(spark, tables_dir)
    merged = ingest_networks(spark, tables_dir)
    return diag.network_changes(networks, merged)


def create_tables_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the keyed tables at a location already holding the stored ones."""
    _, keyed = _seeded(spark, tables_dir, "create-tables")
    return keyed.create_if_absent()


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed runs incrementally, one committed run at a time."""
    _, keyed = _seeded(spark, tables_dir, "resume")
    network_dumps = _dumps(spark, tables_dir, "network_dumps")
    station_dumps = _dumps(spark, tables_dir, "station_dumps")
    for run in sorted(set(refresh.run_ids(network_dumps)) | set(refresh.run_ids(station_dumps))):
        refresh.load_runs(keyed, network_dumps, station_dumps, runs=[run], report=False)
    return keyed.read_stations()


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows through the load, stage by stage, from the landed files to the mart."""
    keyed = KeyedTables(spark, f"{fresh_dir(spark, 'accounting')}/keyed")
    network_dumps = _dumps(spark, tables_dir, "network_dumps")
    station_dumps = _dumps(spark, tables_dir, "station_dumps")
    refresh.load_runs(keyed, network_dumps, station_dumps, report=False, first=_stored(spark, tables_dir))
    networks, stations = keyed.read_networks(), keyed.read_stations()
    records = refresh.keyed_station_records(station_dumps).groupBy("run_id", *STATION_KEY).agg(F.count("*").alias("records"))
    read, kept = records.agg(F.coalesce(F.sum("records"), F.lit(0)), F.count("*")).first()
    stored = stations.count()
    orphans = diag.orphan_stations(networks, stations).count()
    markers = diag.marker_networks(networks, stations).count()
    rows = [("records_read", read), ("records_kept", kept), ("stations", stored),
            ("orphans", orphans), ("mart_station_rows", stored - orphans),
            ("markers", markers), ("mart_rows", stored - orphans + markers)]
    schema = T.StructType([T.StructField("stage", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- publishing and checks


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.source_counts(*_stored(spark, tables_dir))


def _staged(spark: SparkSession, tables_dir: str, purpose: str):
    location = fresh_dir(spark, purpose)
    path = f"{location}/mart_output"
    stores.write_mart_parquet(_mart(spark, tables_dir), path)
    written = read_mart_declared(spark, path)
    store = MartStore(spark, f"{location}/mart")
    version = store.stage(written)
    return store, version, written


def mart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, version, written = _staged(spark, tables_dir, "mart-counts")
    return quality.mart_counts(store.read_candidate(), written)


def reconcile_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    networks, stations = _stored(spark, tables_dir)
    store, version, written = _staged(spark, tables_dir, "reconcile")
    checks = quality.reconcile(quality.source_counts(networks, stations),
                               quality.mart_counts(store.read_candidate(), written))
    return quality.checks_frame(spark, checks)


def audit_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, reconcile and conditionally publish the mart; returns the six checks.

    A failed check leaves the live mart untouched; the rows say which.
    """
    networks, stations = _stored(spark, tables_dir)
    location = fresh_dir(spark, "audit")
    store = MartStore(spark, f"{location}/mart")
    return refresh.audit_and_publish(spark, networks, stations, _mart(spark, tables_dir), store,
                                     f"{location}/mart_output", raise_on_failure=False)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily refresh over all landed runs, starting from the stored tables."""
    return refresh.full_refresh(spark, fresh_dir(spark, "refresh"), _dumps(spark, tables_dir, "network_dumps"),
                                _dumps(spark, tables_dir, "station_dumps"), raise_on_failure=False,
                                first=_stored(spark, tables_dir))


def refresh_each_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    location, _ = _seeded(spark, tables_dir, "refresh-runs")
    return refresh.refresh_each_run(spark, location, _dumps(spark, tables_dir, "network_dumps"),
                                    _dumps(spark, tables_dir, "station_dumps"))


def write_mart_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mart twice to one location and read it back: a repeat replaces it."""
    path = f"{fresh_dir(spark, 'mart-output')}/mart"
    mart = _mart(spark, tables_dir)
    stores.write_mart_parquet(mart, path)
    stores.write_mart_parquet(mart, path)
    return read_mart_declared(spark, path)


def read_mart_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'mart-output')}/mart"
    stores.write_mart_parquet(_mart(spark, tables_dir), path)
    return read_mart_declared(spark, path)


def stage_sorted_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, version, _ = _staged(spark, tables_dir, "stage")
    return store.read_candidate().orderBy("network_id", "station_id")


def publish_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a staged candidate (twice, which changes nothing); report the live rows."""
    store, version, _ = _staged(spark, tables_dir, "publish")
    store.publish(version)
    live, rows = store.publish(version)
    schema = T.StructType([T.StructField("version", T.StringType(), False),
                           T.StructField("live_rows", T.LongType(), False)])
    return spark.createDataFrame([(f"v{live:06d}", rows)], schema)


def read_live_mart(spark: SparkSession, tables_dir: str, countries: Countries = None) -> DataFrame:
    store, version, _ = _staged(spark, tables_dir, "live")
    store.publish(version)
    return store.read_live(countries)


def mart_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'mart-by-country')}/mart"
    write_mart_by_country(_mart(spark, tables_dir), path)
    return read_mart_by_country(spark, path)

