"""Listings that explain the data: orphans, markers, outliers, duplicates, drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockmart.functions.cleaning import city_label, grid_cell, station_label, trim_spaces
from dockmart.functions.parsing import json_field_text, parse_flag, parse_timestamp
from dockmart.operators.dashboard import OUTLIER_BIKES
from dockmart.operators.mart import NUMBERS_ONLY
from dockmart.schemas import EXTRA_SCHEMA, LOCATION_SCHEMA, NETWORK_COLUMNS, NETWORK_JSON_COLUMNS, STATION_COLUMNS


def network_ids(networks: DataFrame) -> DataFrame:
    """The set of network ids."""
    return networks.select(F.col("id").alias("_nid")).distinct()


def orphan_stations(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Stored stations whose network is not in the network table (exact ids)."""
    ids = network_ids(networks)
    return stations.join(ids, stations.network_id == ids._nid, "left_anti").select(*STATION_COLUMNS)


def orphan_networks(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Per unknown network id: orphan stations, those reporting bikes, bike total."""
    return orphan_stations(networks, stations).groupBy("network_id").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count("bikes").alias("with_bikes"),
        F.sum("bikes").cast("bigint").alias("bikes"),
    )


def marker_networks(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Networks without stations: id, trimmed name, trimmed country."""
    with_stations = stations.select(F.col("network_id").alias("_nid")).distinct()
    lonely = networks.join(with_stations, networks.id == with_stations._nid, "left_anti")
    return lonely.select(
        "id", trim_spaces(F.col("name")).alias("name"),
        trim_spaces(F.from_json("location", LOCATION_SCHEMA).getField("country")).alias("country"),
    )


def stations_per_network(mart: DataFrame) -> DataFrame:
    """Per mart network: stations, those with bike counts, bike and slot totals."""
    return mart.groupBy("network_id").agg(
        F.count("station_id").alias("stations"),
        F.count("free_bikes").alias("with_bikes"),
        F.sum("free_bikes").cast("bigint").alias("bikes"),
        F.sum("slots").cast("bigint").alias("slots"),
    )


def outlier_stations(mart: DataFrame) -> DataFrame:
    """Stations with an implausible or negative counter, and which rule caught them."""
    fb, es = F.col("free_bikes"), F.col("empty_slots")
    kind = (F.when(fb >= OUTLIER_BIKES, F.lit("high_bikes"))
            .when(fb < 0, F.lit("negative_bikes"))
            .when(es < 0, F.lit("negative_docks")))
    return (mart.filter(F.col("station_id").isNotNull())
            .select("network_id", "station_id", "free_bikes", "empty_slots", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def unusable_coordinates(mart: DataFrame) -> DataFrame:
    """Stations the map leaves out: no latitude, or the point (0, 0)."""
    lat, lon = F.col("station_latitude"), F.col("station_longitude")
    reason = (F.when(lat.isNull(), F.lit("no_latitude"))
              .when((lat == 0) & (lon.isNull() | (lon == 0)), F.lit("null_island")))
    return (mart.filter(F.col("station_id").isNotNull())
            .select("network_id", "station_id", "station_latitude", "station_longitude",
                    reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def station_labels(mart: DataFrame) -> DataFrame:
    """The ``network/station`` and ``network — city`` labels of every mart row."""
    return mart.select(
        "network_id", "station_id",
        station_label(F.col("network_name"), F.col("station_name")).alias("network_station"),
        city_label(F.col("network_name"), F.col("city")).alias("network_label"),
    )


def coordinate_cells(mart: DataFrame) -> DataFrame:
    """Each station's coordinates binned to the nearest tenth of a degree."""
    return mart.filter(F.col("station_id").isNotNull()).select(
        "network_id", "station_id",
        grid_cell(F.col("station_latitude")).alias("cell_latitude"),
        grid_cell(F.col("station_longitude")).alias("cell_longitude"),
    )


def unnest_companies(mart: DataFrame) -> DataFrame:
    """One row per company of each mart row; an empty list gives none."""
    return mart.select("network_id", "station_id", "country",
                       F.explode("company").alias("company"))


def parse_loss_rows(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Station fields that carry a raw value which the mart could not parse."""
    ids = network_ids(networks)
    known = stations.join(ids, stations.network_id == ids._nid, "left_semi")
    read = known.select("*", F.from_json("extra", EXTRA_SCHEMA, NUMBERS_ONLY).alias("ex"))

    def entry(field: str, raw: Column, parsed: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), raw.alias("raw"), parsed.isNull().alias("lost"))

    entries = F.array(
        entry("timestamp", F.col("timestamp"), parse_timestamp(F.col("timestamp"))),
        *[entry(field, json_field_text(F.col("extra"), field), parse(F.col("ex")[field]))
          for field, parse in (("renting", parse_flag), ("returning", parse_flag), ("last_updated", parse_timestamp))])
    return (read.select("network_id", "station_id", F.explode(entries).alias("e"))
            .filter(F.col("e.raw").isNotNull() & F.col("e.lost"))
            .select("network_id", "station_id", "e.field", "e.raw"))


def canonical_json(text: Column) -> Column:
    """JSON text in a canonical form for equality as parsed JSON.

    The document is first written back by Spark's JSON reader, which gives
    every fractional number one double form (``0.00099`` and ``9.9e-4``
    both become ``9.9E-4``), then parsed into a variant, whose text has
    sorted keys. A JSON string or text that does not parse is compared as
    it is.
    """
    rewritten = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v string>").getField("v")
    return F.coalesce(F.to_json(F.try_parse_json(rewritten)), text)


def _identical(text: Column) -> Column:
    """True when every value in the group is the same JSON (compared by hash)."""
    h = F.xxhash64(canonical_json(text))
    return F.min(h) == F.max(h)


def duplicate_station_records(keyed: DataFrame) -> DataFrame:
    """Station keys repeated within a run, with how many records and if they agree."""
    g = keyed.groupBy("run_id", "network_id", "station_id").agg(
        F.count(F.lit(1)).alias("records"), _identical(F.col("record")).alias("identical"))
    return g.filter(F.col("records") > 1)


def duplicate_network_records(records: DataFrame) -> DataFrame:
    """Network ids listed more than once within a run's directory."""
    g = records.filter(F.col("id").isNotNull()).groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("position").alias("first_position"),
        _identical(F.col("record")).alias("identical"),
    )
    return g.filter(F.col("records") > 1)


def collector_of(run_id: Column) -> Column:
    """Runs are numbered ``yyyymmdd * 1000 + collector``."""
    return F.pmod(run_id, F.lit(1000))


def vanished_stations(keyed: DataFrame, file_report: DataFrame) -> DataFrame:
    """Stations a later ok file of the same collector for their network omits.

    Per key the last run reporting it is compared with the last run of the
    same collector that delivered an ok file for the network; the second
    table has one row per (network, collector), so the join is small-sided.
    """
    last_seen = keyed.groupBy("network_id", "station_id").agg(F.max("run_id").alias("last_seen_run"))
    ok_runs = (file_report.filter(F.col("status") == "ok")
               .groupBy("network_id", collector_of(F.col("run_id")).alias("collector"))
               .agg(F.max("run_id").alias("last_ok_run")))
    seen = last_seen.withColumn("collector", collector_of(F.col("last_seen_run")))
    return (seen.join(ok_runs, ["network_id", "collector"])
            .filter(F.col("last_ok_run") > F.col("last_seen_run"))
            .select("network_id", "station_id", "last_seen_run"))


def late_station_files(station_dumps: DataFrame, network_dumps: DataFrame) -> DataFrame:
    """Station files that landed after a later run of the same collector started.

    A file is overtaken by the latest run that had started before it landed.
    Runs and files of a collector are ordered by time within each day, and a
    day begins with the latest run of the days before, so the work is one
    sort and no task needs more than a collector's day.
    """
    runs = network_dumps.select("run_id", F.col("fetched_at").alias("at"), F.col("run_id").alias("started"))
    files = station_dumps.select("run_id", F.col("landed_at").alias("at"), "file_name")
    events = runs.unionByName(files, allowMissingColumns=True).select(
        "*", collector_of(F.col("run_id")).alias("collector"), F.to_date("at").alias("day"))
    earlier_days = Window.partitionBy("collector").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("collector", "day").agg(F.max("started").alias("latest"))
            .select("collector", "day", F.max("latest").over(earlier_days).alias("before")))
    same_day = (Window.partitionBy("collector", "day").orderBy(F.unix_micros("at"))
                .rangeBetween(Window.unboundedPreceding, -1))
    timed = events.withColumn("today", F.max("started").over(same_day)).where("file_name is not null")
    return (timed.join(days, ["collector", "day"])
            .select("run_id", "file_name", F.col("at").alias("landed_at"),
                    F.greatest("today", "before").alias("overtaken_by"))
            .where("overtaken_by > run_id"))


def network_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per id in both tables, the stored columns whose values differ.

    NULL equals NULL; JSON columns compare as parsed JSON. Names come in
    table column order.
    """
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in NETWORK_COLUMNS])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in NETWORK_COLUMNS])
    both = b.join(a, F.col("b_id") == F.col("a_id"))

    def differs(c: str) -> Column:
        x, y = F.col(f"b_{c}"), F.col(f"a_{c}")
        if c in NETWORK_JSON_COLUMNS:
            x, y = canonical_json(x), canonical_json(y)
        return ~x.eqNullSafe(y)

    names = F.array(*[F.when(differs(c), F.lit(c)) for c in NETWORK_COLUMNS if c != "id"])
    changed = F.filter(names, lambda n: n.isNotNull())
    return (both.select(F.col("b_id").alias("id"), changed.alias("changed"))
            .filter(F.size("changed") > 0))


# Status ranks when a network has several files in one run: the best one counts.
_STATUS_RANK = {"ok": 3, "empty": 2, "corrupt": 1}


def run_coverage(directory_records: DataFrame, file_report: DataFrame) -> DataFrame:
    """Per run: networks the directory lists and what their station files gave.

    ``listed`` counts distinct ids in the run's directory; ``ok``, ``empty``
    and ``corrupt`` count listed networks by their best station file;
    ``missing`` those with no file; ``unlisted`` networks that got a file
    without being listed (future orphans). One row per (run, network) is
    built on each side before the join, so a network's many records never
    meet its file row more than once.
    """
    listed = (directory_records.filter(F.col("id").isNotNull())
              .select("run_id", F.col("id").alias("network_id")).distinct()
              .withColumn("_listed", F.lit(True)))
    rank = F.create_map(*[x for k, v in _STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    files = file_report.groupBy("run_id", "network_id").agg(
        F.max(rank[F.col("status")]).alias("_rank"))
    both = listed.join(files, ["run_id", "network_id"], "full")
    is_listed = F.col("_listed").isNotNull()
    return both.groupBy("run_id").agg(
        F.count_if(is_listed).alias("listed"),
        F.count_if(is_listed & (F.col("_rank") == _STATUS_RANK["ok"])).alias("ok"),
        F.count_if(is_listed & (F.col("_rank") == _STATUS_RANK["empty"])).alias("empty"),
        F.count_if(is_listed & (F.col("_rank") == _STATUS_RANK["corrupt"])).alias("corrupt"),
        F.count_if(is_listed & F.col("_rank").isNull()).alias("missing"),
        F.count_if(~is_listed).alias("unlisted"),
    )
