"""The 27-column mart ("one big table") of networks and their stations.

One row per stored station of a known network, plus one marker row per
network without stations; stations of unknown networks (orphans) drop out.

Plan: JSON is parsed per network and per station before the join. The
station rows come from an inner join of stations with networks, and the
marker rows from networks anti-joined with the distinct network ids of the
stations. Unlike a left outer join with networks kept, both parts let the
network side be broadcast, so the large station table is never shuffled;
when the network table is too large to broadcast, the inner join falls back
to a sort-merge join whose skewed partitions (a network holding a large
share of all stations) adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockmart.functions.cleaning import clean_string_array, station_label, trim_spaces
from dockmart.functions.parsing import parse_flag, parse_timestamp
from dockmart.schemas import EXTRA_SCHEMA, LOCATION_SCHEMA, MART_COLUMNS

# JSON text such as "NaN" is no number.
NUMBERS_ONLY = {"allowNonNumericNumbers": "false"}


def parse_networks(networks: DataFrame) -> DataFrame:
    """Typed, trimmed network fields from the stored JSON text."""
    loc = F.from_json("location", LOCATION_SCHEMA, NUMBERS_ONLY)
    company = clean_string_array(F.from_json("company", "array<string>"))
    return networks.select(
        "id",
        trim_spaces(F.col("name")).alias("name"),
        loc.alias("loc"),
        company.alias("company"),
        trim_spaces(F.col("system")).alias("system"),
    ).select(
        "id", "name",
        F.col("loc.latitude").alias("latitude"),
        F.col("loc.longitude").alias("longitude"),
        trim_spaces(F.col("loc.city")).alias("city"),
        trim_spaces(F.col("loc.country")).alias("country"),
        "system", "company",
        F.size("company").cast("int").alias("companies_count"),
    )


def parse_extra(stations: DataFrame) -> DataFrame:
    """Typed fields of each station's ``extra`` JSON; a mistyped field is NULL alone."""
    ex = F.from_json("extra", EXTRA_SCHEMA, NUMBERS_ONLY)
    return stations.select("network_id", "station_id", ex.alias("ex")).select(
        "network_id", "station_id",
        F.col("ex.slots").alias("slots"),
        F.col("ex.ebikes").alias("ebikes"),
        F.col("ex.has_ebikes").alias("has_ebikes"),
        clean_string_array(F.col("ex.payment")).alias("payment"),
        F.col("ex").getField("payment-terminal").alias("payment_terminal"),
        trim_spaces(F.col("ex.address")).alias("address"),
        trim_spaces(F.col("ex.post_code")).alias("post_code"),
    )


def parse_stations(stations: DataFrame) -> DataFrame:
    """Mart-ready station fields: parsed times and flags, trimmed text."""
    ex = F.from_json("extra", EXTRA_SCHEMA, NUMBERS_ONLY)
    s = stations.select("*", ex.alias("ex"))
    return s.select(
        "network_id", "station_id",
        trim_spaces(F.col("name")).alias("station_name"),
        F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        F.col("bikes").cast("int").alias("free_bikes"),
        F.col("free").cast("int").alias("empty_slots"),
        parse_flag(F.col("ex.renting")).alias("renting"),
        parse_flag(F.col("ex.returning")).alias("returning"),
        parse_timestamp(F.col("ex.last_updated")).alias("last_updated"),
        F.col("ex.slots").alias("slots"),
        F.col("ex.ebikes").alias("ebikes"),
        F.col("ex.has_ebikes").alias("has_ebikes"),
        clean_string_array(F.col("ex.payment")).alias("payment"),
        F.col("ex").getField("payment-terminal").alias("payment_terminal"),
        trim_spaces(F.col("ex.address")).alias("address"),
        trim_spaces(F.col("ex.post_code")).alias("post_code"),
    )


def build_mart(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Join stored networks and stations into the cleaned 27-column mart."""
    n = parse_networks(networks).alias("n")
    s = parse_stations(stations).alias("s")
    station_rows = s.join(n, F.col("s.network_id") == F.col("n.id"), "inner").select(
        F.col("n.id").alias("network_id"),
        F.col("n.name").alias("network_name"),
        F.col("n.latitude").alias("network_latitude"),
        F.col("n.longitude").alias("network_longitude"),
        "n.city", "n.country", "n.company", "n.system",
        "s.station_id", "s.station_name", "s.station_latitude", "s.station_longitude",
        "s.timestamp", "s.free_bikes", "s.empty_slots", "s.renting", "s.returning",
        "s.last_updated", "s.slots", "s.ebikes", "s.has_ebikes", "s.payment",
        "s.payment_terminal", "s.address", "s.post_code",
        station_label(F.col("n.name"), F.col("s.station_name")).alias("network_station"),
        "n.companies_count",
    )
    with_stations = stations.select(F.col("network_id").alias("_nid")).distinct()
    markers = n.join(with_stations, F.col("n.id") == F.col("_nid"), "left_anti")
    none = {"string": F.lit(None).cast("string"), "double": F.lit(None).cast("double"),
            "ts": F.lit(None).cast("timestamp"), "int": F.lit(None).cast("int"),
            "bool": F.lit(None).cast("boolean")}
    marker_rows = markers.select(
        F.col("id").alias("network_id"),
        F.col("name").alias("network_name"),
        F.col("latitude").alias("network_latitude"),
        F.col("longitude").alias("network_longitude"),
        "city", "country", "company", "system",
        none["string"].alias("station_id"),
        none["string"].alias("station_name"),
        none["double"].alias("station_latitude"),
        none["double"].alias("station_longitude"),
        none["ts"].alias("timestamp"),
        none["int"].alias("free_bikes"),
        none["int"].alias("empty_slots"),
        none["bool"].alias("renting"),
        none["bool"].alias("returning"),
        none["ts"].alias("last_updated"),
        none["int"].alias("slots"),
        none["int"].alias("ebikes"),
        none["bool"].alias("has_ebikes"),
        F.array().cast("array<string>").alias("payment"),
        none["bool"].alias("payment_terminal"),
        none["string"].alias("address"),
        none["string"].alias("post_code"),
        station_label(F.col("name"), none["string"]).alias("network_station"),
        "companies_count",
    )
    return station_rows.unionByName(marker_rows).select(*MART_COLUMNS)


def join_with_markers(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Every network with its stored stations; marker rows for networks without.

    Names are the stored, untrimmed ones. Same plan shape as the mart.
    """
    n = networks.select("id", "name")
    s = stations.select("network_id", "station_id", F.col("name").alias("station_name"))
    pairs = s.join(n, s.network_id == n.id, "inner").select("id", "station_id", "name", "station_name")
    with_stations = stations.select(F.col("network_id").alias("_nid")).distinct()
    markers = n.join(with_stations, n.id == with_stations._nid, "left_anti").select(
        "id", F.lit(None).cast("string").alias("station_id"), "name",
        F.lit(None).cast("string").alias("station_name"))
    return pairs.unionByName(markers)
