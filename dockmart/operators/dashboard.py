"""Dashboard cards over the mart.

Every card takes the mart and an optional list of countries. The filter is
applied first, so on a stored mart it reaches the Parquet scan (and, on a
mart partitioned by country, prunes folders). Counts never turn a NULL
into zero: a sum over no reported values stays NULL. Top-k cards break
ties on their group key, NULL last, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockmart.functions.cleaning import city_label, grid_cell, percent

TOP_K = 10
# Bike counts at or above this are implausible; totals and the map skip them.
OUTLIER_BIKES = 1000
# A large station has at least this many places (bikes plus free docks).
LARGE_STATION_SLOTS = 20
# Payment methods counted by the city card.
CARD_PAYMENT = "creditcard"
PHONE_PAYMENT = "phone"


def for_countries(mart: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Rows of the chosen countries; all rows when ``countries`` is None."""
    if countries is None:
        return mart
    return mart.filter(F.col("country").isin(list(countries)))


def _is_station() -> Column:
    return F.col("station_id").isNotNull()


def plausible_bikes() -> Column:
    """NULL or below the outlier bound; negative counts are kept."""
    return F.col("free_bikes").isNull() | (F.col("free_bikes") < OUTLIER_BIKES)


def mappable() -> Column:
    """A latitude, and not the point (0, 0); a NULL longitude counts as 0."""
    lat, lon = F.col("station_latitude"), F.col("station_longitude")
    return lat.isNotNull() & ~((lat == 0) & (lon.isNull() | (lon == 0)))


def total_networks(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Distinct networks, including those without stations."""
    m = for_countries(mart, countries)
    return m.agg(F.count_distinct("network_id").alias("networks"))


def total_stations(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Stations, marker rows excluded."""
    m = for_countries(mart, countries)
    return m.agg(F.count("station_id").alias("stations"))


def pct_networks_without_stations(mart: DataFrame,
                                  countries: Sequence[str] | None = None) -> DataFrame:
    """Share of networks that are marker rows, percent to one decimal."""
    m = for_countries(mart, countries)
    markers = F.count_distinct(F.when(~_is_station(), F.col("network_id")))
    return m.agg(percent(markers, F.count_distinct("network_id"), 1).alias("pct"))


def pct_unnamed_stations(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Share of stations with a NULL or empty (trimmed) name, percent to two decimals."""
    m = for_countries(mart, countries).filter(_is_station())
    unnamed = F.count_if(F.col("station_name").isNull() | (F.col("station_name") == ""))
    return m.agg(percent(unnamed, F.count(F.lit(1)), 2).alias("pct"))


def pct_missing_bikes(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Share of stations reporting no bike count, percent to two decimals."""
    m = for_countries(mart, countries).filter(_is_station())
    missing = F.count_if(F.col("free_bikes").isNull())
    return m.agg(percent(missing, F.count(F.lit(1)), 2).alias("pct"))


def free_bikes_and_docks(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Total free bikes and free docks over stations with a plausible bike count.

    One scan computes both sums; they are then turned into two labelled rows.
    """
    m = for_countries(mart, countries).filter(plausible_bikes())
    sums = m.agg(F.sum("free_bikes").cast("bigint").alias("free_bikes"),
                 F.sum("empty_slots").cast("bigint").alias("free_docks"))
    return sums.unpivot([], ["free_bikes", "free_docks"], "metric", "value")


def ebikes_by_country(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Top countries by stations flagged with e-bikes, with their e-bike total."""
    m = for_countries(mart, countries)
    g = m.groupBy("country").agg(
        F.count_if(F.col("has_ebikes")).alias("stations_with_ebikes"),
        F.sum("ebikes").cast("bigint").alias("ebikes"),
    )
    return g.orderBy(F.col("stations_with_ebikes").desc(), F.col("country").asc_nulls_last()).limit(TOP_K)


def payment_by_city(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Top cities by stations taking credit cards, with those taking phone payment."""
    m = for_countries(mart, countries)
    g = m.groupBy("city").agg(
        F.count_if(F.array_contains("payment", CARD_PAYMENT)).alias("with_card"),
        F.count_if(F.array_contains("payment", PHONE_PAYMENT)).alias("with_phone"),
    )
    return g.orderBy(F.col("with_card").desc(), F.col("city").asc_nulls_last()).limit(TOP_K)


def top_networks(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Top networks by stations, labelled ``name — city``."""
    m = for_countries(mart, countries)
    # The label is a network attribute, so grouping by it too keeps one row
    # per network and lets the aggregation stay hash-based.
    labelled = m.select("network_id", city_label(F.col("network_name"), F.col("city")).alias("network"),
                        "station_id")
    g = labelled.groupBy("network_id", "network").agg(F.count("station_id").alias("stations"))
    return g.orderBy(F.col("stations").desc(), F.col("network_id").asc()).limit(TOP_K)


def top_countries(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Top countries by stations."""
    m = for_countries(mart, countries)
    g = m.groupBy("country").agg(F.count("station_id").alias("stations"))
    return g.orderBy(F.col("stations").desc(), F.col("country").asc_nulls_last()).limit(TOP_K)


def depleted_stations(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Large stations with the lowest share of free bikes.

    Kept: at least one bike and ``LARGE_STATION_SLOTS`` places; a NULL
    counter drops the row. Ordered by the rounded share, then capacity.
    """
    m = for_countries(mart, countries)
    total = F.col("free_bikes").cast("bigint") + F.col("empty_slots").cast("bigint")
    kept = m.filter((F.col("free_bikes") >= 1) & (total >= LARGE_STATION_SLOTS))
    out = kept.select(
        "network_station", "city", "free_bikes", "network_id", "station_id",
        total.alias("_total"),
        percent(F.col("free_bikes"), total, 1).alias("free_pct"),
    )
    top = out.orderBy(F.col("free_pct").asc(), F.col("_total").desc(),
                      F.col("network_id").asc(), F.col("station_id").asc()).limit(TOP_K)
    return top.select("network_station", "city", "free_bikes",
                      F.col("_total").try_cast("int").alias("total_slots"), "free_pct")


def international_operators(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Top companies by countries, then networks, they run systems in.

    The mart is first cut to one row per network (company and country are
    network attributes), which map-side aggregation does before any data
    moves, so a network with many stations costs no more than a small one.
    """
    m = for_countries(mart, countries)
    per_network = m.select("network_id", "country", "company").distinct()
    companies = per_network.select("network_id", "country", F.explode("company").alias("company"))
    g = companies.groupBy("company").agg(
        F.count_distinct("network_id").alias("networks"),
        F.count_distinct("country").alias("countries"),
    )
    return g.orderBy(F.col("countries").desc(), F.col("networks").desc(),
                     F.col("company").asc()).select("company", "networks", "countries").limit(TOP_K)


def station_grid(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Stations and free bikes per 0.1-degree cell and country, for a map."""
    m = for_countries(mart, countries).filter(mappable() & plausible_bikes())
    cells = m.select(grid_cell(F.col("station_latitude")).alias("latitude"),
                     grid_cell(F.col("station_longitude")).alias("longitude"),
                     "country", "station_id", "free_bikes")
    return cells.groupBy("latitude", "longitude", "country").agg(
        F.count("station_id").alias("stations"),
        F.sum("free_bikes").cast("bigint").alias("bikes"),
    )


def top_networks_in_country(mart: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Top networks by stations within the chosen countries."""
    return top_networks(mart, countries)


def country_coverage(mart: DataFrame) -> DataFrame:
    """The five headline cards for every country at once.

    Rows are first reduced to one per (country, network) — map-side, so a
    large network is collapsed before the shuffle — then to one per country,
    which avoids the row expansion of several distinct counts.
    """
    is_station = _is_station()
    per_network = mart.groupBy("country", "network_id").agg(
        F.max((~is_station).cast("int")).alias("is_marker"),
        F.count("station_id").alias("stations"),
        F.count_if(is_station & (F.col("station_name").isNull() | (F.col("station_name") == "")))
        .alias("unnamed"),
        F.count_if(is_station & F.col("free_bikes").isNull()).alias("no_bikes"),
    )
    g = per_network.groupBy("country").agg(
        F.count(F.lit(1)).alias("networks"),
        F.sum("is_marker").alias("markers"),
        F.sum("stations").alias("stations"),
        F.sum("unnamed").alias("unnamed"),
        F.sum("no_bikes").alias("no_bikes"),
    )
    return g.select(
        "country",
        F.col("networks").cast("bigint").alias("networks"),
        F.col("stations").cast("bigint").alias("stations"),
        percent(F.col("markers"), F.col("networks"), 1).alias("pct_no_stations"),
        percent(F.col("unnamed"), F.col("stations"), 2).alias("pct_unnamed"),
        percent(F.col("no_bikes"), F.col("stations"), 2).alias("pct_no_bikes"),
    )


# Binary logarithm of a sketch's registers: errors stay near 1%, and small sets are counted exactly.
SKETCH_BITS = 14


def approx_country_counts(mart: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Approximate distinct networks and exact stations per country, for live dashboards.

    A fixed-size sketch per country replaces the set of its networks, so no
    keys are shuffled. The mart holds every station once, so a count suffices.
    """
    networks = F.hll_sketch_estimate(F.hll_sketch_agg("network_id", F.lit(sketch_bits)))
    return mart.groupBy("country").agg(
        networks.cast("bigint").alias("networks"),
        F.count_if(_is_station()).cast("bigint").alias("stations"),
    )


CARDS = {
    "total_networks": total_networks,
    "total_stations": total_stations,
    "pct_networks_without_stations": pct_networks_without_stations,
    "pct_unnamed_stations": pct_unnamed_stations,
    "pct_missing_bikes": pct_missing_bikes,
    "free_bikes_and_docks": free_bikes_and_docks,
    "ebikes_by_country": ebikes_by_country,
    "payment_by_city": payment_by_city,
    "top_networks": top_networks,
    "top_countries": top_countries,
    "depleted_stations": depleted_stations,
    "international_operators": international_operators,
    "station_grid": station_grid,
}


def _totals(mart: DataFrame) -> DataFrame:
    """The rows of the six cards that are plain totals, from one scan, as ``card`` and ``row``.

    The mart is first reduced to one row per network, so that networks are counted without a distinct count.
    """
    is_station, plausible = _is_station(), plausible_bikes()
    per_network = mart.groupBy("network_id").agg(
        F.max((~is_station).cast("int")).alias("marker"),
        F.count("station_id").alias("stations"),
        F.count_if(is_station & (F.col("station_name").isNull() | (F.col("station_name") == ""))).alias("unnamed"),
        F.count_if(is_station & F.col("free_bikes").isNull()).alias("no_bikes"),
        F.sum(F.when(plausible, F.col("free_bikes"))).alias("free_bikes"),
        F.sum(F.when(plausible, F.col("empty_slots"))).alias("free_docks"),
    )
    summed = ["marker", "stations", "unnamed", "no_bikes", "free_bikes", "free_docks"]
    totals = per_network.agg(F.count("network_id").alias("networks"), *(F.sum(name).alias(name) for name in summed))
    networks, stations = F.col("networks"), F.coalesce("stations", F.lit(0))
    rows = [
        ("total_networks", networks.alias("networks")),
        ("total_stations", stations.alias("stations")),
        ("pct_networks_without_stations", percent(F.col("marker"), networks, 1).alias("pct")),
        ("pct_unnamed_stations", percent(F.col("unnamed"), stations, 2).alias("pct")),
        ("pct_missing_bikes", percent(F.col("no_bikes"), stations, 2).alias("pct")),
        *(("free_bikes_and_docks", F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")))
          for name in ("free_bikes", "free_docks")),
    ]
    as_json = [F.struct(F.lit(card).alias("card"), F.to_json(row if card == "free_bikes_and_docks" else F.struct(row)).alias("row"))
               for card, row in rows]
    return totals.select(F.inline(F.array(*as_json)))


TOTALS = {"total_networks", "total_stations", "pct_networks_without_stations", "pct_unnamed_stations",
          "pct_missing_bikes", "free_bikes_and_docks"}


def dashboard(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """All thirteen cards in one job, one row per card row as JSON.

    One scan serves the cards that are plain totals. Each of the others reads only its own few
    columns of the mart, with the country filter pushed into the scan, so nothing as large as the
    mart is held in memory.
    """
    m = for_countries(mart, countries)
    out = _totals(m)
    for name, card in CARDS.items():
        if name not in TOTALS:
            rows = card(m)
            out = out.unionByName(rows.select(F.lit(name).alias("card"), F.to_json(F.struct(*rows.columns)).alias("row")))
    return out


__all__ = [*CARDS, "approx_country_counts", "capacity_by_city", "country_coverage", "dashboard",
           "for_countries", "mappable", "plausible_bikes", "top_networks_in_country"]


def capacity_by_city(mart: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Per country and city: stations, places and the share of places holding a bike.

    Places are free bikes plus free docks of stations reporting both
    counters with a plausible bike count; the share is rounded to one
    decimal. No limit: one row per city with at least one station.
    """
    m = for_countries(mart, countries).filter(F.col("station_id").isNotNull())
    counted = (F.col("free_bikes").isNotNull() & F.col("empty_slots").isNotNull()
               & (F.col("free_bikes") < OUTLIER_BIKES))
    places = F.when(counted, F.col("free_bikes").cast("bigint") + F.col("empty_slots"))
    bikes = F.when(counted, F.col("free_bikes").cast("bigint"))
    g = m.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(places).alias("places"),
        F.sum(bikes).alias("bikes"),
    )
    return g.select("country", "city", "stations", "places",
                    percent(F.col("bikes"), F.col("places"), 1).alias("bike_pct"))
