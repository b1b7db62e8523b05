"""Walkable areas: stations of all networks grouped by density, through chains of nearby stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockmart.operators.nearby import CUBE, EARTH_RADIUS, distance, placed_stations, with_cube, with_cubes_around
from dockmart.session import written


def lowest_reachable(links: DataFrame) -> DataFrame:
    """Every linked node with the lowest one that a chain of links reaches: ``node``, ``lowest``.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered. Each round hangs the higher
    neighbours of every node on its lowest one, then the lower ones; the rounds needed grow with
    the logarithm of the longest chain, and no step gathers the links of a node in one task.
    """
    def hung(sides: DataFrame) -> DataFrame:
        """Each neighbour ``b`` of ``a`` linked with the lowest node around ``a``, itself included."""
        least = sides.groupBy("a").agg(F.min("b").alias("lowest")).select("a", F.least("a", "lowest").alias("lowest"))
        return sides.join(least, "a")

    def state(found: DataFrame) -> tuple:
        return tuple(found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        higher = written(hung(both).where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct(), "links")
        lower = hung(higher)
        stars = written(lower.select(F.col("b").alias("a"), F.col("lowest").alias("b"))
                        .union(lower.select("a", F.col("lowest").alias("b"))).where("a <> b").distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("lowest"))


def _metres() -> Column:
    """Whole metres between the two places of a pair."""
    return F.round(distance("lat_a", "lon_a", "lat_b", "lon_b")).cast("int")


def _near_groups(places: DataFrame, within: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of groups that have places, one of each, at most ``within`` metres apart."""
    a = with_cube(places.select(F.col("group").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a")), "lat_a", "lon_a", within + 1.0)
    b = with_cubes_around(places.select(F.col("group").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b")), "lat_b", "lon_b", within + 1.0)
    return a.join(b, CUBE).where((F.col("a") < F.col("b")) & (_metres() <= within)).select("a", "b").distinct()


def _chained(cores: DataFrame, within: int, cell_edge: float) -> DataFrame:
    """The cells of cores, each with the lowest ``group`` that a chain of neighbouring cores reaches.

    A few cores of every cell link most cells that belong together. All cores are compared only
    where cells that are still apart lie so near that others of their cores could be neighbours.
    """
    few = with_cube(cores.select("cell", "lat", "lon"), "lat", "lon", cell_edge / 4).dropDuplicates(["cell", *CUBE]).drop(*CUBE)
    few = written(few.withColumn("group", F.col("cell")), "cores")
    chains = lowest_reachable(_near_groups(few, within))
    cells = few.dropDuplicates(["cell"]).drop("group").join(chains, F.col("cell") == F.col("node"), "left")
    cells = written(cells.select("cell", "lat", "lon", F.coalesce("lowest", "cell").alias("group")), "cells")

    reach = within + 2 * 3 ** 0.5 * cell_edge + 1
    one = with_cube(cells, "lat", "lon", reach)
    others = with_cubes_around(cells.select("lat", "lon", F.col("group").alias("other")), "lat", "lon", reach).select("other", *CUBE).distinct()
    apart = one.join(others, CUBE).where("group <> other").select("cell", "group").distinct()
    joined = lowest_reachable(_near_groups(cores.select("cell", "lat", "lon").join(apart, "cell"), within))
    return cells.join(joined, F.col("group") == F.col("node"), "left").select("cell", F.coalesce("lowest", "group").alias("group"))


def service_areas(mart: DataFrame, within: int = 500, neighbours: int = 3) -> DataFrame:
    """Group placed stations into areas in which one can walk from station to station.

    Stations are neighbours if they are at most ``within`` whole metres apart; one with enough
    neighbours is a core. Cores that a chain of neighbours connects are an area, named after its lowest
    core by network and station id. Other stations join the area of their nearest neighbouring core, of
    equally near ones that of the lowest; without one they are left out. ``networks`` counts the networks
    of the whole area. Stations at one point are one place, so a crowded point costs no more than another.

    Space is cut into cells so small that all stations of one are neighbours. In a cell with enough
    of them all are cores and belong together, so only stations in emptier cells count their neighbours.
    """
    # Adding zero turns -0.0 into 0.0, which is the same place.
    stations = placed_stations(mart).select(
        "network_id", "station_id", (F.col("station_latitude") + 0.0).alias("lat"), (F.col("station_longitude") + 0.0).alias("lon"))
    # The diagonal of a cell is a straight line through the globe that rounds to no more than the distance allowed.
    cell_edge = 2 * EARTH_RADIUS * math.sin((within + 0.4) / (2 * EARTH_RADIUS)) / 3 ** 0.5
    places = stations.groupBy("lat", "lon").agg(F.min(F.struct("network_id", "station_id")).alias("first"), F.count("*").alias("stations"))
    places = written(with_cube(places, "lat", "lon", cell_edge).withColumn("cell", F.struct(*CUBE)).drop(*CUBE), "places")
    crowded = places.groupBy("cell").agg(F.sum("stations").alias("near")).where(F.col("near") > neighbours).select("cell")

    a = with_cube(places.join(crowded, "cell", "left_anti").withColumnsRenamed({"lat": "lat_a", "lon": "lon_a"}), "lat_a", "lon_a", within + 1.0)
    b = with_cubes_around(places.select(F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), F.col("stations").alias("others")), "lat_b", "lon_b", within + 1.0)
    # Every place is also paired with itself.
    counted = a.join(b, CUBE).where(_metres() <= within).groupBy(*a.columns).agg(F.sum("others").alias("near"))
    columns = ["lat", "lon", "first", "cell", "core"]
    linked = written(places.join(crowded, "cell").withColumn("core", F.lit(True)).select(*columns).union(
        counted.where((F.col("near") > neighbours) | (F.col("near") > F.col("stations"))).select(
            F.col("lat_a").alias("lat"), F.col("lon_a").alias("lon"), "first", "cell", (F.col("near") > neighbours).alias("core"))), "linked")

    cores = linked.where("core").drop("core")
    cores = written(cores.join(_chained(cores, within, cell_edge), "cell").drop("cell"), "cores")
    a = with_cubes_around(linked.where("not core").select(F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a")), "lat_a", "lon_a", within + 1.0)
    b = with_cube(cores.withColumnsRenamed({"lat": "lat_b", "lon": "lon_b"}), "lat_b", "lon_b", within + 1.0)
    nearest = a.join(b, CUBE).where(_metres() <= within).groupBy("lat_a", "lon_a").agg(F.min(F.struct(_metres().alias("metres"), "first", "group")).alias("nearest"))
    placed = cores.select("lat", "lon", "group", F.lit(True).alias("core")).union(nearest.select("lat_a", "lon_a", "nearest.group", F.lit(False)))
    found = written(stations.join(placed, ["lat", "lon"]).select("network_id", "station_id", "group", "core"), "areas")
    names = cores.groupBy("group").agg(F.min("first").alias("area"))
    networks = found.select("group", "network_id").distinct().groupBy("group").agg(F.count("*").alias("networks"))
    return found.join(names.join(networks, "group"), "group").select(
        "network_id", "station_id", F.col("area.network_id").alias("area_network"), F.col("area.station_id").alias("area_station"),
        "core", "networks")
