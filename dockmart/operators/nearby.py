"""Searches by distance on a sphere, through grid cells instead of comparing all pairs.

Points are placed in space, not on a flat map, and space is cut into cubes. Whatever lies within
one cube edge of a point is in its own cube or one of the 26 around it, at the poles and the date line too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockmart.operators.dashboard import OUTLIER_BIKES
from dockmart.operators.mart import parse_networks
from dockmart.session import written

EARTH_RADIUS = 6_371_008.8
#: Distances that differ by less than this, in metres, count as equal.
TIE = 0.001
#: Cube edges of the successive searches for the nearest station; the last one spans the globe.
SEARCH_EDGES = tuple(500.0 * 4 ** k for k in range(9))
CUBE = ["cube_x", "cube_y", "cube_z"]


def is_placed(latitude: Column, longitude: Column) -> Column:
    """A position on the globe other than (0, 0), which feeds send for unknown."""
    return latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    a, b = F.radians(F.col(lat_a)), F.radians(F.col(lat_b))
    across = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    up = F.sin((b - a) / 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), up * up + F.cos(a) * F.cos(b) * across * across)))


def with_cube(points: DataFrame, latitude: str, longitude: str, edge: float | Column) -> DataFrame:
    """Add the cube that holds each point, as three numbers."""
    lat, lon = F.radians(F.col(latitude)), F.radians(F.col(longitude))
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.select("*", *(F.floor(EARTH_RADIUS * x / edge).alias(name) for x, name in zip(place, CUBE, strict=True)))


def with_cubes_around(points: DataFrame, latitude: str, longitude: str, edge: float) -> DataFrame:
    """Each point once for every cube in which another within ``edge`` of it can lie."""
    around = points
    for name in CUBE:
        step = F.explode(F.array(*map(F.lit, (-1, 0, 1))))
        around = around.withColumn(f"step_{name}", step)
    around = with_cube(around, latitude, longitude, edge)
    around = around.select(*points.columns, *((F.col(name) + F.col(f"step_{name}")).alias(name) for name in CUBE))
    # A cube that the globe's surface crosses has its centre within half a diagonal of it; the others hold no points.
    centre = F.sqrt(sum((F.col(name) + 0.5) * (F.col(name) + 0.5) for name in CUBE))
    return around.where(F.abs(centre - EARTH_RADIUS / edge) < 0.87)


def placed_stations(mart: DataFrame) -> DataFrame:
    """The mart's stations whose position is known, without marker rows."""
    return mart.where(F.col("station_id").isNotNull() & is_placed(F.col("station_latitude"), F.col("station_longitude")))


def nearest_bikes(mart: DataFrame) -> DataFrame:
    """For every placed station without bikes, the nearest one of its network that has some to rent.

    Alternatives have 1 to 999 free bikes, since more is a depot, and don't refuse to rent. The search
    starts in cubes of 500 m and goes on in larger ones only for stations where nothing was near
    enough to rule out a closer one beyond. Stations at one point are one place on either side, so a
    crowded point costs no more than another. All three results are NULL if the network has no alternative.
    """
    stations = placed_stations(mart).select(
        "network_id", "station_id", "free_bikes", "renting",
        (F.col("station_latitude") + 0.0).alias("lat"), (F.col("station_longitude") + 0.0).alias("lon"))
    empty = stations.where("free_bikes = 0")
    with_bikes = stations.where(F.col("free_bikes").between(1, OUTLIER_BIKES - 1) & F.coalesce("renting", F.lit(True)))
    choices = written(with_bikes.groupBy("network_id", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon")).agg(
        F.min(F.struct("station_id", "free_bikes")).alias("choice")), "nearby")
    place = ["network_id", "lat", "lon"]
    waiting = written(empty.select(*place).distinct().join(choices.select("network_id").distinct(), "network_id", "left_semi"), "nearby")

    found = []
    for edge in SEARCH_EDGES:
        pairs = with_cubes_around(waiting, "lat", "lon", edge).join(with_cube(choices, "to_lat", "to_lon", edge), ["network_id", *CUBE])
        pairs = pairs.select(*place, "choice", distance("lat", "lon", "to_lat", "to_lon").alias("distance_m"))
        least = F.min("distance_m").over(Window.partitionBy(*place))
        # An edge is a straight line through the globe, never longer than the way along its surface.
        sure = 2 * EARTH_RADIUS * F.sin(F.least(F.col("least") + TIE, F.lit(EARTH_RADIUS * 3.14159)) / (2 * EARTH_RADIUS)) <= edge
        nearest = pairs.withColumn("least", least).where((F.col("distance_m") < F.col("least") + TIE) & sure)
        found.append(written(nearest.groupBy(*place).agg(F.min("choice").alias("choice"), F.min("least").alias("distance_m")), "nearby"))
        waiting = written(waiting.join(found[-1], place, "left_anti"), "nearby")
        if waiting.isEmpty():
            break
    nearest = reduce(DataFrame.unionByName, found)
    return empty.join(nearest, place, "left").select(
        "network_id", "station_id", F.col("choice.station_id").alias("nearest_id"), "distance_m",
        F.col("choice.free_bikes").alias("nearest_bikes"))


def duplicate_networks(networks: DataFrame, within: int = 10_000) -> DataFrame:
    """Pairs of networks at most ``within`` metres apart whose names nearly agree: probably one system under two ids.

    Names agree if a fifth of the longer one's characters, or fewer, must be changed; case doesn't matter.
    """
    named = parse_networks(networks).select("id", F.lower("name").alias("name"), "latitude", "longitude").where(
        (F.col("name") != "") & is_placed(F.col("latitude"), F.col("longitude")))
    edge = within + 1.0
    a = with_cubes_around(named.select(*(F.col(x).alias(f"{x}_a") for x in named.columns)), "latitude_a", "longitude_a", edge)
    b = with_cube(named.select(*(F.col(x).alias(f"{x}_b") for x in named.columns)), "latitude_b", "longitude_b", edge)
    longer = F.greatest(F.length("name_a"), F.length("name_b"))
    pairs = a.join(b, CUBE).where((F.col("id_a") < F.col("id_b")) & (F.abs(F.length("name_a") - F.length("name_b")) * 5 <= longer))
    return pairs.select(
        "id_a", "id_b", F.round(distance("latitude_a", "longitude_a", "latitude_b", "longitude_b")).cast("bigint").alias("distance_m"),
        F.levenshtein("name_a", "name_b").alias("edits"), longer.alias("longer")).where(
        (F.col("distance_m") <= within) & (F.col("edits") * 5 <= F.col("longer"))).drop("longer")
