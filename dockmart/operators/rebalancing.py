"""Which bikes a crew should move from crowded stations to nearly empty ones of the same network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockmart.operators.dashboard import OUTLIER_BIKES
from dockmart.operators.nearby import CUBE, distance, placed_stations, with_cube, with_cubes_around
from dockmart.session import written

FROM, TO = ["network_id", "from_id"], ["network_id", "to_id"]
#: Distances in metres up to which trips may be searched; the last one spans the globe.
DISTANCES = [2 ** k for k in range(26)]
#: Trips that one search may compare: in all, or for each station if that is more.
TRIPS, STATION_TRIPS = 100_000, 4


def _next_distance(givers: DataFrame, takers: DataFrame, distances: list[int]) -> int:
    """The longest distance within which few enough trips are possible, judged by the stations in cubes of that size."""
    points = givers.select("network_id", "lat", "lon", F.lit(1).alias("gives"), F.lit(0).alias("takes")).union(
        takers.select("network_id", "to_lat", "to_lon", F.lit(0), F.lit(1)))
    sized = points.withColumn("edge", F.explode(F.array(*map(F.lit, distances))))
    cubes = with_cube(sized, "lat", "lon", F.col("edge")).groupBy("network_id", "edge", *CUBE).agg(
        F.sum("gives").alias("gives"), F.sum("takes").alias("takes"))
    sizes = cubes.groupBy("edge").agg(F.sum(F.col("gives").cast("double") * F.col("takes")).alias("trips"), F.sum(F.col("gives") + F.col("takes")).alias("stations"))
    return max((row.edge for row in sizes.collect() if row.trips <= max(TRIPS, STATION_TRIPS * row.stations)), default=distances[0])


def _next_moves(pairs: DataFrame) -> DataFrame:
    """Choose all trips that no shorter trip of either station can get in the way of.

    Such a pair comes first among the pairs of both its stations, so a crew that takes the shortest
    trip of all, one after another, would choose it too, with the same bikes. ``bikes`` is NULL for the other
    pairs; ``spare`` and ``need`` are what is left after the moves.
    """
    trip = F.struct("distance_m", "from_id", "to_id")
    by_from, by_to = Window.partitionBy(*FROM), Window.partitionBy(*TO)
    first = pairs.withColumn("first", trip == F.min(trip).over(by_from))
    chosen = first.withColumn("first", F.col("first") & (trip == F.min(trip).over(by_to)))
    moved = chosen.withColumn("bikes", F.when(F.col("first"), F.least("spare", "need"))).drop("first")
    received = moved.withColumn("need", F.col("need") - F.coalesce(F.max("bikes").over(by_to), F.lit(0)))
    return received.withColumn("spare", F.col("spare") - F.coalesce(F.max("bikes").over(by_from), F.lit(0)))


def _left(stations: DataFrame, moves: DataFrame, key: list[str], count: str) -> DataFrame:
    """Stations that still have bikes to spare or to receive after the moves."""
    moved = moves.groupBy(*key).agg(F.sum("bikes").alias("moved"))
    left = stations.join(moved, key, "left").withColumn(count, F.col(count) - F.coalesce("moved", F.lit(0)))
    return written(left.where(F.col(count) > 0).drop("moved"), "rebalancing")


def _of_common_networks(givers: DataFrame, takers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both without the stations of networks in which one side is missing."""
    return (givers.join(takers.select("network_id").distinct(), "network_id", "left_semi"),
            takers.join(givers.select("network_id").distinct(), "network_id", "left_semi"))


def rebalancing_plan(mart: DataFrame) -> DataFrame:
    """Moves of bikes within each network, as if the shortest possible trip was chosen again and again.

    A station lacks what it has less than a quarter of its places, and spares what it has above three
    quarters. Trips of equal length go by the station ids. Only placed stations that report both
    counters, none negative and the bikes below the outlier bound, take part. The search goes from short
    distances to long ones: once no trip of a length is left, most stations are done, so longer
    trips are worked out for few. The denser the stations, the shorter the first distances, so the trips
    compared at a time grow with the stations and not with their pairs. Within one search, each step makes
    all moves that can't affect each other.
    """
    places = F.col("free_bikes").cast("bigint") + F.col("empty_slots")
    stations = written(placed_stations(mart).where(F.col("free_bikes").between(0, OUTLIER_BIKES - 1) & (F.col("empty_slots") >= 0)).select(
        "network_id", "station_id", F.col("station_latitude").alias("lat"), F.col("station_longitude").alias("lon"),
        (F.floor(places / 4) - F.col("free_bikes")).alias("need"), (F.col("free_bikes") - F.ceil(places * 3 / 4)).alias("spare")), "rebalancing")
    givers = stations.where("spare > 0").select("network_id", F.col("station_id").alias("from_id"), "lat", "lon", "spare")
    takers = stations.where("need > 0").select("network_id", F.col("station_id").alias("to_id"), F.col("lat").alias("to_lat"),
                                               F.col("lon").alias("to_lon"), "need")
    givers, takers = _of_common_networks(givers, takers)
    plan, distances = [], DISTANCES
    while distances:
        edge = _next_distance(givers, takers, distances)
        distances = [longer for longer in distances if longer > edge]
        # One metre more, since a distance is rounded before it is compared.
        near = with_cubes_around(givers, "lat", "lon", edge + 1).join(with_cube(takers, "to_lat", "to_lon", edge + 1), ["network_id", *CUBE])
        trips = near.select(*FROM, "to_id", F.round(distance("lat", "lon", "to_lat", "to_lon")).cast("bigint").alias("distance_m"), "spare", "need")
        pairs = written(trips.where(F.col("distance_m") <= edge), "rebalancing")
        moves = []
        while not pairs.isEmpty():
            step = written(_next_moves(pairs), "rebalancing")
            moves.append(step.where("bikes is not null").select(*FROM, "to_id", "distance_m", F.col("bikes").cast("int").alias("bikes")))
            pairs = step.where("spare > 0 and need > 0").drop("bikes")
        if moves:
            plan += moves
            done = reduce(DataFrame.unionByName, moves)
            givers, takers = _of_common_networks(_left(givers, done, FROM, "spare"), _left(takers, done, TO, "need"))
        if givers.isEmpty():
            break
    return reduce(DataFrame.unionByName, plan) if plan else trips.select(*FROM, "to_id", "distance_m", F.lit(0).alias("bikes")).limit(0)
