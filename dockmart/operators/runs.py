"""Comparisons over time: how fresh a run's stations are, and what changed since the run before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockmart.functions.parsing import json_field_text, parse_timestamp
from dockmart.operators.dashboard import OUTLIER_BIKES
from dockmart.operators.diagnostics import collector_of


def station_freshness(stations: DataFrame, network_dumps: DataFrame) -> DataFrame:
    """Per run and network, how old the stations' ``last_updated`` was when the run fetched them.

    ``stations`` has one row per run and station key. Ages are in seconds, negative if a station was
    updated after the run began, and NULL without a value that parses or without the run's directory.
    """
    fetched = network_dumps.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    updated = parse_timestamp(json_field_text(F.col("extra"), "last_updated"))
    ages = stations.join(fetched, "run_id", "left").select(
        "run_id", "network_id", ((F.unix_micros("fetched_at") - F.unix_micros(updated)) / 1e6).alias("age"))
    return ages.groupBy("run_id", "network_id").agg(
        F.count(F.lit(1)).alias("stations"), F.count("age").alias("dated"), F.min("age").alias("newest_age"),
        F.median("age").alias("median_age"), F.max("age").alias("oldest_age"))


def _with_following(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each row under its own run (``now``) and under the run that is compared with it (not ``now``)."""
    own = df.join(pairs.select("run_id"), "run_id").withColumn("now", F.lit(True))
    following = pairs.select(F.col("previous_run").alias("run_id"), F.col("run_id").alias("later"))
    before = df.join(following, "run_id").drop("run_id").withColumnRenamed("later", "run_id")
    return own.unionByName(before.withColumn("now", F.lit(False)))


def snapshot_comparison(network_dumps: DataFrame, directory_records: DataFrame,
                        file_report: DataFrame, stations: DataFrame) -> DataFrame:
    """Each run against the previous run of its collector, per network.

    Tells whether the directories list the network, how many stations it had, appeared and gone, and
    its bikes, implausible counts left out. Station numbers are NULL for a run without a readable
    file of the network. Stations are matched by key before networks are summed up, so a very large
    network is split over all tasks.
    """
    before = Window.partitionBy(collector_of(F.col("run_id"))).orderBy("run_id")
    pairs = (network_dumps.select("run_id").distinct()
             .withColumn("previous_run", F.lag("run_id").over(before)).where("previous_run is not null"))
    by_network, now = ["run_id", "network_id"], F.col("now")

    ids = directory_records.where("id is not null").select("run_id", F.col("id").alias("network_id"))
    listed = _with_following(ids, pairs).groupBy(*by_network).agg(
        F.max(~now).alias("listed_before"), F.max(now).alias("listed"))
    readable = file_report.where("status <> 'corrupt'").select(*by_network)
    known = _with_following(readable, pairs).groupBy(*by_network).agg(
        F.max(~now).alias("known_before"), F.max(now).alias("known"))

    bikes = F.when(F.col("bikes") < OUTLIER_BIKES, F.col("bikes")).cast("bigint").alias("bikes")
    matched = (_with_following(stations.select(*by_network, "station_id", bikes), pairs)
               .groupBy(*by_network, "station_id").agg(
                   F.max(~now).alias("was"), F.max(now).alias("is"),
                   F.max(F.when(~now, F.col("bikes"))).alias("bikes_before"), F.max(F.when(now, F.col("bikes"))).alias("bikes")))
    sums = matched.groupBy(*by_network).agg(
        F.count_if("was").alias("stations_before"), F.count_if("is").alias("stations"),
        F.count_if(F.col("is") & ~F.col("was")).alias("appeared"), F.count_if(F.col("was") & ~F.col("is")).alias("gone"),
        F.sum("bikes_before").alias("bikes_before"), F.sum("bikes").alias("bikes"))

    def number(name: str, *needs: str):
        readable = F.lit(True)
        for need in needs:
            readable &= F.coalesce(need, F.lit(False))
        return F.when(readable, F.coalesce(name, F.lit(0))).alias(name)

    return (listed.join(known, by_network, "full").join(sums, by_network, "left").join(pairs, "run_id").select(
        *by_network, "previous_run",
        *(F.coalesce(name, F.lit(False)).alias(name) for name in ("listed_before", "listed")),
        number("stations_before", "known_before"), number("stations", "known"),
        number("appeared", "known_before", "known"), number("gone", "known_before", "known"), "bikes_before", "bikes"))
