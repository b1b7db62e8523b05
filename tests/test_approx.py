"""Approximate per-country counts stay within 5% of the exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dockmart import jobs
from dockmart.operators.mart import build_mart


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_counts_within_tolerance(spark, request, tables):
    d = request.getfixturevalue(tables)
    mart = build_mart(spark.read.parquet(f"{d}/networks.parquet"), spark.read.parquet(f"{d}/stations.parquet"))
    exact = {r.country: (r.networks, r.stations) for r in mart.groupBy("country").agg(
        F.count_distinct("network_id").alias("networks"),
        F.count_distinct(F.when(F.col("station_id").isNotNull(),
                                F.struct("network_id", "station_id"))).alias("stations")).collect()}
    approx = {r.country: (r.networks, r.stations) for r in jobs.approx_country_counts(spark, d).collect()}
    assert set(approx) == set(exact)
    for country, (n, s) in exact.items():
        an, ast = approx[country]
        assert abs(an - n) <= math.ceil(0.05 * n)
        assert abs(ast - s) <= math.ceil(0.05 * s)
