"""The whole dashboard against its cards, each computed by itself."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from dockmart import jobs
from dockmart.operators import dashboard as cards
from dockmart.session import written


@pytest.mark.parametrize("countries", [None, ["FR", "DE"], ["nowhere"]])
def test_dashboard_has_the_rows_of_every_card(spark, odd, countries):
    mart = written(jobs.build_mart(spark, odd), "dashboard-test")
    found = sorted((row.card, row.row) for row in cards.dashboard(mart, countries).collect())
    want = []
    for name, card in cards.CARDS.items():
        rows = card(mart, countries)
        want += [(name, row.row) for row in rows.select(F.to_json(F.struct(*rows.columns)).alias("row")).collect()]
    assert found == sorted(want)
    assert all(isinstance(json.loads(row), dict) for _, row in found)
