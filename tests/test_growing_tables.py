"""Loading, refreshing and judging runs one by one costs what the run brings, not what the tables hold."""

from __future__ import annotations

from pyspark.sql import functions as F
from dockmart.operators.keyed import RUN
from dockmart.schemas import STATIONS_SCHEMA
from dockmart.sources import stores
from dockmart.sources.stores import KeyedTables, MartStore

STORED = "run_id long, network_id string, station_id string, bikes int"


def station(key, name, run=None, network="n"):
    return (network, key, name, 1.0, 1.0, None, 1, 1, None, run, None if run is None else "stations_n.json", None if run is None else 0)


def test_added_rows_are_written_alone_and_win_by_run(spark, tmp_path, monkeypatch):
    keyed = KeyedTables(spark, str(tmp_path / "k"))
    keyed.seed(None, spark.createDataFrame([station(f"s{k}", "old")[:9] for k in range(5)], STATIONS_SCHEMA))
    table = keyed.stations

    def add(*rows):
        table.add(spark.createDataFrame(rows, stores.STATIONS_STORED), {1: 1})
        return {r.station_id: (r.name, r[RUN]) for r in table.read().collect()}

    assert add(station("s1", "late", 3))["s1"] == ("late", 3)
    assert spark.read.parquet(f"{table.location}/{table.folders()[-1]}/rows").count() == 1
    now = add(station("s1", "early", 2), station("s9", "new", 2))
    assert now == {"s0": ("old", None), "s1": ("late", 3), "s2": ("old", None), "s3": ("old", None), "s4": ("old", None), "s9": ("new", 2)}
    assert len(table.folders()) == 3 and table.version() == 2 and table.runs() == {1: 1}
    monkeypatch.setattr(stores, "MOST_FOLDERS", 3)
    assert add(station("s0", "last", 4)) == now | {"s0": ("last", 4)}
    assert len(table.folders()) == 2


def test_staged_part_replaces_only_its_networks(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))

    def mart(*rows):
        empty = {f.name: F.lit(None).cast(f.dataType) for f in stores.MART_SCHEMA if f.name not in ("network_id", "station_id")}
        return spark.createDataFrame(rows, "network_id string, station_id string").withColumns(empty)

    store.publish(store.stage(mart(("a", "1"), ("a", "2"), ("b", "1"))))
    version = store.stage(mart(("a", "3"), ("c", None)), whole=False)
    assert {(r.network_id, r.station_id) for r in store.read_live().collect()} == {("a", "1"), ("a", "2"), ("b", "1")}
    assert store.publish(version) == (version, 3)
    assert {(r.network_id, r.station_id) for r in store.read_live().collect()} == {("a", "3"), ("b", "1"), ("c", None)}
