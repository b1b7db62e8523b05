"""Small hand-built inputs for the parsing, keying, loading and card rules.

All station, network and file contents below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockmart.functions import parse_flag, parse_timestamp, shortest_float_text
from dockmart.operators import dashboard as cards
from dockmart.operators import keyed as keyops
from dockmart.operators import runs
from dockmart.operators.mart import build_mart
from dockmart.plans import refresh
from dockmart.schemas import MART_SCHEMA, NETWORKS_SCHEMA, STATIONS_SCHEMA
from dockmart.sources import landed
from dockmart.sources.stores import (
    KeyedTables,
    MartStore,
    read_mart_by_country,
    read_mart_declared,
    write_mart_by_country,
)

NET_DUMPS = "run_id bigint, fetched_at timestamp, file_name string, body string"
STA_DUMPS = "run_id bigint, file_name string, landed_at timestamp, body string"
T0 = dt.datetime(2026, 12, 1)


def station_dumps(spark, files, run_id=20261201000):
    rows = [(run_id, name, T0, body) for name, body in files]
    return spark.createDataFrame(rows, STA_DUMPS)


def stations_body(*records) -> str:
    return json.dumps({"stations": list(records)})


def net(spark, rows):
    """Stored networks from (id, name, country, company_json) tuples."""
    data = []
    for nid, name, country, company in rows:
        loc = json.dumps({"latitude": 1.0, "longitude": 2.0, "city": " City ", "country": country})
        data.append((nid, name, loc, None, company, "sys", None, None, None, None, None, None))
    return spark.createDataFrame(data, NETWORKS_SCHEMA)


def sta(spark, rows):
    """Stored stations from (network_id, station_id, name, lat, lon, ts, bikes, free, extra) tuples."""
    return spark.createDataFrame(rows, STATIONS_SCHEMA)


# ---------------------------------------------------------------- parsers


@pytest.mark.parametrize("text,expected", [
    (" tRuE", True), ("1  ", True), ("FALSE", False), ("  0", False),
    ("closed", None), ("10", None), ("true false", None), ("\t1", None), ("   ", None), (None, None),
])
def test_parse_flag(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_flag(F.col("v"))).first()[0] is expected


@pytest.mark.parametrize("text,expected", [
    ("2026-12-01T06:15:00Z", "2026-12-01 06:15:00.000000"),
    ("2026-12-01 06:15:00.25-03:30", "2026-12-01 09:45:00.250000"),
    ("  2026-12-01T06:15:00+00:00Z ", "2026-12-01 06:15:00.000000"),
    ("2024-02-29T23:59:59", "2024-02-29 23:59:59.000000"), ("2026-02-29T00:00:00", None),
    ("01/12/2026 06:15:00", "2026-12-01 06:15:00.000000"), ("1/12/2026 06:15:00", None), ("12/13/2026 06:15:00", None),
    ("0", "1970-01-01 00:00:00.000000"), ("99999999999", "5138-11-16 09:46:39.000000"),
    ("100000000000", "1973-03-03 09:46:40.000000"), ("0000000000001700000000", "2023-11-14 22:13:20.000000"),
    ("9999999999999999999999", None), ("-5", None), ("1e9", None), ("06:15:00", None), ("0000-01-01T00:00:00Z", None),
    ("2026-12-01T06:15:00Z\n", None), ("1700000000\n", None), ("soon", None), ("", None), (None, None),
])
def test_parse_timestamp(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(F.date_format(parse_timestamp(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert got == expected


def test_parse_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("15/04/2025 10:00:00",), ("2025-05-12T13:30:36",)], "v string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_timestamp(parse_timestamp(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1744711200, 1747056636]


def test_shortest_float_text_matches_python(spark):
    values = [1.0, 2.0, 0.0005, 0.00005, 40.3717, -3.8047, 123.0, 1e-10, 12345678.9, 0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


# ---------------------------------------------------------------- files and keys


def keyed_records(spark, files):
    return refresh.keyed_station_records(station_dumps(spark, files), strict_coordinates=False)


def test_key_is_stable_and_changes_with_network_and_name(spark):
    files = [("stations_net.json", stations_body({"name": "A", "latitude": 1.0, "longitude": 2.0},
                                                {"name": "B", "latitude": 1.0, "longitude": 2.0})),
             ("stations_other.json", stations_body({"name": "A", "latitude": 1.0, "longitude": 2.0}))]
    keys = {(r.network_id, r.name): r.station_id for r in keyed_records(spark, files).collect()}
    expected = hashlib.md5(b"net|A|1.0|2.0").hexdigest()
    assert keys[("net", "A")] == expected
    assert len(expected) == 32 and keys[("net", "B")] != expected and keys[("other", "A")] != expected


def test_native_id_wins_and_int_coordinates_equal_floats(spark):
    files = [("stations_net.json", stations_body(
        {"id": "dock-17", "name": "A", "latitude": 1.0, "longitude": 2.0},
        {"name": "A", "latitude": 1, "longitude": 2},
        {"id": 7, "name": "C"}))]
    rows = keyed_records(spark, files).orderBy("position").collect()
    assert rows[0].station_id == "dock-17"
    assert rows[1].station_id == hashlib.md5(b"net|A|1.0|2.0").hexdigest()
    assert rows[2].station_id == "7"


def test_key_text_for_missing_name_and_tiny_coordinates(spark):
    files = [("stations_net.json", stations_body({"latitude": 0.0005, "longitude": 0.00005}))]
    row = keyed_records(spark, files).first()
    assert row.station_id == hashlib.md5(b"net|None|0.0005|5e-05").hexdigest()


def test_file_scan_rules(spark):
    files = [
        ("stations_alpha.json", stations_body({"name": "A", "bikes": 1})),
        ("stations_broken.json", '{"stations": [{"name": "B", "bik'),
        ("stations_empty.json", '{"stations": []}'),
        ("stations_nokey.json", "{}"),
        ("stations_null.json", '{"stations": null}'),
        ("stations_list.json", "[]"),
        ("stations_zero.json", ""),
        ("stations_blank.json", "   \n"),
        ("stations_quoted.json", "{'stations': [{'name': 'Q'}]}"),
        ("stations_a b+c.json", stations_body({"name": "S"})),
        ("stations_alpha.json.tmp", stations_body({"name": "T"})),
        ("README.txt", "collector output"),
    ]
    dumps = station_dumps(spark, files)
    report = {r.file_name: (r.network_id, r.status, r.records)
              for r in landed.station_file_report(dumps).collect()}
    assert report == {
        "stations_alpha.json": ("alpha", "ok", 1),
        "stations_broken.json": ("broken", "corrupt", 0),
        "stations_empty.json": ("empty", "empty", 0),
        "stations_nokey.json": ("nokey", "empty", 0),
        "stations_null.json": ("null", "empty", 0),
        "stations_list.json": ("list", "corrupt", 0),
        "stations_zero.json": ("zero", "corrupt", 0),
        "stations_blank.json": ("blank", "corrupt", 0),
        "stations_quoted.json": ("quoted", "corrupt", 0),
        "stations_a b+c.json": ("a b+c", "ok", 1),
    }
    scanned = landed.scan_station_files(dumps).collect()
    assert sorted((r.network_id, r.name) for r in scanned) == [("a b+c", "S"), ("alpha", "A")]


def test_counter_aliases_keep_zero(spark):
    files = [("stations_x.json", stations_body(
        {"name": "A", "free_bikes": 7, "empty_slots": 4},
        {"name": "B", "bikes": 0, "free": 2, "free_bikes": 9, "empty_slots": 9},
        {"name": "C", "bikes": None, "free_bikes": 3},
        {"name": "D", "bikes": 1.5, "free_bikes": 4, "free": "5", "empty_slots": 6},
        {"name": "E", "bikes": 3000000000, "free": -2}))]
    rows = landed.scan_station_files(station_dumps(spark, files)).orderBy("position").collect()
    assert [(r.bikes, r.free) for r in rows] == [(7, 4), (0, 2), (3, None), (None, None), (None, -2)]


def test_non_numeric_coordinate_fails_the_load(spark):
    files = [("stations_x.json", stations_body({"name": "A", "latitude": "north"}))]
    records = refresh.keyed_station_records(station_dumps(spark, files), strict_coordinates=True)
    with pytest.raises(Exception, match="non-numeric latitude"):
        records.collect()


def test_bad_directory_fails_naming_its_run(spark):
    dumps = spark.createDataFrame([(20261201000, T0, "networks.json", '{"stations": []}')], NET_DUMPS)
    with pytest.raises(Exception, match="20261201000"):
        landed.scan_network_directory(dumps).collect()


def test_conform_keeps_bare_string_company_as_json(spark):
    body = json.dumps({"networks": [
        {"id": "n1", "name": " N ", "company": "Solo", "ebikes": "true", "extra_key": 1,
         "location": {"latitude": 1, "city": "C"}},
        {"name": "no id"},
        {"id": "", "name": "empty id"},
    ]})
    dumps = spark.createDataFrame([(20261201000, T0, "networks.json", body)], NET_DUMPS)
    rows = refresh.conformed_networks(dumps).orderBy("position").collect()
    assert [r.id for r in rows] == ["n1", ""]
    first = rows[0]
    assert json.loads(first.company) == "Solo" and first.name == " N " and first.ebikes is None
    assert json.loads(first.location) == {"latitude": 1, "city": "C"}


# ---------------------------------------------------------------- dedup and upsert


def test_first_record_wins_under_any_partitioning(spark):
    records = [{"id": "s1", "name": f"copy{i}", "bikes": i} for i in range(5)]
    files = [("stations_b.json", stations_body(*records)),
             ("stations_a.json", stations_body({"id": "s1", "name": "first"}))]
    keyed = keyed_records(spark, files)
    results = set()
    for n in (1, 3, 7):
        out = keyops.dedup_stations_first(keyed.repartition(n)).collect()
        results.add(tuple(sorted((r.network_id, r.station_id, r.name) for r in out)))
    assert results == {(("a", "s1", "first"), ("b", "s1", "copy0"))}


def test_upsert_replaces_nulls_inserts_and_keeps(spark):
    stored = sta(spark, [
        ("n", "s1", "One", 1.0, 1.0, "1747056454", 5, 5, '{"renting": 1}'),
        ("n", "s2", "Two", 1.0, 1.0, "1747056454", 6, 6, None),
    ])
    files = [("stations_n.json", stations_body(
        {"id": "s1", "name": "One", "bikes": 9, "free": None},
        {"id": "s3", "name": "Three", "bikes": 1}))]
    merged = keyops.merge_stations(stored, keyed_records(spark, files))
    got = {r.station_id: (r.name, r.bikes, r.free) for r in merged.collect()}
    assert got == {"s1": ("One", 9, None), "s2": ("Two", 6, 6), "s3": ("Three", 1, None)}


def test_later_run_wins_whatever_the_order_applied(spark, tmp_path):
    early = station_dumps(spark, [("stations_n.json", stations_body({"id": "s1", "name": "old"}))], 20261201000)
    late = station_dumps(spark, [("stations_n.json", stations_body({"id": "s1", "name": "new"}))], 20261202000)
    both = early.unionByName(late)
    nets = spark.createDataFrame([], NET_DUMPS)
    keyed = KeyedTables(spark, str(tmp_path / "k"))
    keyed.seed(spark.createDataFrame([], NETWORKS_SCHEMA), spark.createDataFrame([], STATIONS_SCHEMA))
    refresh.load_runs(keyed, nets, both, runs=[20261202000], report=False)
    refresh.load_runs(keyed, nets, both, runs=[20261201000], report=False)
    assert [r.name for r in keyed.read_stations().collect()] == ["new"]
    version = keyed.stations.version()
    refresh.load_runs(keyed, nets, both, report=False)
    assert keyed.stations.version() == version


def test_files_that_land_after_their_run_was_loaded(spark, tmp_path):
    first = station_dumps(spark, [("stations_a.json", stations_body({"id": "s1", "name": "A"}))])
    late = first.unionByName(station_dumps(spark, [("stations_b.json", stations_body({"id": "s2", "name": "B"}))]))
    nets = spark.createDataFrame([], NET_DUMPS)
    keyed = KeyedTables(spark, str(tmp_path / "k"))
    keyed.create_if_absent()
    refresh.load_runs(keyed, nets, first.limit(0), runs=[20261201000], report=False)  # nothing has landed yet
    for dumps, names in ((first, ["A"]), (late, ["A", "B"])):
        refresh.load_runs(keyed, nets, dumps, runs=[20261201000], report=False)
        assert sorted(r.name for r in keyed.read_stations().collect()) == names


@pytest.mark.parametrize("tail", ["x", "]", "}", ',"a":1', '{"stations": []}', "\n[]"])
def test_text_after_the_document_is_corrupt(spark, tail):
    body = stations_body({"id": "s1"})
    report = landed.station_file_report(station_dumps(spark, [("stations_a.json", body + " \n"), ("stations_b.json", body + tail)]))
    assert {r.network_id: r.status for r in report.collect()} == {"a": "ok", "b": "corrupt"}
    dumps = spark.createDataFrame([(1, T0, "networks.json", '{"networks": []}' + tail)], NET_DUMPS)
    with pytest.raises(Exception, match="is not a"):
        landed.scan_network_directory(dumps).collect()


@pytest.mark.parametrize("given", ["1d", "NaN", "1.5", True])
def test_coordinates_must_be_numbers(spark, given):
    dumps = station_dumps(spark, [("stations_a.json", stations_body({"id": "s1", "latitude": given, "longitude": 2}))])
    row = landed.scan_station_files(dumps).first()
    assert (row.latitude, row.longitude) == (None, 2.0)
    with pytest.raises(Exception, match="non-numeric latitude"):
        refresh.keyed_station_records(dumps).collect()


def test_restart_after_an_uncommitted_merge(spark, tmp_path):
    dumps = station_dumps(spark, [("stations_n.json", stations_body({"id": "s1", "name": "A"}))])
    nets = spark.createDataFrame([], NET_DUMPS)
    keyed = KeyedTables(spark, str(tmp_path / "k"))
    keyed.seed(spark.createDataFrame([], NETWORKS_SCHEMA), spark.createDataFrame([], STATIONS_SCHEMA))
    # A load stopped after writing its files but before committing them.
    half = keyops.merge_stations(keyed.read_stations(provenance=True), keyed_records(spark, [
        ("stations_n.json", stations_body({"id": "s1", "name": "partial"}))]))
    half.write.parquet(f"{keyed.stations.location}/stopped/rows")
    assert keyed.read_stations().count() == 0
    refresh.load_runs(keyed, nets, dumps, report=False)
    assert [r.name for r in keyed.read_stations().collect()] == ["A"]


# ---------------------------------------------------------------- mart, gate, publish


def small_tables(spark, renting_known='"1"', renting_orphan='"1"'):
    networks = net(spark, [("n1", " Net One ", "FR", '[" Co A ", "Co B"]'),
                           ("n2", "Net Two", "DE", '"Solo"'),
                           ("n3", "Lonely", "", None)])
    stations = sta(spark, [
        ("n1", "s1", " A ", 0.25, -0.04, "1747056454", 999, 21, f'{{"renting": {renting_known}, "slots": "12", "has_ebikes": 1, "ebikes": 0}}'),
        ("n1", "s2", "", 1.0, None, "2025-05-12T13:30:36Z", 1000, 5, '{"payment": [" creditcard ", "phone"]}'),
        ("n2", "s3", None, 0.0, None, None, None, -3, '{"has_ebikes": true}'),
        ("zz", "s4", "orphan", 1.0, 1.0, "x", 3, 3, f'{{"renting": {renting_orphan}}}'),
    ])
    return networks, stations


def test_mart_rows_fields_and_markers(spark):
    networks, stations = small_tables(spark)
    mart = {(r.network_id, r.station_id): r for r in build_mart(networks, stations).collect()}
    assert set(mart) == {("n1", "s1"), ("n1", "s2"), ("n2", "s3"), ("n3", None)}
    s1 = mart[("n1", "s1")]
    assert (s1.network_name, s1.city, s1.company, s1.companies_count) == ("Net One", "City", ["Co A", "Co B"], 2)
    assert (s1.slots, s1.has_ebikes, s1.ebikes, s1.renting, s1.network_station) == (None, None, 0, True, "Net One/A")
    assert mart[("n2", "s3")].company == [] and mart[("n2", "s3")].network_station == "Net Two"
    marker = mart[("n3", None)]
    assert marker.payment == [] and marker.network_station == "Lonely" and marker.country == ""
    assert mart[("n1", "s2")].payment == ["creditcard", "phone"]


def test_cards_on_edge_rows(spark):
    networks, stations = small_tables(spark)
    mart = build_mart(networks, stations).cache()
    totals = {r.metric: r.value for r in cards.free_bikes_and_docks(mart).collect()}
    assert totals == {"free_bikes": 999, "free_docks": 18}
    grid = {(r.latitude, r.longitude, r.country): (r.stations, r.bikes)
            for r in cards.station_grid(mart).collect()}
    assert grid == {(0.2, 0.0, "FR"): (1, 999)}
    ebikes = {r.country: (r.stations_with_ebikes, r.ebikes) for r in cards.ebikes_by_country(mart).collect()}
    assert ebikes["FR"] == (0, 0) and ebikes["DE"] == (1, None)
    none = ["XX"]
    assert cards.total_stations(mart, none).first().stations == 0
    assert cards.total_networks(mart, none).first().networks == 0
    assert cards.pct_unnamed_stations(mart, none).first().pct is None
    assert cards.top_countries(mart, none).count() == 0
    assert [r.value for r in cards.free_bikes_and_docks(mart, none).collect()] == [None, None]
    assert cards.pct_networks_without_stations(mart).first().pct == 33.3
    assert cards.pct_unnamed_stations(mart).first().pct == 66.67


def test_failed_gate_keeps_previous_live_mart(spark, tmp_path):
    networks, stations = small_tables(spark)
    store = MartStore(spark, str(tmp_path / "mart"))
    refresh.audit_and_publish(spark, networks, stations, build_mart(networks, stations), store,
                              str(tmp_path / "out"))
    live = store.live_version()
    bad_n, bad_s = small_tables(spark, '"yes"')
    checks = refresh.audit_and_publish(spark, bad_n, bad_s, build_mart(bad_n, bad_s), store,
                                       str(tmp_path / "out"), raise_on_failure=False)
    assert [r.check for r in checks.collect() if not r.passed] == ["renting"]
    assert store.live_version() == live
    assert store.read_live().count() == 4


def test_publish_same_version_twice(spark, tmp_path):
    networks, stations = small_tables(spark)
    store = MartStore(spark, str(tmp_path / "mart"))
    v = store.stage(build_mart(networks, stations))
    assert store.publish(v) == (v, 4)
    assert store.publish(v) == (v, 4)
    assert store.live_version() == v


def test_declared_schema_read_rejects_missing_column(spark, tmp_path):
    networks, stations = small_tables(spark)
    path = str(tmp_path / "bad")
    build_mart(networks, stations).drop("post_code").write.parquet(path)
    with pytest.raises(ValueError, match="post_code"):
        read_mart_declared(spark, path)


def test_mart_by_country_keeps_empty_and_null_apart(spark, tmp_path):
    networks, stations = small_tables(spark)
    extra = net(spark, [("n4", "No country", None, None)])
    mart = build_mart(networks.unionByName(extra), stations)
    path = str(tmp_path / "by_country")
    write_mart_by_country(mart, path)
    assert read_mart_by_country(spark, path, [""]).select("network_id").collect()[0][0] == "n3"
    assert read_mart_by_country(spark, path, ["FR"]).count() == 2
    assert read_mart_by_country(spark, path).count() == mart.count()
    plan = read_mart_by_country(spark, path, ["FR"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_FR" in plan


def test_plans_have_no_python_udf(spark):
    networks, stations = small_tables(spark)
    mart = build_mart(networks, stations)
    for df in [mart, cards.country_coverage(mart), cards.station_grid(mart)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_mart_schema_is_declared(spark):
    networks, stations = small_tables(spark)
    mart = build_mart(networks, stations)
    assert [(f.name, f.dataType) for f in mart.schema.fields] == \
        [(f.name, f.dataType) for f in MART_SCHEMA.fields]
    assert isinstance(mart.schema["timestamp"].dataType, T.TimestampType)


# ---------------------------------------------------------------- snapshot folders


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_snapshot_folder_reads_like_landed_tables(spark, tmp_path):
    from dockmart.sources.files import read_snapshot

    snap = tmp_path / "snapshot"
    _write(snap / "networks.json", json.dumps({"networks": [{"id": "x"}]}))
    out = snap / "stations_output"
    _write(out / "stations_a b+c.json", stations_body({"name": "A", "bikes": 1}))
    _write(out / "stations_zero.json", "")
    _write(out / "_manifest.json", json.dumps({"files": 2}))
    _write(out / "README.txt", "collector output")
    _write(out / "nested" / "stations_deep.json", stations_body({"name": "D"}))
    networks, stations = read_snapshot(spark, str(snap), 20261201000)
    assert [r.id for r in landed.scan_network_directory(networks).collect()] == ["x"]
    report = {r.file_name: (r.network_id, r.status) for r in landed.station_file_report(stations).collect()}
    assert report == {"stations_a b+c.json": ("a b+c", "ok"), "stations_zero.json": ("zero", "corrupt")}


def test_missing_or_empty_station_folder_is_an_error(spark, tmp_path):
    from dockmart.sources.files import read_station_folder

    with pytest.raises(FileNotFoundError):
        read_station_folder(spark, str(tmp_path / "absent"), 1)
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_station_folder(spark, str(tmp_path / "empty"), 1)


def test_a_replaced_candidate_cannot_be_published(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    mart = build_mart(*small_tables(spark))
    old, new = store.stage(mart), store.stage(mart)
    with pytest.raises(ValueError, match="newer candidate"):
        store.publish(old)
    assert store.publish(new)[0] == new


def test_runs_compared_with_the_one_before(spark):
    def directory(run, *ids):
        return (run, T0, "networks.json", json.dumps({"networks": [{"id": i} for i in ids]}))

    nets = spark.createDataFrame([directory(20261201000, "a", "b"), directory(20261202000, "a", "c")], NET_DUMPS)
    dumps = station_dumps(spark, [
        ("stations_a.json", stations_body({"id": "1", "bikes": 2}, {"id": "2", "bikes": 5000})),
        ("stations_b.json", "{")], 20261201000).unionByName(station_dumps(spark, [
            ("stations_a.json", stations_body({"id": "2", "bikes": 4, "extra": {"last_updated": T0.timestamp() // 1 - 60}}, {"id": "3"}, {"id": "4"})),
            ("stations_c.json", '{"stations": []}')], 20261202000))
    stations = keyops.dedup_stations_first(refresh.keyed_station_records(dumps))
    got = runs.snapshot_comparison(nets, landed.scan_network_directory(nets), landed.station_file_report(dumps), stations)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        ("a", 20261201000, True, True, 2, 3, 2, 1, 2, 4),
        ("b", 20261201000, True, False, None, None, None, None, None, None),
        ("c", 20261201000, False, True, None, 0, None, None, None, None)]
    fresh = {(r.run_id, r.network_id): tuple(r)[2:4] for r in runs.station_freshness(stations, nets).collect()}
    assert fresh == {(20261201000, "a"): (2, 0), (20261202000, "a"): (3, 0)}
