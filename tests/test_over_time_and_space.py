"""Searches by distance and comparisons of runs, against plain Python over every pair or run."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockmart import jobs
from dockmart.operators import areas, nearby, rebalancing
from dockmart.sources import landed
from tests import brute
from tests.compare import rows_of

RADIUS = 6_371_008.8


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * RADIUS * math.asin(math.sqrt(min(1.0, h)))


def placed(lat, lon):
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180 and (lat, lon) != (0, 0)


def all_pairs(stations):
    """For each empty station the nearest choice, comparing it with every other one."""
    choices = defaultdict(list)
    for s in stations:
        if placed(s.station_latitude, s.station_longitude) and 0 < (s.free_bikes or 0) < 1000 and s.renting is not False:
            choices[s.network_id].append(s)
    out = {}
    for s in stations:
        if s.station_id is None or s.free_bikes != 0 or not placed(s.station_latitude, s.station_longitude):
            continue
        found = [(metres((s.station_latitude, s.station_longitude), (c.station_latitude, c.station_longitude)), c) for c in choices[s.network_id]]
        least = min((d for d, _ in found), default=None)
        close = min(((c.station_id.encode(), c.free_bikes) for d, c in found if d < least + 0.001), default=(None, None))
        out[s.network_id, s.station_id] = (least, close[0] and close[0].decode(), close[1])
    return out


def same_nearest(got, stations):
    want = all_pairs(stations)
    assert {(r.network_id, r.station_id) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        least, nearest, bikes = want[r.network_id, r.station_id]
        assert (r.nearest_id, r.nearest_bikes) == (nearest, bikes)
        assert least is None and r.distance_m is None or math.isclose(r.distance_m, least, abs_tol=0.01)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_nearest_bikes_of_stored_stations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    same_nearest(jobs.nearest_bikes(spark, folder).collect(), jobs.build_mart(spark, folder).collect())


def test_nearest_bikes_at_poles_date_line_and_far_away(spark):
    rows = [("n", "pole", 89.999, 0.0, 0, None), ("n", "over-pole", 89.999, 180.0, 4, None), ("n", "date", 10.0, 179.9999, 0, True),
            ("n", "over-date", 10.0, -179.9999, 2, True), ("n", "far", -45.0, 20.0, 0, None), ("n", "b", 10.0, -179.9999, 3, None),
            ("n", "closed", -45.0, 20.0, 9, False), ("n", "depot", -45.0, 20.0, 1000, None), ("none", "alone", 5.0, 5.0, 0, None),
            ("n", "zero", 0.0, 0.0, 0, None), ("n", "lost", None, 3.0, 0, None), ("n", None, None, None, None, None)]
    mart = spark.createDataFrame(rows, "network_id string, station_id string, station_latitude double, station_longitude double, free_bikes int, renting boolean")
    same_nearest(nearby.nearest_bikes(mart).collect(), mart.collect())


def one_trip_at_a_time(stations):
    """The shortest trip of all that are possible, again and again, from a list of all pairs."""
    spare, need, at = {}, {}, {}
    for s in stations:
        if s.station_id is None or not placed(s.station_latitude, s.station_longitude) or s.free_bikes is None or s.empty_slots is None:
            continue
        if 0 <= s.free_bikes <= 999 and s.empty_slots >= 0:
            key, places = (s.network_id, s.station_id), s.free_bikes + s.empty_slots
            at[key] = (s.station_latitude, s.station_longitude)
            spare[key], need[key] = s.free_bikes - math.ceil(places * 3 / 4), places // 4 - s.free_bikes
    givers, takers = defaultdict(list), defaultdict(list)
    for key in at:
        if spare[key] > 0:
            givers[key[0]].append(key)
        if need[key] > 0:
            takers[key[0]].append(key)
    trips = sorted((round(metres(at[a], at[b])), a[1].encode(), b[1].encode(), a, b) for n in givers for a in givers[n] for b in takers[n])
    plan = []
    for length, _, _, a, b in trips:
        bikes = min(spare[a], need[b])
        if bikes > 0:
            plan.append((a[0], a[1], b[1], length, bikes))
            spare[a] -= bikes
            need[b] -= bikes
    return sorted(plan)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rebalancing_plan_of_stored_stations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = one_trip_at_a_time(jobs.build_mart(spark, folder).collect())
    assert want
    assert sorted(map(tuple, jobs.rebalancing_plan(spark, folder).collect())) == want


def test_rebalancing_plan_with_equal_distances_and_far_stations(spark):
    rows = [("n", f"s{k}", 10.0 + k % 3 / 1000, 20.0 + k // 3 / 1000, 12 * (k % 2), 12 - 12 * (k % 2)) for k in range(15)]
    rows += [("n", "full", 10.0, 20.0, 200, 0), ("n", "far", -80.0, -160.0, 0, 400), ("alone", "x", 1.0, 1.0, 9, 0), ("n", "depot", 10.0, 20.0, 1000, 0),
             ("n", "broken", 10.0, 20.0, 90, -1), ("n", "silent", 10.0, 20.0, None, 5), ("n", None, None, None, None, None)]
    mart = spark.createDataFrame(rows, "network_id string, station_id string, station_latitude double, station_longitude double, free_bikes int, empty_slots int")
    found = sorted(map(tuple, rebalancing.rebalancing_plan(mart).collect()))
    assert found == one_trip_at_a_time(mart.collect())
    assert "far" in {to_id for _, _, to_id, _, _ in found}
    empty = rebalancing.rebalancing_plan(mart.limit(0))
    assert empty.columns == ["network_id", "from_id", "to_id", "distance_m", "bikes"] and empty.count() == 0


def test_rebalancing_plan_of_a_dense_town(spark, monkeypatch):
    """An invented town whose stations all lie within half a kilometre: trips are not listed all at once."""
    rows = [("n", f"s{k}", 10 + k * 37 % 601 * 5e-6, 20 + k * 53 % 599 * 5e-6, 12 * (k % 2), 12 - 12 * (k % 2)) for k in range(600)]
    mart = spark.createDataFrame(rows, "network_id string, station_id string, station_latitude double, station_longitude double, free_bikes int, empty_slots int")
    sizes, write = [], rebalancing.written

    def counted(df, purpose):
        sizes.append((table := write(df, purpose)).count())
        return table

    monkeypatch.setattr(rebalancing, "written", counted)
    monkeypatch.setattr(rebalancing, "TRIPS", 1000, raising=False)
    assert sorted(map(tuple, rebalancing.rebalancing_plan(mart).collect())) == one_trip_at_a_time(mart.collect())
    assert max(sizes) <= 20 * len(rows)


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_duplicate_networks_match_all_pairs(spark, sf001):
    networks = jobs.ingest_networks(spark, sf001).union(spark.createDataFrame(
        [("x1", "Velo  Été", '{"latitude": 48.1, "longitude": 2.1}'), ("x2", " VELO  ÉTE ", '{"latitude": 48.15, "longitude": 2.1}'),
         ("x3", "velo", '{"latitude": 48.1, "longitude": 2.1}'), ("x4", "", '{"latitude": 48.1, "longitude": 2.1}')],
        "id string, name string, location string").select("id", "name", "location", *[F.lit(None)] * 9))
    named = [(r.id, r.name.lower(), (r.latitude, r.longitude)) for r in nearby.parse_networks(networks).collect()
             if r.name and placed(r.latitude, r.longitude)]
    want = []
    for a, name_a, at_a in named:
        for b, name_b, at_b in named:
            if a < b and round(metres(at_a, at_b)) <= 10_000 and 5 * changes(name_a, name_b) <= max(len(name_a), len(name_b)):
                want.append((a, b, round(metres(at_a, at_b)), changes(name_a, name_b)))
    assert ("x1", "x2") in {x[:2] for x in want}
    assert rows_of(nearby.duplicate_networks(networks).collect()) == rows_of(want)


def reports(folder):
    """Each station's records by run, the first of each run only."""
    return brute.dedup_first_per_run(brute.station_records(folder))


def directory(folder):
    listed = defaultdict(set)
    for r in brute.table(folder, "network_dumps"):
        listed[r["run_id"]] |= set()
    for r in brute.network_records(folder):
        if r["id"] is not None:
            listed[r["run_id"]].add(r["id"])
    return listed


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_silent_feeds_follow_each_collector(spark, request, tables):
    folder = request.getfixturevalue(tables)
    listed, ok = directory(folder), {(f["run_id"], f["network_id"]) for f in brute.station_files(folder) if f["status"] == "ok"}
    want = []
    for collector in {run % 1000 for run in listed}:
        runs = sorted(run for run in listed if run % 1000 == collector)
        for network in set().union(*(listed[run] for run in runs)):
            spell, last_ok = [], None
            for run in [*runs, None]:
                if run is not None and network in listed[run] and (run, network) not in ok:
                    spell.append(run)
                    continue
                if spell:
                    want.append((network, spell[0], spell[-1], len(spell), last_ok, run is None))
                spell = []
                last_ok = run if (run, network) in ok else last_ok
    assert want and rows_of(jobs.silent_feeds(spark, folder).select(
        "network_id", "from_run", "to_run", "runs", "last_ok_run", "ongoing").collect()) == rows_of(want)


def expected_alerts(folder):
    before, want = {}, []
    for run, stations in sorted(reports(folder).items()):
        for key, r in stations.items():
            for kind, name in (("no_bikes", "bikes"), ("no_docks", "free")):
                now = r[name]
                if now is not None and now >= 0:
                    if now == 0 and before.get((key, kind), 0) > 0:
                        want.append((run, *key, kind, before[key, kind]))
                    before[key, kind] = now
    return want


def areas_of_all_pairs(stations):
    """Each station's area, core flag and the area's networks, comparing all stations with each other."""
    here = {(s.network_id, s.station_id): (s.station_latitude, s.station_longitude) for s in stations
            if s.station_id is not None and placed(s.station_latitude, s.station_longitude)}
    near = {a: {b: round(metres(at, to)) for b, to in here.items() if abs(at[0] - to[0]) < 0.01 and a != b} for a, at in here.items()}
    near = {a: {b: d for b, d in others.items() if d <= 500} for a, others in near.items()}

    def order(key):
        return tuple(x.encode() for x in key)

    area = {}
    for first in sorted((a for a in near if len(near[a]) >= 3), key=order):
        waiting = [] if first in area else [first]
        while waiting:
            a = waiting.pop()
            if a not in area:
                area[a] = (first, True)
                waiting += [b for b in near[a] if len(near[b]) >= 3]
    for a in near:
        cores = [(d, order(b), b) for b, d in near[a].items() if len(near[b]) >= 3]
        if a not in area and cores:
            area[a] = (area[min(cores)[2]][0], False)
    networks = defaultdict(set)
    for a, (first, _) in area.items():
        networks[first].add(a[0])
    return [(*a, *first, core, len(networks[first])) for a, (first, core) in area.items()]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_service_areas_of_stored_stations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    mart = jobs.build_mart(spark, folder)
    assert rows_of(jobs.service_areas(spark, folder).collect()) == rows_of(areas_of_all_pairs(mart.collect()))


def test_service_areas_of_chains_crowds_and_edges(spark):
    """A long street of stations, many at one point, two networks side by side and stations on their own; all invented."""
    rows = [(f"n{k % 2}", f"street{k:03}", 40 + k * 0.002, 5.0) for k in range(150)]
    rows += [("crowd", f"c{k}", 10.0, 10.0) for k in range(50)] + [("crowd", "edge", 10.0044, 10.0), ("crowd", "out", 10.0089, 10.0)]
    rows += [("x", "alone", 1.0, 1.0), ("x", "pair1", 2.0, 2.0), ("x", "pair2", 2.0, 2.0), ("x", "lost", None, 1.0), ("x", "zero", 0.0, -0.0), ("x", None, None, None)]
    mart = spark.createDataFrame(rows, "network_id string, station_id string, station_latitude double, station_longitude double")
    want = areas_of_all_pairs(mart.collect())
    assert {row[2:4] for row in want} == {("crowd", "c0"), ("n0", "street002")}
    assert rows_of(areas.service_areas(mart).collect()) == rows_of(want)
    assert areas.service_areas(mart.limit(0)).count() == 0


def test_service_areas_of_dense_towns(spark, monkeypatch):
    """Invented towns with hundreds of stations each; some metres more or less between them join or part the areas."""
    rows = []
    for town, (lat, gap) in enumerate([(10.0, 0.0044), (30.0, 0.0046), (50.0, 0.0060)]):
        rows += [(f"n{town}", f"s{k:03}", lat + k // 16 * 0.0003, 5 + k % 16 * 0.0003) for k in range(256)]
        rows += [(f"m{town}", f"s{k:03}", lat + 0.0045 + gap + k // 16 * 0.0003 + abs(k % 16 - 7) * 1e-5, 5 + k % 16 * 0.0003) for k in range(256)]
    mart = spark.createDataFrame(rows, "network_id string, station_id string, station_latitude double, station_longitude double")
    sizes, write = [], areas.written

    def counted(df, purpose):
        sizes.append((table := write(df, purpose)).count())
        return table

    monkeypatch.setattr(areas, "written", counted)
    want = areas_of_all_pairs(mart.collect())
    assert rows_of(areas.service_areas(mart).collect()) == rows_of(want)
    assert len({row[2] for row in want}) == 5
    assert max(sizes) <= 2 * len(rows)


def test_records_of_large_files_are_the_same_when_spread(spark, sf001):
    dumps = jobs.read_table(spark, sf001, "station_dumps")
    for read in (landed.station_raw_records, landed.station_records_with_status):
        rows, spread = read(dumps), read(dumps, large_file=20_000)
        assert spread.exceptAll(rows).isEmpty() and rows.exceptAll(spread).isEmpty() and not rows.isEmpty()
