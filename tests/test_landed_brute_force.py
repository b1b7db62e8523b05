"""Jobs over landed files agree with a record-by-record Python reading."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from dockmart import jobs
from tests import brute
from tests.compare import diff, rows_of

TABLES = ["sf001", "odd"]


def _canon(text):
    return brute.canonical_text(text)


@pytest.mark.parametrize("tables", TABLES)
def test_station_file_report(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows_of(jobs.station_file_report(spark, d).collect())
    want = rows_of((f["run_id"], f["file_name"], f["network_id"], f["status"], len(f["records"]))
                   for f in brute.station_files(d))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_resume_after_stop_equals_ingest(spark, request, tables):
    d = request.getfixturevalue(tables)
    a = rows_of(jobs.resume_after_stop(spark, d).collect())
    b = rows_of(jobs.ingest_stations(spark, d).collect())
    assert a == b, diff(a, b)


@pytest.mark.parametrize("tables", TABLES)
def test_late_station_files(spark, request, tables):
    d = request.getfixturevalue(tables)
    runs = brute.table(d, "network_dumps")
    want = []
    for f in brute.table(d, "station_dumps"):
        later = [r["run_id"] for r in runs if r["run_id"] % 1000 == f["run_id"] % 1000
                 and r["run_id"] > f["run_id"] and r["fetched_at"] < f["landed_at"]]
        if later:
            want.append((f["run_id"], f["file_name"], f["landed_at"], max(later)))
    want = rows_of(want)
    got = rows_of(jobs.late_station_files(spark, d).collect())
    assert got == want, diff(got, want)


# ---------------------------------------------------------------- networks


@pytest.mark.parametrize("tables", TABLES)
def test_scan_network_directory(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows_of((r.run_id, r.position, r.id, _canon(r.record))
                  for r in jobs.scan_network_directory(spark, d).collect())
    want = rows_of((r["run_id"], r["position"], r["id"], r["record"])
                   for r in brute.network_records(d))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_reject_null_network_ids(spark, request, tables):
    d = request.getfixturevalue(tables)
    recs = brute.network_records(d)
    runs = {r["run_id"] for r in brute.table(d, "network_dumps")}
    want = rows_of((run, sum(1 for r in recs if r["run_id"] == run),
                    sum(1 for r in recs if r["run_id"] == run and r["id"] is None),
                    sum(1 for r in recs if r["run_id"] == run and r["id"] is not None))
                   for run in runs)
    got = rows_of(jobs.reject_null_network_ids(spark, d).collect())
    assert got == want, diff(got, want)


def _network_row(r, json_cols=brute.JSON_COLUMNS):
    return tuple(_canon(getattr(r, c)) if c in json_cols else getattr(r, c)
                 for c in brute.NETWORK_COLUMNS)


@pytest.mark.parametrize("tables", TABLES)
def test_conform_and_dedup_network_records(spark, request, tables):
    d = request.getfixturevalue(tables)
    recs = [r for r in brute.network_records(d) if r["id"] is not None]
    want = rows_of((r["run_id"], r["position"], *brute.conform(r["raw"]).values()) for r in recs)
    got = rows_of((r.run_id, r.position, *_network_row(r))
                  for r in jobs.conform_network_records(spark, d).collect())
    assert got == want, diff(got, want)
    first: dict = {}
    for r in sorted(recs, key=lambda r: (r["run_id"], r["position"])):
        first.setdefault((r["run_id"], r["id"]), r)
    want = rows_of((r["run_id"], r["position"], *brute.conform(r["raw"]).values())
                   for r in first.values())
    got = rows_of((r.run_id, r.position, *_network_row(r))
                  for r in jobs.dedup_networks_first(spark, d).collect())
    assert got == want, diff(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_ingest_networks_and_counts(spark, request, tables):
    d = request.getfixturevalue(tables)
    final, counts = brute.ingest_networks(d)
    want = rows_of(tuple(v[c] for c in brute.NETWORK_COLUMNS) for v in final.values())
    got = rows_of(_network_row(r) for r in jobs.ingest_networks(spark, d).collect())
    assert got == want, diff(got, want)
    got_counts = rows_of(jobs.network_merge_counts(spark, d).collect())
    want_counts = rows_of(tuple(c.values()) for c in counts)
    assert got_counts == want_counts, diff(got_counts, want_counts)


@pytest.mark.parametrize("tables", TABLES)
def test_network_changes(spark, request, tables):
    d = request.getfixturevalue(tables)
    before = brute.stored_networks(d)
    after, _ = brute.ingest_networks(d)
    want = []
    for k, b in before.items():
        a = after[k]
        changed = tuple(c for c in brute.NETWORK_COLUMNS[1:] if b[c] != a[c])
        if changed:
            want.append((k, changed))
    want = rows_of(want)
    got = rows_of(jobs.network_changes(spark, d).collect())
    assert got == want, diff(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_duplicate_network_records(spark, request, tables):
    d = request.getfixturevalue(tables)
    groups: dict = {}
    for r in brute.network_records(d):
        if r["id"] is not None:
            groups.setdefault((r["run_id"], r["id"]), []).append(r)
    want = rows_of((*k, len(v), min(r["position"] for r in v), len({r["record"] for r in v}) == 1)
                   for k, v in groups.items() if len(v) > 1)
    got = rows_of(jobs.duplicate_network_records(spark, d).collect())
    assert got == want, diff(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_field_profile_networks(spark, request, tables):
    d = request.getfixturevalue(tables)
    want = rows_of((k, *v) for k, v in brute.profile([r["raw"] for r in brute.network_records(d)]).items())
    got = rows_of(jobs.field_profile_networks(spark, d).collect())
    assert got == want, diff(got, want)


def test_counts_are_multisets():
    assert Counter([1, 1]) != Counter([1])


@pytest.mark.parametrize("tables", TABLES)
def test_run_coverage(spark, request, tables):
    d = request.getfixturevalue(tables)
    rank = {"ok": 3, "empty": 2, "corrupt": 1}
    listed: dict = {}
    for r in brute.network_records(d):
        if r["id"] is not None:
            listed.setdefault(r["run_id"], set()).add(r["id"])
    best: dict = {}
    for f in brute.station_files(d):
        k = (f["run_id"], f["network_id"])
        best[k] = max(best.get(k, 0), rank[f["status"]])
    runs = set(listed) | {k[0] for k in best}
    want = []
    for run in runs:
        ids = listed.get(run, set())
        got_rank = {n: best.get((run, n)) for n in ids}
        want.append((run, len(ids),
                     sum(1 for v in got_rank.values() if v == 3),
                     sum(1 for v in got_rank.values() if v == 2),
                     sum(1 for v in got_rank.values() if v == 1),
                     sum(1 for v in got_rank.values() if v is None),
                     sum(1 for (r, n) in best if r == run and n not in ids)))
    want = rows_of(want)
    got = rows_of(jobs.run_coverage(spark, d).collect())
    assert got == want, diff(got, want)
