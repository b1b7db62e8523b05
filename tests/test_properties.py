"""Property tests: parsers and first-wins deduplication against plain Python rules.

Each example is a batch of generated values checked in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockmart.functions import parse_flag, parse_timestamp, shortest_float_text
from dockmart.operators import keyed as keyops
from dockmart.plans import refresh

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
UTC = dt.timezone.utc

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2999, 12, 31),
                        timezones=st.just(UTC))


def render(t: dt.datetime, form: int, offset_min: int) -> tuple[str, dt.datetime]:
    """One textual form of an instant, and the instant the form can carry."""
    if form == 0:
        return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), t
    if form == 1:
        return t.isoformat(sep=" "), t
    if form == 2:
        return t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00Z", t
    if form == 3:
        local = t.astimezone(dt.timezone(dt.timedelta(minutes=offset_min)))
        return local.isoformat(timespec="seconds"), t.replace(microsecond=0)
    if form == 4:
        return t.strftime("%d/%m/%Y %H:%M:%S"), t.replace(microsecond=0)
    if form == 5:
        return str(int(t.timestamp())), t.replace(microsecond=0)
    whole_ms = t.replace(microsecond=(t.microsecond // 1000) * 1000)
    millis = round(whole_ms.timestamp() * 1000)
    if millis < 100_000_000_000:
        # Too small to read as milliseconds: such digits are epoch seconds.
        return str(int(t.timestamp())), t.replace(microsecond=0)
    return str(millis), whole_ms


@SETTINGS
@given(st.lists(st.tuples(instants, st.integers(0, 6), st.integers(-14 * 60, 14 * 60)),
                min_size=1, max_size=40))
def test_timestamp_forms_parse_to_their_instant(spark, cases):
    rows, want = [], []
    for t, form, offset in cases:
        text, instant = render(t, form, offset - offset % 15)
        rows.append((text,))
        want.append(instant.replace(tzinfo=None))
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()]
    assert got == want, list(zip(rows, got, want))


flag_texts = st.one_of(
    st.sampled_from(["1", "0", "true", "false", "TRUE", "False", " true ", "yes", "", "t", "1 0"]),
    st.text(alphabet=" 01trueFALSEyn\t", max_size=7),
)


def flag_rule(v: str | None) -> bool | None:
    if v is None:
        return None
    s = v.strip(" ").lower()
    return True if s in ("1", "true") else False if s in ("0", "false") else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), flag_texts), min_size=1, max_size=50))
def test_flags_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_flag(F.col("v"))).collect()]
    assert got == [flag_rule(v) for v in values]


# Normal doubles only: subnormals (below about 2.2e-308) are out of scope.
doubles = st.one_of(
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_subnormal=False),
    st.floats(min_value=-0.002, max_value=0.002, allow_nan=False, allow_subnormal=False),
    st.floats(min_value=1e-300, max_value=1e-200),
    st.floats(min_value=-1e-200, max_value=-1e-300),
)


@SETTINGS
@given(st.lists(doubles, min_size=1, max_size=60))
def test_coordinate_text_is_shortest_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


records = st.lists(st.tuples(st.sampled_from(["a.json", "b.json", "c.json"]),
                             st.sampled_from(["s1", "s2", "s3"]), st.integers(0, 99)),
                   min_size=1, max_size=30)


@SETTINGS
@given(records, st.integers(1, 7))
def test_first_record_wins_whatever_the_partitioning(spark, recs, parts):
    files: dict[str, list] = {}
    for name, sid, bikes in recs:
        files.setdefault(name, []).append({"id": sid, "bikes": bikes})
    rows = [(20261201000, f"stations_{n[0]}.json", dt.datetime(2026, 12, 1),
             json.dumps({"stations": v})) for n, v in files.items()]
    dumps = spark.createDataFrame(rows, "run_id bigint, file_name string, landed_at timestamp, body string")
    keyed = refresh.keyed_station_records(dumps).repartition(parts)
    got = {(r.network_id, r.station_id): r.bikes
           for r in keyops.dedup_stations_first(keyed).collect()}
    want: dict = {}
    for name in sorted(files):
        for rec in files[name]:
            want.setdefault((name[0], rec["id"]), rec["bikes"])
    assert got == want
