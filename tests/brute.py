"""A plain-Python reading of landed files, used to check the Spark jobs.

It follows the documented rules record by record with the standard
``json`` module, so it shares no code or parser with the library.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import duckdb

from dockmart.sql import reference_sql
from tests.compare import duck

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def table(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def strict_loads(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def canonical(value) -> str:
    """Parsed JSON in one text form; integral floats equal their integers."""
    def fix(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, list):
            return [fix(x) for x in v]
        if isinstance(v, dict):
            return {k: fix(x) for k, x in v.items()}
        return v
    return json.dumps(fix(value), sort_keys=True)


def canonical_text(text: str | None) -> str | None:
    return None if text is None else canonical(strict_loads(text))


def as_text(v) -> str | None:
    """A JSON value as text: strings unquoted, numbers as digits, the rest as JSON."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return canonical(v)


def json_int(v) -> int | None:
    if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
        return v
    return None


def coordinate(value) -> float | None:
    """JSON numbers only: text of digits must not pass as a coordinate."""
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, int | float):
        raise ValueError(f"not a number: {value!r}")
    return 1.0 * value


def base(file_name: str) -> str:
    return file_name.rsplit("/", 1)[-1]


def network_id(file_name: str) -> str:
    return base(file_name).removesuffix(".json").removeprefix("stations_")


# ---------------------------------------------------------------- stations


def station_files(tables_dir: str) -> list[dict]:
    out = []
    for row in table(tables_dir, "station_dumps"):
        if not base(row["file_name"]).endswith(".json"):
            continue
        try:
            doc = strict_loads(row["body"])
            ok_shape = isinstance(doc, dict)
        except ValueError:
            ok_shape = False
        if not ok_shape:
            status, records = "corrupt", []
        else:
            st = doc.get("stations")
            if not st:
                status, records = "empty", []
            elif isinstance(st, list):
                status, records = "ok", st
            else:
                status, records = "corrupt", []
        out.append({"run_id": row["run_id"], "file_name": row["file_name"],
                    "landed_at": row["landed_at"], "network_id": network_id(row["file_name"]),
                    "status": status, "records": records})
    return out


def counter(rec: dict, first: str, second: str) -> int | None:
    if rec.get(first) is not None:
        return json_int(rec[first])
    return json_int(rec.get(second))


def station_keys(tables_dir: str) -> dict[tuple, str]:
    """The key of each record, from the reference SQL."""
    _, rows = duck(tables_dir, reference_sql()["station_keys"])
    return {(run_id, file_name, position): key for run_id, file_name, position, _, key in rows}


def station_records(tables_dir: str) -> list[dict]:
    out = []
    keys = station_keys(tables_dir)
    for f in station_files(tables_dir):
        for pos, rec in enumerate(f["records"]):
            if not isinstance(rec, dict):
                rec = {}
            out.append({
                "run_id": f["run_id"], "file_name": f["file_name"], "position": pos,
                "network_id": f["network_id"],
                "id": as_text(rec.get("id")), "name": as_text(rec.get("name")),
                "latitude": coordinate(rec.get("latitude")),
                "longitude": coordinate(rec.get("longitude")),
                "timestamp": as_text(rec.get("timestamp")),
                "bikes": counter(rec, "bikes", "free_bikes"),
                "free": counter(rec, "free", "empty_slots"),
                "extra": None if rec.get("extra") is None else canonical(rec["extra"]),
                "record": canonical(rec),
                "station_id": keys[f["run_id"], f["file_name"], pos],
            })
    return out


STATION_VALUE_COLUMNS = ["name", "latitude", "longitude", "timestamp", "bikes", "free", "extra"]


def stored_stations(tables_dir: str) -> dict[tuple, dict]:
    out = {}
    for r in table(tables_dir, "stations"):
        key = (r["network_id"], r["station_id"])
        if key not in out:
            r = dict(r)
            r["extra"] = canonical_text(r["extra"])
            out[key] = r
    return out


def dedup_first_per_run(records: list[dict]) -> dict[int, dict[tuple, dict]]:
    by_run: dict[int, dict[tuple, dict]] = defaultdict(dict)
    for r in sorted(records, key=lambda r: (r["run_id"], r["file_name"], r["position"])):
        by_run[r["run_id"]].setdefault((r["network_id"], r["station_id"]), r)
    return by_run


def ingest_stations(tables_dir: str) -> tuple[dict[tuple, dict], list[dict]]:
    """Replay runs one by one; returns the final table and per-run counts."""
    table_now = stored_stations(tables_dir)
    records = station_records(tables_dir)
    by_run = dedup_first_per_run(records)
    per_run_records = Counter(r["run_id"] for r in records)
    runs = sorted({r["run_id"] for r in table(tables_dir, "station_dumps")})
    counts = []
    for run in runs:
        incoming = by_run.get(run, {})
        inserted = sum(1 for k in incoming if k not in table_now)
        updated = len(incoming) - inserted
        kept = len(table_now) - updated
        for k, r in incoming.items():
            table_now[k] = {"network_id": k[0], "station_id": k[1],
                            **{c: r[c] for c in STATION_VALUE_COLUMNS}}
        counts.append({"run_id": run, "incoming": len(incoming), "inserted": inserted,
                       "updated": updated, "kept": kept,
                       "duplicates": per_run_records[run] - len(incoming)})
    return table_now, counts


# ---------------------------------------------------------------- networks

NETWORK_COLUMNS = ["id", "name", "location", "href", "company", "system", "gbfs_href", "source",
                   "license", "ebikes", "scooters", "instances"]
JSON_COLUMNS = {"location", "company", "license", "instances"}
BOOL_COLUMNS = {"ebikes", "scooters"}


def network_records(tables_dir: str) -> list[dict]:
    out = []
    for row in table(tables_dir, "network_dumps"):
        doc = strict_loads(row["body"])
        assert isinstance(doc, dict) and isinstance(doc.get("networks"), list)
        for pos, rec in enumerate(doc["networks"]):
            rec = rec if isinstance(rec, dict) else {}
            out.append({"run_id": row["run_id"], "position": pos,
                        "id": as_text(rec.get("id")), "record": canonical(rec), "raw": rec})
    return out


def conform(rec: dict) -> dict:
    out = {}
    for c in NETWORK_COLUMNS:
        v = rec.get(c)
        if v is None:
            out[c] = None
        elif c in JSON_COLUMNS:
            out[c] = canonical(v)
        elif c in BOOL_COLUMNS:
            out[c] = v if isinstance(v, bool) else None
        else:
            out[c] = as_text(v)
    return out


def stored_networks(tables_dir: str) -> dict[str, dict]:
    out = {}
    for r in table(tables_dir, "networks"):
        r = dict(r)
        for c in JSON_COLUMNS:
            r[c] = canonical_text(r[c])
        out.setdefault(r["id"], r)
    return out


def ingest_networks(tables_dir: str) -> tuple[dict[str, dict], list[dict]]:
    table_now = stored_networks(tables_dir)
    records = network_records(tables_dir)
    runs = sorted({r["run_id"] for r in table(tables_dir, "network_dumps")})
    counts = []
    for run in runs:
        incoming: dict[str, dict] = {}
        rejected = 0
        for r in sorted((r for r in records if r["run_id"] == run), key=lambda r: r["position"]):
            if r["id"] is None:
                rejected += 1
                continue
            incoming.setdefault(r["id"], conform(r["raw"]))
        inserted = sum(1 for k in incoming if k not in table_now)
        updated = len(incoming) - inserted
        kept = len(table_now) - updated
        table_now.update(incoming)
        counts.append({"run_id": run, "incoming": len(incoming), "inserted": inserted,
                       "updated": updated, "kept": kept, "rejected": rejected})
    return table_now, counts


# ---------------------------------------------------------------- profiles


def type_name(v) -> str:
    if v is None:
        return "NoneType"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "str"
    if isinstance(v, list):
        return "list"
    return "dict"


def profile(records: list[dict]) -> dict[str, tuple]:
    total = len(records)
    counts: Counter = Counter()
    types: dict[str, set] = defaultdict(set)
    for rec in records:
        for k, v in rec.items():
            counts[k] += 1
            types[k].add(type_name(v))
    return {k: (n, total, n * 100.0 / total, tuple(sorted(types[k]))) for k, n in counts.items()}
