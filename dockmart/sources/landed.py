"""Scans of landed JSON: network directories and station snapshot files.

A collector lands one directory document per run (``{"networks": [...]}``)
and one file per network (``{"stations": [...]}``). Both arrive here as
rows holding the whole file body. Each body is parsed once as an envelope
whose records stay JSON text, so one mistyped record cannot spoil its
file; the records are then parsed against the declared record schema.

Work per task is bounded by the largest file: a JSON document cannot be
split, but the records of a very large one are dealt to many tasks right
after it is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockmart.schemas import (
    ANY_STATIONS_SCHEMA,
    NETWORK_ENVELOPE_SCHEMA,
    NETWORK_RECORD_SCHEMA,
    STATION_ENVELOPE_SCHEMA,
    STATION_RECORD_SCHEMA,
    STRICT_JSON_OPTIONS,
)

#: Bytes from which the records of one file are spread over many tasks.
LARGE_FILE = 16_000_000
STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_CORRUPT = "corrupt"


def parse_document(body: Column, schema: T.StructType) -> Column:
    """A whole JSON document, NULL unless the body is exactly one object of the schema.

    Spark's parser stops at the end of the first document. Inside an outer
    array any text after it breaks the syntax or adds an element.
    """
    outer = T.StructType([T.StructField("documents", T.ArrayType(schema)), T.StructField("end", T.BooleanType()),
                          T.StructField("_corrupt", T.StringType())])
    text = F.concat(F.lit('{"documents":['), body, F.lit('],"end":true}'))
    parsed = F.from_json(text, outer, STRICT_JSON_OPTIONS)
    single = parsed["_corrupt"].isNull() & parsed["end"] & (F.size(parsed["documents"]) == 1)
    return F.when(single, F.get(parsed["documents"], F.lit(0)))


def base_name(file_name: Column) -> Column:
    """The last path segment, so a file listed by path matches its bare name."""
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def is_station_file(file_name: Column) -> Column:
    """Only ``*.json`` files are station files (not ``.json.tmp``, not README)."""
    return base_name(file_name).endswith(".json")


def network_id_from_file(file_name: Column) -> Column:
    """``stations_<id>.json`` -> ``<id>``, taken literally (``+``, spaces, case kept)."""
    stem = F.regexp_replace(base_name(file_name), r"\.json$", "")
    return F.regexp_replace(stem, r"^stations_", "")


# ---------------------------------------------------------------- networks


def scan_network_directory(network_dumps: DataFrame) -> DataFrame:
    """One row per element of each directory body: run, position, id, raw record.

    A body that is not a JSON object with a ``networks`` array fails the
    job, naming its run: a broken directory must never look like a run that
    listed no networks.
    """
    env = parse_document(F.col("body"), NETWORK_ENVELOPE_SCHEMA)
    parsed = network_dumps.select("run_id", env.alias("env"))
    bad = F.col("env").isNull() | F.col("env.networks").isNull()
    checked = parsed.select(
        "run_id",
        F.when(bad, F.raise_error(F.concat(
            F.lit("network directory of run "), F.col("run_id").cast("string"),
            F.lit(' is not a {"networks": [...]} document'))))
        .otherwise(F.col("env.networks")).alias("networks"),
    )
    records = checked.select("run_id", F.posexplode("networks").alias("position", "record"))
    return records.select(
        "run_id",
        F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.id").alias("id"),
        "record",
    )


def _variant_json(v: Column) -> Column:
    """A variant as JSON text, NULL for SQL NULL and for JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def conform_network_records(records: DataFrame) -> DataFrame:
    """Shape raw directory records into the stored network columns.

    Keeps records with an id (repeats included), takes each declared field,
    turns absent or null into NULL, keeps nested values as JSON text and
    drops unknown keys. ``ebikes``/``scooters`` accept JSON booleans only.
    """
    rec = F.from_json("record", NETWORK_RECORD_SCHEMA)
    r = records.filter(F.col("id").isNotNull()).select("run_id", "position", rec.alias("r"))
    return r.select(
        "run_id", "position",
        F.col("r.id").alias("id"),
        F.col("r.name").alias("name"),
        _variant_json(F.col("r.location")).alias("location"),
        F.col("r.href").alias("href"),
        _variant_json(F.col("r.company")).alias("company"),
        F.col("r.system").alias("system"),
        F.col("r.gbfs_href").alias("gbfs_href"),
        F.col("r.source").alias("source"),
        _variant_json(F.col("r.license")).alias("license"),
        F.col("r.ebikes").alias("ebikes"),
        F.col("r.scooters").alias("scooters"),
        _variant_json(F.col("r.instances")).alias("instances"),
    )


def null_id_counts(records: DataFrame, network_dumps: DataFrame) -> DataFrame:
    """Per run: all records, those without an id (rejected) and the rest (kept)."""
    per_run = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("id").isNull()).alias("rejected"),
    )
    runs = network_dumps.select("run_id").distinct()
    return (runs.join(per_run, "run_id", "left")
            .select("run_id",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))
            .withColumn("kept", F.col("records") - F.col("rejected")))


# ---------------------------------------------------------------- stations


def _holds_nothing(body: Column) -> Column:
    """Whether ``stations`` is false, zero, or an empty string or object, as collectors write for no stations."""
    value = parse_document(body, ANY_STATIONS_SCHEMA)["stations"]
    return F.coalesce(F.to_json(value).isin("false", '""', "{}") | (_json_number(value) == 0), F.lit(False))


def _station_envelopes(station_dumps: DataFrame, *extra_cols: str) -> DataFrame:
    """Station files with their parse status and record array."""
    files = station_dumps.filter(is_station_file(F.col("file_name")))
    env = parse_document(F.col("body"), STATION_ENVELOPE_SCHEMA)
    parsed = files.select("run_id", "file_name", *extra_cols, "body", env.alias("env"))
    corrupt = F.col("env").isNull()
    stations = F.col("env.stations")
    # Only a body without a record array is parsed again, to tell "nothing there" from damage.
    status = (F.when(corrupt, F.when(_holds_nothing(F.col("body")), F.lit(STATUS_EMPTY)).otherwise(F.lit(STATUS_CORRUPT)))
              .when(stations.isNull() | (F.size(stations) == 0), F.lit(STATUS_EMPTY))
              .otherwise(F.lit(STATUS_OK)))
    return parsed.select(
        "run_id", "file_name", *extra_cols,
        network_id_from_file(F.col("file_name")).alias("network_id"),
        status.alias("status"),
        F.when(~corrupt, stations).alias("stations"),
    )


def station_file_report(station_dumps: DataFrame) -> DataFrame:
    """Per ``*.json`` station file: ok, empty or corrupt, and its record count."""
    env = _station_envelopes(station_dumps)
    return env.select(
        "run_id", "file_name", "network_id", "status",
        F.when(F.col("status") == STATUS_OK, F.size("stations")).otherwise(F.lit(0))
        .cast("bigint").alias("records"),
    )


def _over_all_cores(files: DataFrame) -> DataFrame:
    """Deal files to all cores if their scan has fewer tasks, which only a small table has."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= cores else files.repartition(cores, "run_id", "file_name")


def _station_rows(station_dumps: DataFrame, records: Callable[[DataFrame], DataFrame], large_file: int) -> DataFrame:
    """``records`` of all files' envelopes; those of large files are dealt to many tasks to be typed and keyed.

    The records of other files stay in the task that read them, so most of the text is never shuffled.
    """
    large = F.coalesce(F.octet_length("body") >= large_file, F.lit(False))
    small, spread = (records(_station_envelopes(files)).withColumn("position", F.col("position").cast("int"))
                     for files in (_over_all_cores(station_dumps).where(~large), station_dumps.where(large)))
    return small.unionByName(spread.repartition("run_id", "file_name", "position"))


def station_raw_records(station_dumps: DataFrame, large_file: int = LARGE_FILE) -> DataFrame:
    """One row per record of every readable station file, as raw JSON text."""
    return _station_rows(station_dumps, lambda env: env.filter(F.col("status") == STATUS_OK).select(
        "run_id", "file_name", "network_id", F.posexplode("stations").alias("position", "record")), large_file)


def station_records_with_status(station_dumps: DataFrame, large_file: int = LARGE_FILE) -> DataFrame:
    """Every station file's records, plus one record-less row per empty or corrupt file.

    One parse of the bodies then serves both the records and the file
    report (``report_from_records``).
    """
    return _station_rows(station_dumps, lambda env: env.select(
        "run_id", "file_name", "network_id", "status", F.posexplode_outer("stations").alias("position", "record")), large_file)


def report_from_records(rows: DataFrame) -> DataFrame:
    """The file report of ``station_records_with_status`` rows."""
    return rows.groupBy("run_id", "file_name", "network_id", "status").agg(
        F.count("position").alias("records"))


def _reported(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _json_int(v: Column) -> Column:
    """A JSON integer within int range; NULL for any other value."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "int"))


def _json_number(v: Column) -> Column:
    """A JSON number as a double; NULL for any other value, text of digits included."""
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(v, "$", "double"))


def counter(first: Column, second: Column) -> Column:
    """The first name's value when reported (a 0 included), else the second's.

    Only JSON integers count; a reported value of another type gives NULL
    rather than falling back to the other name.
    """
    return F.when(_reported(first), _json_int(first)).otherwise(_json_int(second))


def parse_station_records(raw: DataFrame, strict_coordinates: bool = False) -> DataFrame:
    """Typed fields of raw station records, counter aliases resolved.

    ``bikes`` falls back to ``free_bikes`` and ``free`` to ``empty_slots``
    only when absent or null, so a reported 0 wins. Counters accept JSON
    integers only. ``id``, ``name`` and ``timestamp`` are raw text.
    With ``strict_coordinates`` a coordinate that is present but not a
    number fails the job instead of becoming NULL.
    """
    rec = F.from_json("record", STATION_RECORD_SCHEMA)
    r = raw.select("*", rec.alias("r"))
    given_lat, given_lon = F.col("r.latitude"), F.col("r.longitude")
    lat, lon = _json_number(given_lat), _json_number(given_lon)
    if strict_coordinates:
        def checked(given: Column, value: Column, what: str) -> Column:
            msg = F.concat(F.lit(f"non-numeric {what} in "), F.col("file_name"),
                           F.lit(" of run "), F.col("run_id").cast("string"),
                           F.lit(": "), F.to_json(given))
            return F.when(_reported(given) & value.isNull(), F.raise_error(msg)).otherwise(value)
        lat, lon = checked(given_lat, lat, "latitude"), checked(given_lon, lon, "longitude")
    keep = [c for c in raw.columns if c != "record"]
    return r.select(
        *keep,
        F.col("r.id").alias("id"),
        F.col("r.name").alias("name"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.col("r.timestamp").alias("timestamp"),
        counter(F.col("r.bikes"), F.col("r.free_bikes")).alias("bikes"),
        counter(F.col("r.free"), F.col("r.empty_slots")).alias("free"),
        F.col("r.extra").alias("extra"),
        "record",
    )


def scan_station_files(station_dumps: DataFrame) -> DataFrame:
    """One row per station record of every readable ``*.json`` file."""
    parsed = parse_station_records(station_raw_records(station_dumps))
    return parsed.select(
        "run_id", "file_name", "position", "network_id", "id", "name",
        "latitude", "longitude", "timestamp", "bikes", "free", "record",
    )
