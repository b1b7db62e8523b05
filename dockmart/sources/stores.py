"""The keyed tables and the published mart: Parquet folders that Spark writes, found through catalog views.

Every write goes to a new folder. A table is a view in the session's catalog over its current folders, so
replacing the view is the one step that makes a write visible: readers see the old rows or the new
ones, and a failed write is never seen. To outlive the application, views need a lasting catalog, such as a Hive metastore.

Rows can be added without writing the table anew. The view then picks the current ones among the rows of all its folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockmart.operators.keyed import (
    FILE,
    POS,
    RUN,
    with_network_provenance,
    with_station_provenance,
)
from dockmart.schemas import (
    MART_COLUMNS,
    MART_SCHEMA,
    NETWORK_COLUMNS,
    NETWORK_KEY,
    NETWORKS_SCHEMA,
    STATION_COLUMNS,
    STATION_KEY,
    STATIONS_SCHEMA,
)

# Stored tables carry the provenance of each row after their declared columns.
NETWORKS_STORED = T.StructType(NETWORKS_SCHEMA.fields + [
    T.StructField(RUN, T.LongType()), T.StructField(POS, T.IntegerType())])
STATIONS_STORED = T.StructType(STATIONS_SCHEMA.fields + [
    T.StructField(RUN, T.LongType()), T.StructField(FILE, T.StringType()),
    T.StructField(POS, T.IntegerType())])

CREATE_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("created", T.BooleanType(), False),
    T.StructField("rows", T.LongType(), False),
])
RUNS = "run_id long, files long"
#: Folders of one table, after which the next addition first writes them as one.
MOST_FOLDERS = 250


def _winner(keys: Sequence[str], run: str, *first: str) -> str:
    """The row of each key that the latest run set, there the first record."""
    order = ", ".join([f"{run} DESC NULLS LAST", *(f"{x} ASC NULLS LAST" for x in first)])
    return ("SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY " + ", ".join(keys)
            + f" ORDER BY {order}) AS _rank FROM {{rows}}) WHERE _rank = 1")


# Which rows count when a table's folders hold several for one key. Of a network's mart rows, those staged last do.
CURRENT_NETWORKS = _winner(NETWORK_KEY, RUN, POS)
CURRENT_STATIONS = _winner(STATION_KEY, RUN, FILE, POS)
STAGED = "_staged"
CURRENT_MART = (f"SELECT {{columns}} FROM {{rows}} LEFT SEMI JOIN (SELECT network_id AS _id, max({STAGED}) AS _last FROM {{rows}} GROUP BY network_id) "
                f"ON network_id <=> _id AND {STAGED} = _last")


class StoredTable:
    """One table: a catalog view over the folders that hold its rows, with the runs that are merged in it.

    ``current`` is the query that picks the rows that count when there are several folders.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, name: str = "table", current: str = "SELECT {columns} FROM {rows}"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.current = current
        self.view = f"dockmart_{name}_{sha256(self.location.encode()).hexdigest()[:24]}"

    def _named(self) -> dict[str, str]:
        """What the view says about its folders; empty if there is no view."""
        if not self.spark.catalog.tableExists(self.view):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.view}").collect())

    def exists(self) -> bool:
        return bool(self._named())

    def version(self) -> int | None:
        """Number of the current version, counted from 0."""
        named = self._named()
        return int(named["version"]) if named else None

    def folders(self) -> list[str]:
        """Names of the folders below the location that hold the table, the one written last at the end."""
        named = self._named()
        if not named:
            raise FileNotFoundError(f"nothing has been published under {self.location}")
        return named["folders"].split(",")

    def read(self) -> DataFrame:
        folders = self.folders()
        if len(folders) > 1:
            return self.spark.table(self.view)
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/{folders[0]}/rows")

    def read_of(self, column: str, values: DataFrame) -> DataFrame:
        """The table's rows with one of a few values, given in one column; no others are shuffled."""
        folders = self.folders()
        rows = self.spark.read.parquet(*(f"{self.location}/{name}/rows" for name in folders))
        found = rows.join(F.broadcast(values), F.col(column) == F.col(values.columns[0]), "left_semi")
        if len(folders) == 1:
            return found.select(*self.schema.names)
        return self.spark.sql(self.current.format(columns=", ".join(self.schema.names), rows="{rows}"), rows=found)

    def runs(self) -> dict[int, int]:
        """Each merged run with the number of its files that had landed then (one small row per run)."""
        return dict(self.spark.read.schema(RUNS).parquet(f"{self.location}/{self.folders()[-1]}/runs").collect()) if self.exists() else {}

    def write(self, rows: DataFrame, runs: Mapping[int, int] | None = None) -> int:
        """Write all rows of the table to a new folder and make that the current one."""
        return self._commit([], rows, runs)

    def add(self, rows: DataFrame, runs: Mapping[int, int] | None = None) -> int:
        """Write only new rows, beside those that the table has; costs no more than the rows added.

        Once in many additions the table is first written as one folder, so reading it stays cheap.
        """
        if len(self.folders()) >= MOST_FOLDERS:
            self.write(self.read(), self.runs())
        return self._commit(self.folders(), rows, runs)

    def _commit(self, kept: list[str], rows: DataFrame, runs: Mapping[int, int] | None) -> int:
        name = uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.location}/{name}/rows")
        self.spark.createDataFrame(list((runs or {}).items()), RUNS).coalesce(1).write.parquet(f"{self.location}/{name}/runs")
        latest = self.version()
        version = 0 if latest is None else latest + 1
        self.show([*kept, name], version)
        return version

    def show(self, folders: Sequence[str], version: int) -> None:
        """Let the view show the rows of these folders, in one step."""
        names = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        current = self.current if len(folders) > 1 else "SELECT {columns} FROM {rows}"
        query = current.format(columns=", ".join(f"`{name}`" for name in self.schema.names), rows=f"parquet.`{self.location}/{names}/rows`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} TBLPROPERTIES ('folders' = '{','.join(folders)}', 'version' = '{version}') AS {query}")


class KeyedTables:
    """The ``networks`` and ``stations`` tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.networks = StoredTable(spark, f"{self.location}/networks", NETWORKS_STORED, current=CURRENT_NETWORKS)
        self.stations = StoredTable(spark, f"{self.location}/stations", STATIONS_STORED, current=CURRENT_STATIONS)

    def create_if_absent(self) -> DataFrame:
        """Create missing tables empty with their declared columns; keep existing ones.

        Returns one row per table: name, whether it was created now, rows after.
        """
        out = []
        for name, table in (("networks", self.networks), ("stations", self.stations)):
            created = not table.exists()
            if created:
                table.write(self.spark.createDataFrame([], table.schema))
            out.append((name, created, table.read().count()))
        return self.spark.createDataFrame(out, CREATE_RESULT_SCHEMA)

    def seed(self, networks: DataFrame | None, stations: DataFrame | None) -> None:
        """Store existing tables as the first versions, when none exist yet."""
        if networks is not None and not self.networks.exists():
            self.networks.write(with_network_provenance(networks))
        if stations is not None and not self.stations.exists():
            self.stations.write(with_station_provenance(stations))

    def read_networks(self, provenance: bool = False) -> DataFrame:
        df = self.networks.read()
        return df if provenance else df.select(*NETWORK_COLUMNS)

    def read_stations(self, provenance: bool = False) -> DataFrame:
        df = self.stations.read()
        return df if provenance else df.select(*STATION_COLUMNS)


class MartStore:
    """The mart that readers see, and the candidate that may take its place (write, audit, then publish)."""

    def __init__(self, spark: SparkSession, location: str):
        self.candidate = StoredTable(spark, location, MART_SCHEMA, "candidate", CURRENT_MART)
        self.live = StoredTable(spark, location, MART_SCHEMA, "live", CURRENT_MART)

    def stage(self, mart: DataFrame, whole: bool = True) -> int:
        """Write all mart rows as a new candidate, ordered by network_id; returns its version.

        Unless the mart is ``whole``, its rows replace only those of the networks that it has; the
        rest of the last candidate stays.

        Range partitioning plus a sort inside each partition gives files
        whose ``network_id`` ranges do not overlap, so a reader filtering on
        a network skips almost everything. The range key continues with
        ``station_id``, so a network holding a large share of the rows is
        split over several tasks instead of one. The live mart is not touched.
        """
        key = ["network_id", "station_id"]
        latest = self.candidate.version()
        number = 0 if latest is None else latest + 1
        rows = mart.select(*MART_COLUMNS).repartitionByRange(*key).sortWithinPartitions(*key).withColumn(STAGED, F.lit(number))
        return self.candidate.write(rows) if whole else self.candidate.add(rows)

    def read_candidate(self) -> DataFrame:
        return self.candidate.read()

    def live_version(self) -> int | None:
        return self.live.version()

    def publish(self, version: int) -> tuple[int, int]:
        """Make ``version`` live in one step; returns it and the live row count.

        Only the newest candidate can be published: staging one replaces any before it.
        """
        if version == self.candidate.version():
            self.live.show(self.candidate.folders(), version)
        elif version != self.live_version():
            raise ValueError(f"mart version {version} was replaced by a newer candidate")
        return version, self.read_live().count()

    def read_live(self, countries: Sequence[str] | None = None) -> DataFrame:
        """The published mart, with the country filter pushed into the scan."""
        df = self.live.read()
        return df if countries is None else df.filter(F.col("country").isin(list(countries)))


def write_mart_parquet(mart: DataFrame, path: str) -> None:
    """Write the mart to ``path``, replacing any previous output completely."""
    mart.select(*MART_COLUMNS).write.mode("overwrite").parquet(path)


def read_mart_declared(spark: SparkSession, path: str) -> DataFrame:
    """Read mart files under the declared 27-column schema.

    The files' own schema (from their footers) must provide every declared
    column with the declared type; a missing or mistyped column fails the
    read instead of quietly coming back as NULL.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in MART_SCHEMA.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"mart files at {path} do not match the declared schema: "
                         + "; ".join(problems))
    return spark.read.schema(MART_SCHEMA).parquet(path)


# Folder value of each country: ``_`` plus the country, and ``-`` for NULL.
# Spark stores an empty partition value as NULL, so the prefix keeps an
# empty country and a missing one in folders of their own.
COUNTRY_DIR = "country_dir"


def country_dir(country):
    return F.when(country.isNull(), F.lit("-")).otherwise(F.concat(F.lit("_"), country))


def write_mart_by_country(mart: DataFrame, path: str) -> None:
    """Write the mart with one folder per country, so country filters prune folders.

    Range partitioning on (country, network, station) gives each task a
    narrow slice of countries, so it writes few folders, while a country
    holding a large share of the rows is split over several balanced tasks
    instead of landing in one.
    """
    (mart.select(*MART_COLUMNS, country_dir(F.col("country")).alias(COUNTRY_DIR))
     .repartitionByRange(COUNTRY_DIR, "network_id", "station_id")
     .write.mode("overwrite").partitionBy(COUNTRY_DIR).parquet(path))


def read_mart_by_country(spark: SparkSession, path: str,
                         countries: Sequence[str] | None = None) -> DataFrame:
    """Read a country-partitioned mart; a country filter reads only its folders."""
    schema = T.StructType(MART_SCHEMA.fields + [T.StructField(COUNTRY_DIR, T.StringType())])
    df = spark.read.schema(schema).parquet(path)
    if countries is not None:
        dirs = ["_" + c for c in countries]
        df = df.filter(F.col(COUNTRY_DIR).isin(dirs) & F.col("country").isin(list(countries)))
    return df.select(*MART_COLUMNS)
