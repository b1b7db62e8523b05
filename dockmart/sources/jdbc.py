"""Reading the keyed tables from a relational database.

Only the columns the mart needs cross the wire: five network columns and
the nine station columns, with JSON columns cast to text in the database.
Keys are text, so there is no numeric range to split on; instead each of
``partitions`` tasks reads one hash bucket of the key through its own
predicate, which spreads both tables evenly over parallel connections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockmart.schemas import NETWORK_JSON_COLUMNS, STATION_COLUMNS

MART_NETWORK_COLUMNS = ["id", "name", "location", "company", "system"]


@dataclass(frozen=True)
class Dialect:
    """How a database spells a JSON-to-text cast and a key's hash bucket."""

    json_text: str = "{col}::text"
    bucket: str = "mod(abs(hashtext({key})::bigint), {n})"
    concat: str = "{a} || '|' || {b}"


POSTGRES = Dialect()


def _predicates(key_sql: str, n: int, dialect: Dialect) -> list[str]:
    bucket = dialect.bucket.format(key=key_sql, n=n)
    return [f"{bucket} = {i}" for i in range(n)]


def _projection(table: str, columns: list[str], json_columns: list[str], dialect: Dialect) -> str:
    """A subquery for the columns of a table, with JSON columns as text."""
    wanted = (f'{dialect.json_text.format(col=c)} AS "{c}"' if c in json_columns else f'"{c}"' for c in columns)
    return f"(SELECT {', '.join(wanted)} FROM {table}) AS {table}_rows"


def read_keyed_tables_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                           networks_table: str = "networks", stations_table: str = "stations",
                           partitions: int = 8, dialect: Dialect = POSTGRES
                           ) -> tuple[DataFrame, DataFrame]:
    """The networks (five columns) and stations (nine columns) of a database."""
    networks_sql = _projection(networks_table, MART_NETWORK_COLUMNS, NETWORK_JSON_COLUMNS, dialect)
    stations_sql = _projection(stations_table, STATION_COLUMNS, ["extra"], dialect)
    networks = spark.read.jdbc(url, networks_sql,
                               predicates=_predicates("id", partitions, dialect),
                               properties=properties)
    station_key = dialect.concat.format(a="network_id", b="station_id")
    stations = spark.read.jdbc(url, stations_sql,
                               predicates=_predicates(station_key, partitions, dialect),
                               properties=properties)
    return networks, stations
