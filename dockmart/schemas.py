"""Declared schemas of the keyed tables, the mart and the JSON documents.

Nothing in the library infers a schema: every JSON body is parsed against
one of these, so a change in the feeds cannot silently change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keyed network table, key ``id``. JSON-valued columns hold JSON text.
NETWORK_COLUMNS = [
    "id", "name", "location", "href", "company", "system",
    "gbfs_href", "source", "license", "ebikes", "scooters", "instances",
]
NETWORK_JSON_COLUMNS = ["location", "company", "license", "instances"]
NETWORKS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("system", T.StringType()),
    T.StructField("gbfs_href", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("ebikes", T.BooleanType()),
    T.StructField("scooters", T.BooleanType()),
    T.StructField("instances", T.StringType()),
])
NETWORK_KEY = ["id"]

# Keyed station table, key ``(network_id, station_id)``. ``extra`` is JSON text.
STATION_COLUMNS = [
    "network_id", "station_id", "name", "latitude", "longitude",
    "timestamp", "bikes", "free", "extra",
]
STATIONS_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType(), False),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("bikes", T.IntegerType()),
    T.StructField("free", T.IntegerType()),
    T.StructField("extra", T.StringType()),
])
STATION_KEY = ["network_id", "station_id"]

# The 27-column mart, in column order.
MART_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType(), False),
    T.StructField("network_name", T.StringType()),
    T.StructField("network_latitude", T.DoubleType()),
    T.StructField("network_longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("company", T.ArrayType(T.StringType()), False),
    T.StructField("system", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_latitude", T.DoubleType()),
    T.StructField("station_longitude", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("free_bikes", T.IntegerType()),
    T.StructField("empty_slots", T.IntegerType()),
    T.StructField("renting", T.BooleanType()),
    T.StructField("returning", T.BooleanType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("ebikes", T.IntegerType()),
    T.StructField("has_ebikes", T.BooleanType()),
    T.StructField("payment", T.ArrayType(T.StringType()), False),
    T.StructField("payment_terminal", T.BooleanType()),
    T.StructField("address", T.StringType()),
    T.StructField("post_code", T.StringType()),
    T.StructField("network_station", T.StringType(), False),
    T.StructField("companies_count", T.IntegerType()),
])
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]

# The network ``location`` object.
LOCATION_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

# The station ``extra`` object. Flags and times stay text; they have
# their own tolerant parsers. A field of the wrong JSON type becomes NULL
# on its own (``"12"`` for ``slots``, ``1`` for ``has_ebikes``).
EXTRA_SCHEMA = T.StructType([
    T.StructField("renting", T.StringType()),
    T.StructField("returning", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("ebikes", T.IntegerType()),
    T.StructField("has_ebikes", T.BooleanType()),
    T.StructField("payment", T.ArrayType(T.StringType())),
    T.StructField("payment-terminal", T.BooleanType()),
    T.StructField("address", T.StringType()),
    T.StructField("post_code", T.StringType()),
])

# Envelopes: records stay JSON text so one bad record cannot spoil its file.
STATION_ENVELOPE_SCHEMA = T.StructType([T.StructField("stations", T.ArrayType(T.StringType()))])
ANY_STATIONS_SCHEMA = T.StructType([T.StructField("stations", T.VariantType())])
NETWORK_ENVELOPE_SCHEMA = T.StructType([T.StructField("networks", T.ArrayType(T.StringType()))])

# One landed station record. Text fields take any JSON scalar as its text;
# coordinates and counters stay variants, so a present value of the wrong type
# can be told from an absent one; ``extra`` stays JSON text.
STATION_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.VariantType()),
    T.StructField("longitude", T.VariantType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("bikes", T.VariantType()),
    T.StructField("free_bikes", T.VariantType()),
    T.StructField("free", T.VariantType()),
    T.StructField("empty_slots", T.VariantType()),
    T.StructField("extra", T.StringType()),
])

# One directory record. JSON-valued fields are read as variants so that a
# bare JSON string stays a JSON string when written back as text.
NETWORK_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.VariantType()),
    T.StructField("href", T.StringType()),
    T.StructField("company", T.VariantType()),
    T.StructField("system", T.StringType()),
    T.StructField("gbfs_href", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("license", T.VariantType()),
    T.StructField("ebikes", T.BooleanType()),
    T.StructField("scooters", T.BooleanType()),
    T.StructField("instances", T.VariantType()),
])

# Strict JSON: Spark accepts single-quoted documents unless told not to.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
