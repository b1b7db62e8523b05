"""Keyed loading: keys, first-wins deduplication and upserts over runs.

Runs are merged by precedence rather than by replaying them one by one:
a key's value is that of the highest run that reports it, and within a
run that of the first record (file name, then array position). The stored
table ranks below every run. One shuffle by key picks the winner for all
runs at once, and because the rule only compares provenance, applying
runs in any grouping or order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockmart.functions.keys import station_key
from dockmart.schemas import NETWORK_COLUMNS, NETWORK_KEY, STATION_COLUMNS, STATION_KEY

# Provenance kept beside each stored row: the run, file and array position
# of the record that set it (NULL for rows stored before any run).
RUN = "_run_id"
FILE = "_file_name"
POS = "_position"
STATION_PROVENANCE = [RUN, FILE, POS]
NETWORK_PROVENANCE = [RUN, POS]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order``.

    ``row_number() == 1`` lets Spark cut each key to one row per task
    before the shuffle, so a key repeated many times moves once per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _precedence(*cols: str) -> list[Column]:
    """Later run first, then earlier file and position; stored rows last."""
    run, *rest = cols
    return [F.col(run).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


# ---------------------------------------------------------------- stations


def with_station_keys(records: DataFrame) -> DataFrame:
    """Add ``station_id``: the native id, else the hash of network, name, coordinates."""
    return records.withColumn("station_id", station_key(
        F.col("network_id"), F.col("id"), F.col("name"), F.col("latitude"), F.col("longitude")))


def dedup_stations_first(keyed: DataFrame) -> DataFrame:
    """Within each run, the first record of each station key (file name, position)."""
    return first_per_key(keyed, ["run_id", *STATION_KEY],
                         [F.col("file_name").asc(), F.col("position").asc()])


def station_incoming(keyed: DataFrame) -> DataFrame:
    """Keyed records shaped as stored rows with their provenance."""
    return keyed.select(*STATION_COLUMNS, F.col("run_id").alias(RUN),
                        F.col("file_name").alias(FILE), F.col("position").alias(POS))


def with_station_provenance(stored: DataFrame) -> DataFrame:
    """Stored rows with provenance columns (NULL when the table has none)."""
    cols = [F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c)
            for c, t in ((RUN, "bigint"), (FILE, "string"), (POS, "int"))]
    return stored.select(*STATION_COLUMNS, *cols)


def merge_stations(stored: DataFrame, keyed: DataFrame) -> DataFrame:
    """Upsert keyed records of any number of runs into the stored stations.

    A matching key has every other column replaced, even by NULL; new keys
    are inserted; keys absent from the runs are kept. Returns the stored
    columns plus provenance.
    """
    both = with_station_provenance(stored).unionByName(station_incoming(keyed))
    return first_per_key(both, STATION_KEY, _precedence(RUN, FILE, POS))


def merge_counts(stored_keys: DataFrame, run_keys: DataFrame, run_records: DataFrame,
                 runs: DataFrame, keys: list[str], stored_rows: int | None = None) -> DataFrame:
    """Per run: incoming keys, inserted, updated, kept, computed without replay.

    ``run_keys`` holds one row per (run_id, key) after first-wins;
    ``run_records`` one row per (run_id, records) before it. A key is
    inserted by the first run that reports it unless it was stored before;
    every other incoming key is an update. The table size before a run is
    the stored size plus all earlier inserts. ``stored_keys`` may be just
    the part of the table the runs can touch, with ``stored_rows`` giving
    the size of the whole table.
    """
    # One grouping by key tells, for every key, the first run reporting it
    # and whether it was stored before; a key is new if it was not stored.
    tagged = (run_keys.select(*keys, "run_id", F.lit(False).alias("_stored"))
              .unionByName(stored_keys.select(*keys, F.lit(None).cast("bigint").alias("run_id"),
                                              F.lit(True).alias("_stored"))))
    per_key = tagged.groupBy(*keys).agg(F.min("run_id").alias("first_run"),
                                        F.max("_stored").alias("_stored"))
    inserted = (per_key.filter(~F.col("_stored"))
                .groupBy(F.col("first_run").alias("run_id"))
                .agg(F.count(F.lit(1)).alias("inserted")))
    incoming = run_keys.groupBy("run_id").agg(F.count(F.lit(1)).alias("incoming"))
    if stored_rows is None:
        stored_rows = stored_keys.select(*keys).distinct().count()
    per_run = (runs.select("run_id").distinct()
               .join(incoming, "run_id", "left")
               .join(inserted, "run_id", "left")
               .join(run_records, "run_id", "left")
               .fillna(0, ["incoming", "inserted", "records"])
               .withColumn("stored_rows", F.lit(stored_rows).cast("bigint")))
    # The per-run table has one row per run, so an unpartitioned running sum is cheap.
    before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    table_before = F.col("stored_rows") + F.coalesce(F.sum("inserted").over(before), F.lit(0))
    return per_run.select(
        "run_id",
        F.col("incoming").cast("bigint").alias("incoming"),
        F.col("inserted").cast("bigint").alias("inserted"),
        (F.col("incoming") - F.col("inserted")).cast("bigint").alias("updated"),
        (table_before - (F.col("incoming") - F.col("inserted"))).cast("bigint").alias("kept"),
        F.col("records").cast("bigint").alias("records"),
    )


def station_merge_counts(stored: DataFrame, keyed: DataFrame, station_dumps: DataFrame,
                         stored_rows: int | None = None) -> DataFrame:
    """Per run: incoming, inserted, updated, kept and dropped duplicate records."""
    run_keys = keyed.select("run_id", *STATION_KEY).distinct()
    run_records = keyed.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    counts = merge_counts(stored, run_keys, run_records, station_dumps, STATION_KEY, stored_rows)
    return counts.select("run_id", "incoming", "inserted", "updated", "kept",
                         (F.col("records") - F.col("incoming")).alias("duplicates"))


# ---------------------------------------------------------------- networks


def dedup_networks_first(conformed: DataFrame) -> DataFrame:
    """Within each run, the first directory record of each id (array position)."""
    return first_per_key(conformed, ["run_id", "id"], [F.col("position").asc()])


def with_network_provenance(stored: DataFrame) -> DataFrame:
    cols = [F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c)
            for c, t in ((RUN, "bigint"), (POS, "int"))]
    return stored.select(*NETWORK_COLUMNS, *cols)


def merge_networks(stored: DataFrame, conformed: DataFrame) -> DataFrame:
    """Upsert conformed directory records of any number of runs into the stored networks."""
    incoming = conformed.select(*NETWORK_COLUMNS, F.col("run_id").alias(RUN),
                                F.col("position").alias(POS))
    both = with_network_provenance(stored).unionByName(incoming)
    return first_per_key(both, NETWORK_KEY, _precedence(RUN, POS))


def network_merge_counts(stored: DataFrame, conformed: DataFrame, id_counts: DataFrame,
                         stored_rows: int | None = None) -> DataFrame:
    """Per run: incoming ids, inserted, updated, kept and records rejected for no id."""
    run_keys = conformed.select("run_id", "id").distinct()
    run_records = id_counts.select("run_id", F.col("rejected").alias("records"))
    counts = merge_counts(stored, run_keys, run_records, id_counts, NETWORK_KEY, stored_rows)
    return counts.select("run_id", "incoming", "inserted", "updated", "kept",
                         F.col("records").alias("rejected"))
