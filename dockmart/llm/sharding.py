"""Dealing rows to shards on a consistent-hash ring whose shards have bounded loads."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockmart.llm.shared import durable

#: Positions on the ring, and virtual nodes of each shard. More nodes let fewer rows overflow.
POSITIONS, NODES = 1 << 14, 128
#: Copies of one row that are written out at a time.
COPIES = 10_000


def ring(shards: int, nodes: int = NODES) -> list[int]:
    """The shard that owns each position: the one whose virtual node comes next, clockwise.

    A node's place depends on its shard and number alone, so a further shard only takes positions.
    """
    places = sorted((_place(shard, node), shard) for shard in range(shards) for node in range(nodes))
    return [places[bisect_left(places, (position, 0)) % len(places)][1] for position in range(POSITIONS)]


def _place(shard: int, node: int) -> int:
    """An evenly spread position: steps of the golden ratio, started anew for each shard."""
    golden = 0.6180339887498949
    return int((shard * golden * golden + node * (1 + shard) * golden) % 1 * POSITIONS)


def allot(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Give the rows at each position to shards: (position, first row, last row, shard, first slot).

    A shard first takes the rows at its own positions. Rows that find it full continue clockwise to
    the next position whose shard has room. Capacities differ by one row at most and hold all rows.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, pieces, over = [0] * shards, [], []

    def give(position: int, first: int, last: int, shard: int) -> int:
        taken = min(last - first + 1, room[shard] - used[shard])
        if taken > 0:
            pieces.append((position, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return first + max(taken, 0)

    for position, (rows, shard) in enumerate(zip(counts, owners, strict=True)):
        first = give(position, 1, rows, shard)
        if first <= rows:
            over.append((position, first, rows))
    for position, first, last in over:
        following = position
        while first <= last:
            following = (following + 1) % len(owners)
            first = give(position, first, last, owners[following])
    return pieces


def assign_shards(docs: DataFrame, shards: int = 16, nodes: int = NODES) -> DataFrame:
    """Deal all documents to shards of equal row counts, moving few rows when the shards change.

    Takes ``doc_id`` and ``text`` and returns one row a document: ``doc_id``, ``size`` (UTF-8 bytes of
    the text, none if null, plus 1), ``text_crc32``, ``shard`` and ``slot``, its place in the shard,
    without gaps from 0. A row's position is a hash of its doc_id and text. Only the counts by
    position, 16,384 numbers at any input size, reach Spark's driver, which computes the overflow
    from them. Equal rows are counted before the shuffle and written out at the end. Null ids and
    texts are values like any other; an empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    key = ["doc_id", "size", "text_crc32"]
    placed = durable(rows.groupBy(*key).agg(F.count("*").alias("copies")).withColumn(
        "position", F.pmod(F.xxhash64(*key), F.lit(POSITIONS)).cast("int")))
    counts = dict(placed.groupBy("position").agg(F.sum("copies")).collect())
    pieces = allot([counts.get(k, 0) for k in range(POSITIONS)], ring(shards, nodes), shards)
    plan = docs.sparkSession.createDataFrame(pieces, "position int, first long, last long, shard int, slot long")

    until = F.sum("copies").over(Window.partitionBy("position").orderBy(*key))
    ranked = placed.withColumn("until", until).withColumn("since", F.col("until") - F.col("copies") + 1)
    met = (ranked.join(plan, "position").where("since <= last and until >= first")
           .withColumn("since", F.greatest("since", "first")).withColumn("until", F.least("until", "last")))
    some = met.withColumn("since", F.explode(F.sequence("since", "until", F.lit(COPIES).cast("long"))))
    row = F.explode(F.sequence("since", F.least("until", F.col("since") + COPIES - 1)))
    return some.withColumn("row", row).select(
        *key, "shard", (F.col("slot") + F.col("row") - F.col("first")).alias("slot"))
