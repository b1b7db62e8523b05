"""The prefix trie of all conversations: what is shared by those that begin alike, such as one system prompt.

Conversations are sorted by their turns and cut into range shards. A node, the conversations that
begin with the same turns, is then a run of neighbours. Each shard finds its nodes by numpy; only the
nodes that reach over a shard's edge exist in parts, which are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockmart.llm.shared import in_python, stored, with_package

#: Turns that a shard holds on average once there is more than one shard for each partition.
SHARD_TURNS = 250_000
#: Columns of one padded matrix; longer conversations go on in the next one.
WIDTH = 16
NO_ID = np.iinfo(np.int64).max
PARTS = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_hash binary, ends array<long>")


def turn_id(role: Column, text: Column) -> Column:
    """128 bits that stand for a turn."""
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(shard: pa.Table, width: int = WIDTH) -> pa.Table:
    """All nodes of one shard's conversations, complete or, if ``key`` is set, the shard's part of them.

    ``side`` is 0 for the shard's own conversations, -1 for the last one before the shard and 1 for
    the first one after it. These two only show which nodes go on there.
    """
    shard = shard.combine_chunks()
    side, conv = shard["side"].to_numpy(), pc.fill_null(shard["conv_id"], NO_ID).to_numpy()
    lengths = pc.list_value_length(shard["ids"]).to_numpy().astype(np.int64)
    first = np.cumsum(lengths) - lengths
    ids = np.frombuffer(b"".join(pc.list_flatten(shard["ids"]).to_pylist()), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    words = pc.list_flatten(shard["words"]).to_numpy()
    own = (side == 0).astype(np.int64)

    def level(rows: np.ndarray, starts: np.ndarray, depth: int, parents: np.ndarray) -> dict[str, np.ndarray]:
        """The nodes of one depth from its rows in order and where each node starts."""
        heads = rows[starts]
        return {"head": heads, "depth": np.full(len(heads), depth), "parent": parents,
                "convs": np.add.reduceat(own[rows], starts), "least": np.minimum.reduceat(conv[rows], starts),
                "before": np.logical_or.reduceat(side[rows] < 0, starts), "after": np.logical_or.reduceat(side[rows] > 0, starts),
                "words": np.maximum.reduceat(words[first[rows] + depth - 1], starts) if depth else np.zeros(1, dtype=np.int64)}

    node = np.zeros(len(side), dtype=np.int64)
    levels, known = [level(np.arange(len(side)), np.array([0]), 0, np.array([-1]))], 1
    rows = np.flatnonzero(lengths)
    for left in range(0, int(lengths.max()), width):
        rows = rows[lengths[rows] > left]
        columns = left + np.arange(width)
        present = columns < lengths[rows, None]
        matrix = np.where(present[..., None], ids[np.minimum(first[rows, None] + columns, len(ids) - 1)], 0)
        order = np.lexsort([*matrix.reshape(len(rows), -1).T[::-1], node[rows]])
        rows, matrix, present = rows[order], matrix[order], present[order]
        change = np.ones(present.shape, dtype=bool)
        change[1:] = (matrix[1:] != matrix[:-1]).any(axis=2) | (present[1:] != present[:-1])
        change[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        change = np.logical_or.accumulate(change, axis=1)
        for column in range(min(width, int(lengths[rows].max()) - left)):
            here = present[:, column]
            live, new = rows[here], change[here, column]
            starts = np.flatnonzero(new)
            levels.append(level(live, starts, left + column + 1, node[live[starts]]))
            node[live] = known + np.cumsum(new) - 1
            known += len(starts)

    nodes = {name: np.concatenate([x[name] for x in levels]) for name in levels[0]}
    parent, convs, before = nodes["parent"], nodes["convs"], nodes["before"]
    held, split = convs > 0, before | nodes["after"]
    inner = np.bincount(parent[1:], minlength=known) > 0
    children = np.bincount(parent[1:][(held & ~before)[1:]], minlength=known)
    leaves = (held & ~inner & ~nodes["after"]).astype(np.int64)
    saved = nodes["words"] * np.where(before, convs, convs - 1) * held
    stop = known
    for part in reversed(levels[1:]):
        start = stop - len(part["head"])
        np.add.at(leaves, parent[start:stop], leaves[start:stop])
        np.add.at(saved, parent[start:stop], saved[start:stop])
        stop = start

    keys: dict[int, bytes] = {-1: b""}
    for k in np.flatnonzero(split | (np.arange(known) == 0)).tolist():
        turn = ids[first[nodes["head"][k]] + nodes["depth"][k] - 1].tobytes() if k else b""
        keys[k] = md5(keys[int(parent[k])] + turn).digest()
    ended = np.flatnonzero(own)
    ended = ended[np.lexsort((conv[ended], node[ended]))]
    cuts = np.flatnonzero(np.diff(node[ended])) + 1
    ends = {int(node[run[0]]): conv[run] for run in np.split(ended, cuts) if len(run)}
    nothing = sha256(b"").digest()
    hashes = [None if k in keys else sha256(_joined(ends[k]).encode()).digest() if k in ends else nothing for k in range(known)]
    table = pa.table({
        "key": pa.array([keys.get(k) for k in range(known)], pa.binary()),
        "parent_key": pa.array([keys.get(k) if k >= 0 else None for k in parent.tolist()], pa.binary()),
        "depth": nodes["depth"], "conv_id": nodes["least"],
        "parent_conv_id": pa.array(nodes["least"][parent], pa.int64()), "n_convs": convs, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends_hash": pa.array(hashes, pa.binary()),
        "ends": pa.array([ends.get(k, []) if k in keys else None for k in range(known)], pa.list_(pa.int64()))})
    return table.filter(pa.array(held))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each key as they stream by in order, whatever their number."""
    current, running = None, sha256()
    for batch in batches:
        keys = batch.column("key").to_pylist()
        found = []
        for key, conv_id in zip(keys, batch.column("conv_id").to_pylist(), strict=True):
            if key != current:
                found += [(current, running.digest())] if current is not None else []
                current, running = key, sha256(str(conv_id).encode())
            else:
                running.update(f",{conv_id}".encode())
        yield _hashed(found)
    yield _hashed([(current, running.digest())] if current is not None else [])


def _hashed(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["key", "all_ends"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the prefix trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered by turn with nulls first;
    turns of one number are ordered by a checksum. Null roles and texts count as empty.
    ``conversations`` may name ids that count even if they have no turn. Rows without a
    conv_id are left out, other columns are ignored, and no conversations give no nodes.

    Returns ``conv_id``, the node's smallest member; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves`` below it or itself;
    ``saved_tokens``, the words that need not be processed again if every shared turn below it is
    processed once; ``ends_sha256`` of the ids that end there, ascending and joined by commas.

    Texts become 128-bit ids before anything is shuffled. One conversation must fit in memory with 20 bytes
    a turn. Copies of one conversation are spread over shards; only the hash over their ids, which can't
    be cut, is one task's, and it streams them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.select("conv_id", F.struct("turn", turn_id(role, text).alias("id"), word_count(text).cast("long").alias("words")).alias("at"))
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id", F.lit(None).cast(known.schema["at"].dataType).alias("at")))
    listed = known.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    listed = stored(listed.select("conv_id", F.col("at.id").alias("ids"), F.col("at.words").alias("words")))

    total = listed.agg(F.sum(F.size("ids"))).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    ranges = stored(listed.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id()))
    along = Window.orderBy("shard")
    edges = ranges.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last")).select(
        "shard", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    edges = edges.select("shard", F.explode(F.create_map(F.lit(-1), F.col("before"), F.lit(1), F.col("after"))).alias("side", "ids"))
    edges = edges.where("ids is not null").select(
        "shard", "side", F.lit(None).cast("long").alias("conv_id"), "ids", F.transform("ids", lambda _: F.lit(0).cast("long")).alias("words"))
    rows = ranges.select("shard", F.lit(0).alias("side"), "conv_id", "ids", "words").unionByName(edges)
    parts = stored(with_package(rows).groupBy("shard").applyInArrow(lambda shard: shard_nodes(shard), PARTS))

    split = parts.where("key is not null")
    streamed = split.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = stored(split.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
                    .join(in_python(streamed, _ends, "key binary, all_ends binary"), "key", "left"))
    columns = ["parent_key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_hash"]
    nodes = parts.where("key is null").select(*columns).unionByName(joined.select(
        *columns[:3], F.lit(None).cast("long").alias("parent_conv_id"), *columns[4:8],
        F.coalesce("all_ends", F.unhex(F.sha2(F.lit(""), 256))).alias("ends_hash")))
    names = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    return nodes.join(names, "parent_key", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("named", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.lower(F.hex("ends_hash")).alias("ends_sha256"))
