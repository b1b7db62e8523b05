"""Connected components of a link graph, and the links inside large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockmart.llm.shared import durable


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one type. Each round gives every node its
    smallest neighbour as parent, follows parents to their roots and contracts the graph to
    the roots, so the number of rounds grows with the logarithm of the longest path. Nodes
    are aggregated before they are shuffled, and all joins have one row a node on one side,
    so Spark can split a node that very many links share. Returns ``node``, ``component``;
    nodes without a link to another node are absent. Null nodes link with nothing.
    """
    open_links = durable(links.select("a", "b").where("a <> b").distinct())
    found = None
    while not open_links.isEmpty():
        both = open_links.union(open_links.select("b", "a"))
        parents = _roots(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("parent")))
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            found = durable(found.join(step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")))
        of_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        of_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        open_links = durable(
            open_links.join(of_a, "a").join(of_b, "b").where("pa <> pb")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct())
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).where("false")
    return found


def _roots(parents: DataFrame) -> DataFrame:
    """Replace each parent by the root above it; parents are never larger than their nodes."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = durable(parents.join(above, "parent").select(
            "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")


def blocked(keyed: DataFrame, keys: list[str], row: str, block_rows: int) -> DataFrame:
    """Deal rows that share a key into groups of bounded size in which every pair still meets.

    A key with up to ``block_rows`` rows is one group. A larger one is cut into blocks by a hash
    of column ``row``, and each pair of blocks is a group of its own, so no task needs a whole
    hot key. Keys of a single row are left out. Adds ``block`` (the row's own), ``low`` and
    ``high`` (the group's pair of blocks).
    """
    sizes = keyed.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    dealt = (keyed.join(sizes, keys).withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("rows", "blocks", "other"))
    group = [*keys, "low", "high"]
    return dealt.repartition(*group).sortWithinPartitions(*group)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted Arrow batches regrouped so that none of their groups is cut, with each row's group number."""
    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        group = _group_numbers(table, keys)
        start = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if start:
            yield table.slice(0, start), group[:start]
        kept = table.slice(start).combine_chunks()
    if kept is not None and kept.num_rows:
        yield kept, _group_numbers(kept, keys)


def _group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(changed)


def pairs_in_groups(group: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                    within: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs inside the groups of sorted rows for which ``near`` holds.

    ``within`` may end the search of a row early: once false for a row and a later one, it must
    be false for all rows after that one.
    """
    first, second, step = [], [], 1
    left = np.arange(len(group) - 1)
    while len(left):
        left = left[left + step < len(group)]
        left = left[group[left + step] == group[left]]
        if within is not None:
            left = left[within(left, left + step)]
        hit = left[near(left, left + step)]
        first.append(hit)
        second.append(hit + step)
        step += 1
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *first]), np.concatenate([empty, *second])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes as the given ones: each node with its smallest reachable one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
