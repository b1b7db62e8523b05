"""A Merkle tree over all rows: one root digest pins the dataset, and a short proof checks a single row against it.

Rows of one group (a language, say) form a subtree, ordered by id; the roots of the subtrees, ordered
by group, form the tree above them. Digests are lowercase SHA-256 hex; a node is the digest of its
two children's text, or of the only one where a level has an odd number.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockmart.llm.shared import stored, with_package

#: Levels that one task reduces by itself: a superblock has up to 4,096 nodes.
LEVELS = 12
#: Order and name of the subtrees: rows without a group come first.
NO_GROUP, IN_GROUP = "-", "_"


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to where it is one node of a tree with ``size`` nodes at its base."""
    levels = [nodes]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest("".join(below[k:k + 2])) for k in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], position: int) -> list[str]:
    """What stands beside a node's ancestors: ``<`` and a digest to the left, ``>`` to the right, or nothing."""
    found = []
    for nodes in levels[:-1]:
        beside = position ^ 1
        found.append(("<" if beside < position else ">") + nodes[beside] if beside < len(nodes) else "")
        position >>= 1
    return found


def fold(leaf: str, proof: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for step in proof:
        leaf = _digest(step[1:] + leaf if step[:1] == "<" else leaf + step[1:])
    return leaf


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its tree and the tree's ``size``.

    Nodes are dealt to ranges, and only the number of nodes in each range is added up over ranges.
    """
    order = ["tree", *order, "row"]
    ranges = stored(nodes.withColumn("row", F.monotonically_increasing_id())
                    .repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    held = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("held")).select(
        "tree", "range", F.sum("held").over(tree).alias("size"),
        (F.sum("held").over(tree.orderBy("range")) - F.col("held")).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order[1:])) - 1
    return (ranges.withColumn("place", place).join(held, ["tree", "range"])
            .withColumn("position", F.col("before") + F.col("place")).drop("row", "range", "place", "before"))


def _superblock(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", height))


def _reduced(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock, numbered like the superblocks."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        first, nodes = block.iloc[0], block.sort_values("position")["node"].tolist()
        size = -(-first["size"] >> height)
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["block"]], "size": [size],
                             "node": climb(nodes, int(first["size"]), height)[-1]})

    blocks = _superblock(with_package(nodes).select("tree", "position", "size", "node"), height).groupBy("tree", "block")
    return stored(blocks.applyInPandas(reduce, "tree string, position long, size long, node string"))


def _outer(nodes: DataFrame, height: int) -> DataFrame:
    """For each node the siblings on the way to its tree's root (``outer``), and that root (``top``)."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "position", F.array().cast("array<string>").alias("outer"), F.col("node").alias("top"))

    def join(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("position")
        levels, above = climb(inner["node"].tolist(), int(inner["size"].iloc[0]), height), above.iloc[0]
        return pd.DataFrame({"tree": inner["tree"], "position": inner["position"], "top": above["top"],
                             "outer": [siblings(levels, k) + list(above["outer"]) for k in range(len(inner))]})

    above = _outer(_reduced(nodes, height), height).withColumnRenamed("position", "block")
    return (_superblock(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInPandas(join, "tree string, position long, outer array<string>, top string"))


def _prove(leaves: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    leaves = leaves.sort_values("position")
    above = above.iloc[0]
    nodes = leaves["node"].tolist()
    levels = climb(nodes, int(leaves["size"].iloc[0]), height)
    proofs = [siblings(levels, k) + list(above["outer"]) for k in range(len(nodes))]
    folded = [fold(now or leaf, proof) for now, leaf, proof in zip(leaves["found"], nodes, proofs, strict=True)]
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": nodes, "subroot": above["subroot"], "root": above["root"],
                         "proof": proofs, "folded_root": folded, "verified": [root == above["root"] for root in folded]})


def merkle_manifest(docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                    group: str = "lang", found: Column | None = None, height: int = LEVELS) -> DataFrame:
    """The place of every row in the Merkle tree of a dataset, and whether the row still belongs there.

    Returns ``doc_id``; ``leaf``, the row's digest over ``fields``; ``subroot`` of its group and
    ``root`` of the dataset; ``proof``, the siblings from leaf to root (see ``siblings``);
    ``folded_root``, which follows from the proof and the row's digest as found now; ``verified``,
    whether that is the root. ``found`` is that digest as an expression over the rows, null where
    nothing changed; by default no row has.

    Leaves are numbered by range, cut into superblocks of ``2 ** height``, and each superblock is reduced to
    one node. Those few nodes make the tree above. Then each superblock's leaves meet the outer
    nodes that their proofs need in one task, whatever the size of the group. Texts never move.
    Fields may be null. Repeated rows are leaves of their own, next to each other. A table
    without rows gives none. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit(IN_GROUP), F.col(group).cast("string")), F.lit(NO_GROUP))
    leaves = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest(*map(F.col, fields)).alias("node"),
        (F.lit(None) if found is None else found).cast("string").alias("found")))
    leaves = stored(_numbered(leaves, ["doc_id", "node", "found"]))
    blocks = stored(_outer(_reduced(leaves, height), height))
    groups = blocks.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node"))
    groups = stored(_numbered(groups, ["group"]))
    above = groups.select("position", F.col("group").alias("tree"), F.col("node").alias("subroot")).join(
        _outer(groups, height).select("position", F.col("outer").alias("last"), F.col("top").alias("root")), "position").drop("position")
    needed = blocks.join(above, "tree").select(
        "tree", F.col("position").alias("block"), F.concat("outer", "last").alias("outer"), "subroot", "root")
    # Pandas would turn numbers with nulls among them into floats, so ids pass as text.
    leaves = _superblock(leaves, height).withColumn("doc_id", F.col("doc_id").cast("string"))
    proven = leaves.groupBy("tree", "block").cogroup(needed.groupBy("tree", "block")).applyInPandas(
        lambda rows, outer: _prove(rows, outer, height), "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean")
    return proven.withColumn("doc_id", F.col("doc_id").cast("long"))
