"""Near-duplicate embeddings: pairs that fall close together in many one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from dockmart.llm.components import (
    blocked,
    connected_components,
    pairs_in_groups,
    spanning_links,
    whole_groups,
)
from dockmart.llm.shared import durable, in_python

#: Projections whose windows are counted, and standard deviations of a pair's distance in a window.
PROJECTIONS, REACH = 16, 2.0
#: Vectors that share a cell on average, and the share of pairs at the threshold to be found.
CELL_ROWS, RECALL = 256, 0.97
SEED = 20_011


class Plan:
    """Cells, windows and the least count of collisions, calibrated for pairs at the threshold.

    Two unit vectors at cosine c lie sqrt(2 - 2c) apart, so their Gaussian projections differ
    by a normal value of that deviation, and a random hyperplane separates them with probability
    acos(c) / pi. From this follow how many collisions all but a few such pairs have, and how many
    tables of cells it takes until they have met in one.
    """

    def __init__(self, rows: int, cosine: float) -> None:
        self.cosine = cosine
        self.window = REACH * math.sqrt(2 - 2 * cosine)
        inside = math.erf(REACH / math.sqrt(2))
        chance = [math.comb(PROJECTIONS, k) * inside**k * (1 - inside) ** (PROJECTIONS - k) for k in range(PROJECTIONS + 1)]
        self.count = max(k for k in range(PROJECTIONS + 1) if sum(chance[k:]) >= 1 - (1 - RECALL) / 4)
        self.bits = max(0, math.ceil(math.log2(max(1, rows / CELL_ROWS))))
        together = (1 - math.acos(cosine) / math.pi) ** self.bits
        self.tables = 1 if together == 1 else math.ceil(math.log((1 - RECALL) / 2) / math.log(1 - together))

    def directions(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Normals of the cells' hyperplanes and the counted directions, the same in every task."""
        random = np.random.default_rng(SEED + size)
        return random.standard_normal((size, self.tables * self.bits)), random.standard_normal((size, PROJECTIONS))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        signs = (unit @ self.directions(unit.shape[1])[0] > 0).reshape(len(unit), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equal length as double-precision unit vectors."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _by_size(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    sizes = table.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        yield size, np.flatnonzero(sizes == size)


def _cells(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for _, rows in _by_size(table):
            part = table.take(pa.array(rows)).combine_chunks()
            cells = plan.cells(_unit(part.column("embedding").chunk(0)))
            for number in range(plan.tables):
                out = part.append_column("number", pa.array(np.full(len(rows), number, dtype=np.int32)))
                yield from out.append_column("cell", pa.array(cells[:, number])).combine_chunks().to_batches()


def _links(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    for table, groups in whole_groups(batches, ["size", "number", "cell", "low", "high"]):
        for size, rows in _by_size(table):
            part = table.take(pa.array(rows)).combine_chunks()
            unit = _unit(part.column("embedding").chunk(0))
            lines = (unit @ plan.directions(size)[1]).astype(np.float32)
            order = np.lexsort((lines[:, 0], groups[rows]))
            unit, lines, group = unit[order], np.ascontiguousarray(lines[order]), groups[rows][order]
            node, copies, number, block, low, high = (
                part.column(name).to_numpy()[order] for name in ("node", "copies", "number", "block", "low", "high"))
            cells = plan.cells(unit)
            # The first line only ends the search, three deviations away; the others are counted.
            wide = np.float32(plan.window * 1.5)

            def near(i, j, unit=unit, lines=lines, number=number, block=block, low=low, high=high, cells=cells):
                hit = np.count_nonzero(np.abs(lines[i] - lines[j]) <= plan.window, axis=1) >= plan.count
                i, j = i[hit], j[hit]
                close = np.einsum("ij,ij->i", unit[i], unit[j]) >= plan.cosine
                # A pair counts in the first table that brings it together, and in its own pair of blocks.
                earlier = np.arange(plan.tables) < number[i][:, None]
                close &= ~((cells[i] == cells[j]) & earlier).any(axis=1)
                close &= (np.minimum(block[i], block[j]) == low[i]) & (np.maximum(block[i], block[j]) == high[i])
                hit[hit] = close
                return hit

            a, b = pairs_in_groups(group, near, lambda i, j, x=lines[:, 0], w=wide: x[j] - x[i] <= w)
            degree = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            linked = np.flatnonzero(degree)
            left, right = spanning_links(node[a], node[b])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([node[linked], left])),
                pa.array(np.concatenate([node[linked], right])),
                pa.array(np.concatenate([degree[linked], np.zeros(len(left))]).astype(np.int64))], ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, block_rows: int = 2048) -> DataFrame:
    """Group embeddings that chains of pairs with at least this cosine connect.

    Takes ``vec_id`` and ``embedding`` and returns one row a vector: ``n_links``, how many others it is
    linked with; ``component_id``, the smallest vec_id it can reach; ``kept``, whether that is itself.
    Vectors are dealt to cells by random hyperplanes, in several tables. Within a cell they are
    sorted along projections, collisions in windows around each vector are counted, and pairs with
    enough of them are verified in double precision, so no reported link is wrong, and at least
    0.97 of pairs at the threshold are found, nearly all of closer ones. Equal vectors are one
    node; large cells are compared in blocks; each link is counted where it is first met, and only
    as many links as connect a group leave a task.

    Null, empty and zero vectors and those with a null or non-finite component have no links.
    Vectors of different lengths are never compared. Repeated rows count as vectors of their own.
    """
    # Single precision stays as it is while vectors are shuffled; cosines are computed in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    value = F.col("embedding").cast(kind)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", value.alias("embedding"), usable.alias("usable"))
    nodes = durable(rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                    .withColumn("size", F.size("embedding")).withColumn("node", F.xxhash64("embedding")))
    plan = Plan(nodes.count(), cosine)
    schema = f"embedding {kind}, copies long, size int, node long, number int, cell long"
    celled = in_python(nodes.select("embedding", "copies", "size", "node"), partial(_cells, plan=plan), schema)
    groups = blocked(celled, ["size", "number", "cell"], "node", block_rows)
    links = durable(in_python(groups, partial(_links, plan=plan), "a long, b long, links long"))

    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(links).withColumnRenamed("component", "part")
    known = durable(nodes.select("node", "first", "copies").join(linked, "node", "left").join(parts, "node", "left")
                    .withColumn("part", F.coalesce("part", "node")))
    least = known.groupBy("part").agg(F.min("first").alias("component_id"))
    known = known.join(least, "part").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    keyed = rows.select("vec_id", F.when(F.col("usable"), F.xxhash64("embedding")).alias("node"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
