"""SimHash near-duplicates: fingerprints of word shingles, matched through shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockmart.llm.components import (
    blocked,
    connected_components,
    pairs_in_groups,
    spanning_links,
    whole_groups,
)
from dockmart.llm.shared import durable, in_python, slices

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
#: Shingles whose bits are counted together: 64 bytes each.
CHUNK = 65_536


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text, 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. Every shingle of ``shingle_words``
    words counts as often as it occurs; a shorter text is one shingle. A bit is 1 if it is set in
    more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    size = min(shingle_words, len(words))
    stops = (ends[size - 1:] - 1).tolist()
    starts = [0, *ends[: len(stops) - 1].tolist()]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), CHUNK):
        part = slice(at, at + CHUNK)
        hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts[part], stops[part], strict=True)],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(stops)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def _close(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for table, group in whole_groups(batches, ["mask", "shared", "low", "high"]):
        bits = table.column("bits").to_numpy()
        a, b = pairs_in_groups(group, lambda i, j, x=bits: np.bitwise_count((x[i] ^ x[j]).view(np.uint64)) <= max_bits)
        a, b = spanning_links(bits[a], bits[b])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def block_masks(max_bits: int, spare: int = 2) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on at least one.

    64 bits are cut into ``max_bits + spare`` blocks. At most ``max_bits`` blocks can differ, so
    some ``spare`` blocks agree in full; each choice of that many blocks is a mask.
    """
    edges = np.linspace(0, 64, max_bits + spare + 1).round().astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) - (1 << 64 if sum(chosen) >> 63 else 0) for chosen in combinations(blocks, spare)]


def spare_blocks(rows: int, max_bits: int, group_rows: int = 64) -> int:
    """How many blocks a mask needs so that few of this many random fingerprints share its bits.

    Longer masks need more copies of each fingerprint, but keep the compared groups small at any size.
    """
    return next((spare for spare in range(2, 6) if rows <= group_rows << 64 * spare // (max_bits + spare)), 6)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, block_rows: int = 1024) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns one row a document with
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id that a chain of
    links reaches. Equal fingerprints are one node, so copies cost nothing; distinct ones meet if
    they share the bits of a mask, and are compared in groups of at most twice ``block_rows``.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows each
    get their row; a null doc_id never names a component unless all its documents have none.
    """
    prints = durable(in_python(docs.select("doc_id", "text"), partial(_fingerprints, shingle_words=shingle_words), "doc_id long, bits long"))
    spare = spare_blocks(prints.count(), max_bits)
    masks = F.explode(F.array(*(F.lit(m).cast("long") for m in block_masks(max_bits, spare))))
    keyed = (prints.select("bits").distinct().withColumn("mask", masks)
             .withColumn("shared", F.col("bits").bitwiseAND(F.col("mask"))))
    links = in_python(blocked(keyed, ["mask", "shared"], "bits", block_rows),
                      partial(_close, max_bits=max_bits), "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("bits"), "component")
    linked = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).join(groups, "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    linked = durable(linked)
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(least, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    All columns are kept. Rows that share a doc_id are one document and stay or go together;
    rows without a doc_id stay.
    """
    gone = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
