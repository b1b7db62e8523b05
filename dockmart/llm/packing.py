"""Packing token sequences into windows of several lengths with almost no padding."""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dockmart.llm.shared import in_python, slices
from dockmart.llm.tokens import default_tokenizer, encoder, read_model

TIERS = (256, 512, 1024)
STEP_TOKENS = 16 * 1024
#: Text that is encoded at once, and pieces of text that are remembered: encoding takes many times the memory of its text.
ENCODED_BYTES, REMEMBERED = 500_000, 125_000
COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, window long, step_id long")


class Piece(NamedTuple):
    """A run of one document's ids; sorted by length."""

    length: int
    doc: int
    start: int


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack pieces no longer than the largest tier into windows that are filled exactly.

    The longest piece left opens a window of the smallest tier that holds it. The gap takes the
    longest shorter piece that fits, again and again; when none fits, the shortest piece is cut.
    Returns the windows with their sizes, and the pieces of one that could not be filled; with
    ``last`` that one is closed with padding instead.
    """
    pieces, windows = sorted(pieces), []
    while pieces:
        size = next(tier for tier in tiers if tier >= pieces[-1].length)
        window, gap = [], size
        while gap and pieces:
            fits = bisect_right(pieces, gap, key=lambda piece: piece.length)
            piece = pieces.pop(fits - 1 if fits else 0)
            if piece.length > gap:
                insort(pieces, Piece(piece.length - gap, piece.doc, piece.start + gap))
                piece = Piece(gap, piece.doc, piece.start)
            window.append(piece)
            gap -= piece.length
        if gap and not last:
            return windows, window
        windows.append((size, window))
    return windows, []


def balanced_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """A step number for each window so that steps hold nearly equal numbers of tokens."""
    steps = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    dealt = [0] * len(sizes)
    for window in sorted(range(len(sizes)), key=lambda x: -sizes[x]):
        tokens, dealt[window] = steps[0]
        heapq.heapreplace(steps, (tokens + sizes[window], dealt[window]))
    return dealt


def _encoded(batch: pa.RecordBatch, model: bytes) -> Iterator[np.ndarray]:
    """The ids of each text, encoded in small parts whose memory is given back before the next one."""
    for part in slices(iter([batch]), most=ENCODED_BYTES):
        yield from encoder(model, REMEMBERED).encode(part.column("text"))
        pa.default_memory_pool().release_unused()


def _pack(batches: Iterator[pa.RecordBatch], model: bytes, tiers: tuple[int, ...], step_tokens: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(column.split()[0], pa.int64()) for column in COLUMNS.split(", ")])
    first_id = TaskContext.get().partitionId() << 36
    sequences = steps = 0
    left: list[Piece] = []
    docs: dict[int, tuple[int | None, np.ndarray]] = {}
    met = 0
    parts = slices(batches)
    batch = next(parts, None)
    while batch is not None:
        windows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _encoded(batch, model), strict=True):
            docs[met] = doc_id, ids
            full = len(ids) // tiers[-1] * tiers[-1]
            windows += [(tiers[-1], [Piece(tiers[-1], met, at)]) for at in range(0, full, tiers[-1])]
            left += [Piece(len(ids) - full, met, full)] if len(ids) > full else []
            met += 1
        batch = next(parts, None)
        more, left = fill_windows(left, tiers, last=batch is None)
        windows += more
        dealt = balanced_steps([size for size, _ in windows], step_tokens)
        rows = []
        for (size, window), step in zip(windows, dealt, strict=True):
            offset = 0
            for length, doc, start in window:
                doc_id, ids = docs[doc]
                crc = crc32(ids[start:start + length].tobytes())
                rows.append((doc_id, start, length, crc, len(ids), first_id + sequences, offset, size, first_id + steps + step))
                offset += length
            sequences += 1
        steps += max(dealt, default=-1) + 1
        docs = {piece.doc: docs[piece.doc] for piece in left}
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else
                                         [pa.array([], pa.int64())] * len(schema), schema=schema)


def pack(docs: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack all documents into windows of the given lengths, one row for each piece of a document.

    Documents are encoded and end with id 0. Parts as long as the largest tier are windows of
    their own. What is left of a document goes to the shortest tier that holds it; gaps in longer
    windows are filled with shorter pieces, and cut ones where none fits, so only the last window
    of a partition holds padding. Windows are dealt to training steps of nearly equal token counts.

    Returns ``doc_id``; ``start``, ``length``, ``ids_crc32`` of the piece; ``doc_tokens``;
    ``sequence_id`` and ``offset`` of its place; ``window``, the window's length; ``step_id``.
    Each partition packs its own rows as it reads them, so nothing is shuffled and memory does not
    grow with the input. Null and empty texts are one end id. Repeated rows are packed again.
    """
    model = read_model(tokenizer or default_tokenizer())
    return in_python(docs.select("doc_id", "text"), partial(_pack, model=model, tiers=tuple(sorted(tiers)), step_tokens=step_tokens), COLUMNS)
