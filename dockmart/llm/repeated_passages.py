"""Removes word runs that occur more than once in a corpus, with suffix automata over the passages that may repeat.

Every window of words is filed under one short run inside it, its anchor: the one with the smallest
hash. Equal windows choose equal anchors, so only passages around anchors that occur twice can
repeat. These passages are the reference. It is cut into shards by anchor; a task builds the suffix
automaton of its shard and streams the shard's passages through it.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import partial
from hashlib import md5
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockmart.llm.shared import in_python, slices, stored, with_package

#: Words of an anchor.
ANCHOR = 8
#: Passages that share one automaton, and those around one anchor beyond which each window is compared by itself.
SHARD_PASSAGES, MANY = 2_000, 4_000
#: Passages that a task remembers, of 100 bytes each.
SEEN = 500_000
#: A key is common if more than one row of so many has it, so there are fewer common keys than that.
COMMON = 1_000
#: Odd numbers that mix codes.
BASE = 0x2545F4914F6CDD1D
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word of the texts, and the text it stands in.

    The code is a sum over the word's bytes, each times a power of a base by its place. Running sums
    over all texts give it for all words at once; dividing by the power at the word's start makes equal words equal.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    apart = np.zeros(len(data) + 1, dtype=bool)
    apart[edges] = True
    word = ~SPACES[data]
    before, after = np.append(True, ~word[:-1])[:len(data)], np.append(~word[1:], True)[:len(data)]
    start = np.flatnonzero(word & (before | apart[:-1]))
    stop = np.flatnonzero(word & (after | apart[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
    codes = (sums[stop] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), len(data))[start]
    return codes, np.searchsorted(edges, start, side="right") - 1


def anchors(codes: np.ndarray, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and hash of each anchor, for the words of several documents in a row."""
    size = min(ANCHOR, window)
    grams = len(codes) - size + 1
    if len(codes) < window:
        return (np.zeros(0, dtype=np.int64),) * 3
    value = np.zeros(grams, dtype=np.uint64)
    for k in range(size):
        value = value * FACTOR + codes[k:k + grams]
    value = (value ^ value >> np.uint64(32)) * MIX
    value ^= value >> np.uint64(32)
    chosen = np.lib.stride_tricks.sliding_window_view(value, window - size + 1).argmin(axis=1)
    whole = np.flatnonzero(doc[:len(doc) - window + 1] == doc[window - 1:])
    at = chosen[whole] + whole
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (doc[whole[1:]] != doc[whole[:-1]]))) if len(at) else whole
    return whole[first], np.diff(np.append(first, len(at))), value[at[first]].view(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, doc = word_codes(batch.column("text"))
        start, windows, anchor = anchors(codes, doc, window)
        rows = batch.column("row").take(pa.array(doc[start]))
        start -= np.searchsorted(doc, doc[start])
        yield pa.RecordBatch.from_arrays([rows, pa.array(anchor), pa.array(start), pa.array(windows)], ["row", "anchor", "start", "windows"])


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the passages around a document's shared anchors; those met lately are named without their words."""
    seen: set[bytes] = set()
    for batch in slices(batches):
        if len(seen) > SEEN:
            seen.clear()
        found = []
        for row, text, places in zip(*(batch.column(x).to_pylist() for x in ("row", "text", "places")), strict=True):
            words = text.encode().split()
            for place in places:
                start = place["start"]
                passage = b" ".join(words[start:start + place["windows"] + window - 1])
                name = md5(passage).digest()
                found.append((row, start, place["anchor"], name, None if name in seen else passage.decode()))
                seen.add(name)
        columns = zip(*found, strict=True) if found else [[]] * 5
        types = (pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["row", "start", "anchor", "passage_id", "passage"])


class SuffixAutomaton:
    """All word runs of some passages, with the number of places where each occurs."""

    def __init__(self) -> None:
        self.following: list[dict[bytes, int]] = [{}]
        self.shorter, self.length, self.places = [-1], [0], [0]

    def _state(self, following: dict[bytes, int], shorter: int, length: int) -> int:
        self.following.append(following)
        self.shorter.append(shorter)
        self.length.append(length)
        self.places.append(0)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, reached: int) -> int:
        """Give the runs of ``reached`` that end ``state``'s runs a state of their own."""
        own = self._state(dict(self.following[reached]), self.shorter[reached], self.length[state] + 1)
        self.shorter[reached] = own
        while state >= 0 and self.following[state].get(word) == reached:
            self.following[state][word] = own
            state = self.shorter[state]
        return own

    def add(self, words: list[bytes], places: int) -> None:
        last = 0
        for word in words:
            state, reached = last, self.following[last].get(word)
            if reached is None:
                last = self._state({}, 0, self.length[state] + 1)
                while state >= 0 and word not in self.following[state]:
                    self.following[state][word] = last
                    state = self.shorter[state]
                if state >= 0:
                    reached = self.following[state][word]
                    exact = self.length[reached] == self.length[state] + 1
                    self.shorter[last] = reached if exact else self._split(state, word, reached)
            else:
                last = reached if self.length[reached] == self.length[last] + 1 else self._split(last, word, reached)
            self.places[last] += places

    def close(self) -> None:
        """Count a run's places also for the runs that end it."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.places[self.shorter[state]] += self.places[state]

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that occurs at least twice."""
        state = length = 0
        for word in words:
            reached = self.following[state].get(word)
            while state and (reached is None or self.places[reached] < 2):
                state = self.shorter[state]
                length = self.length[state]
                reached = self.following[state].get(word)
            if reached is not None and self.places[reached] > 1:
                state, length = reached, length + 1
            yield length


def _repeated(shard: pa.Table, window: int) -> pa.Table:
    """The first words of all repeated windows of each passage."""
    gc.disable()  # an automaton is millions of small objects, none of them garbage
    automaton = SuffixAutomaton()
    passages = [passage.encode().split() for passage in shard["passage"].to_pylist()]
    for words, places in zip(passages, shard["places"].to_pylist(), strict=True):
        automaton.add(words, places)
    automaton.close()
    starts = [[k - window + 1 for k, length in enumerate(automaton.matches(words)) if length >= window] for words in passages]
    gc.enable()
    return pa.table({"passage_id": shard["passage_id"], "starts": pa.array(starts, pa.list_(pa.int64()))})


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for passage_id, passage, places in zip(*(batch.column(x).to_pylist() for x in ("passage_id", "passage", "places")), strict=True):
            words = passage.encode().split()
            runs = [md5(b" ".join(words[k:k + window])).digest() for k in range(len(words) - window + 1)]
            yield pa.RecordBatch.from_arrays([pa.array([passage_id] * len(runs), pa.binary()), pa.array(range(len(runs)), pa.int64()),
                                              pa.array(runs, pa.binary()), pa.array([places] * len(runs), pa.int64())], ["passage_id", "at", "run", "places"])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = []
        repeated = batch.column("repeated")
        for k, text in enumerate(batch.column("text").to_pylist()):
            words = (text or "").encode().split()
            kept = words
            if repeated[k].is_valid:
                starts = repeated[k].values.to_numpy()
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                kept = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
            found.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        text, n_words, n_removed = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text, pa.string()), pa.array(n_words, pa.int64()),
                                          pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def _matched(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Join stored rows with a stored table of one row for each key, without gathering the rows of common keys."""
    common = rows.groupBy(key).count().where(F.col("count") > rows.count() / COMMON).select(key)
    common = F.broadcast(stored(common))
    return (rows.join(F.broadcast(keyed.join(common, key, "left_semi")), key)
            .unionByName(rows.join(common, key, "left_anti").join(keyed, key)))


def drop_repeated_passages(docs: DataFrame, window: int = 50, shard_passages: int = SHARD_PASSAGES, many: int = MANY) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts anywhere else.

    Words are what ASCII white space separates. All occurrences go, the first included, and also
    those within one document. Returns ``doc_id``; ``text``, the words that are left, with single spaces;
    ``n_words`` before; ``n_removed``. Null and empty texts have no words. Repeated rows repeat
    each other, so their long runs go. A null doc_id is kept. Other columns are ignored.

    Equal passages are counted before they meet in an automaton, so copies cost nothing. Where more than
    ``many`` different passages share an anchor, checksums of their single windows are
    counted instead, which spreads them over all tasks.
    """
    row = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row.alias("row"))
    found = stored(in_python(docs.select("row", "text"), partial(_anchored, window=window), "row binary, anchor long, start long, windows long"))
    shared = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    places = _matched(found, shared, "anchor").groupBy("row").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("places"))
    passages = stored(in_python(docs.select("row", "text").join(places, "row"), partial(_passages, window=window),
                                "row binary, start long, anchor long, passage_id binary, passage string"))

    distinct = stored(passages.groupBy("anchor", "passage_id").agg(F.first("passage", ignorenulls=True).alias("passage"), F.count(F.lit(1)).alias("places")))
    around = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("around"), F.sum("places").alias("all")).where(F.col("all") > 1)
    reference = distinct.join(around.drop("all"), "anchor")
    shards = distinct.count() // shard_passages + 1
    few = reference.where(F.col("around") <= many).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    by_automaton = (with_package(few).select("shard", "passage_id", "passage", "places").groupBy("shard")
                    .applyInArrow(lambda shard: _repeated(shard, window), "passage_id binary, starts array<long>"))
    windows = in_python(reference.where(F.col("around") > many).select("passage_id", "passage", "places"), partial(_windows, window=window),
                        "passage_id binary, at long, run binary, places long")
    twice = windows.groupBy("run").agg(F.sum("places").alias("all")).where(F.col("all") > 1).select("run")
    by_window = windows.join(twice, "run").groupBy("passage_id").agg(F.collect_list("at").alias("starts"))
    repeated = stored(by_automaton.where(F.size("starts") > 0).unionByName(by_window))

    starts = F.transform("starts", lambda start: start + F.col("start"))
    gone = (_matched(passages.select("row", "start", "passage_id"), repeated, "passage_id")
            .groupBy("row").agg(F.flatten(F.collect_set(starts)).alias("repeated")))
    return in_python(docs.join(gone, "row", "left").select("doc_id", "text", "repeated"), partial(_kept, window=window),
                     "doc_id long, text string, n_words long, n_removed long")
