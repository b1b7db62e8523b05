"""Finding benchmark items in training documents by a BM25 index with block-max WAND."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockmart.llm.shared import durable, in_python, slices, words_of

K1, B = 1.2, 0.75
#: Share of an item's highest possible score that a passage must reach.
THRESHOLD = 0.6
SHINGLE, OVERLAP = 5, 0.8
#: Postings under one maximum, and bytes of item text in one index; more items take more passes.
BLOCK, INDEX_BYTES = 32, 8_000_000
HITS = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


#: Beginnings of the Unicode names of characters in scripts that put no spaces between words.
UNSPACED = ("CJK ", "HIRAGANA ", "KATAKANA", "THAI ", "LAO ", "KHMER ", "MYANMAR ", "TIBETAN ")


class _Plain(dict):
    """What each character becomes, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        kind = unicodedata.category(character)
        if kind == "Cf" and character != "\u200b" or "\ufe00" <= character <= "\ufe0f":
            plain = ""  # invisible, such as a soft hyphen; U+200B is a space without width
        elif kind[0] not in "LMN":
            plain = " "
        else:
            plain = f" {character} " if unicodedata.name(character, "").startswith(UNSPACED) else character
        self[code] = plain
        return plain


_PLAIN = _Plain()


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of letters and digits in any script, whatever their case, width or punctuation.

    In scripts without spaces between words every character is a word.
    """
    if text and not text.isascii():
        text = unicodedata.normalize("NFKC", text).casefold().translate(_PLAIN)
    return words_of(text)


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and answer: its last sentence answers, or its last third if it has one sentence.

    A part shorter than SHINGLE words is extended into the other one, as far as the item goes.
    """
    sentences = [found for found in map(plain_words, re.split(r"(?<=[.?!])\s+|(?<=[。？！｡])", text)) if found]
    words = plain_words(text)
    answer = len(sentences[-1]) if len(sentences) > 1 else len(words) // 3
    return words[:max(len(words) - answer, SHINGLE)], words[-max(answer, SHINGLE):]


def places_of(words: list[bytes]) -> dict[bytes, int]:
    """For each word the places where it stands, as bits."""
    places: dict[bytes, int] = defaultdict(int)
    for k, word in enumerate(words):
        places[word] |= 1 << k
    return dict(places)


def share_in_order(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's words that stand in the passage in the same order, whatever stands between them."""
    places, everywhere = places_of(part), (1 << len(part)) - 1
    missing = everywhere
    for word in passage:
        common = missing & places.get(word, 0)
        missing = (missing + common | missing - common) & everywhere
    return 1 - missing.bit_count() / len(part)


def likeness(part: list[bytes], passage: list[bytes]) -> float:
    """One less the edits for each word, replaced, inserted or deleted, that turn the part into some stretch of the passage.

    Myers' bit vectors: ``up`` and ``down`` hold where the distance grows and falls along the part.
    """
    places, everywhere, last = places_of(part), (1 << len(part)) - 1, 1 << len(part) - 1
    up, down, edits = everywhere, 0, len(part)
    least = edits
    for word in passage:
        same = places.get(word, 0)
        level = ((same & up) + up ^ up) | same | down
        more, fewer = down | ~(level | up) & everywhere, up & level
        edits += bool(more & last) - bool(fewer & last)
        least = min(least, edits)
        more, fewer = more << 1, fewer << 1
        up, down = (fewer | ~(level | more)) & everywhere, more & level & everywhere
    return 1 - least / len(part)


def shingles(words: list[bytes], size: int = SHINGLE) -> set[bytes]:
    """All runs of ``size`` words; a shorter text is one run."""
    return {b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


class Index:
    """BM25 weights of benchmark items by term, as shares of each item's own score."""

    def __init__(self, items: list[tuple[int, str]], frequency: dict[bytes, int], count: int, mean_words: float) -> None:
        self.items, found = [], defaultdict(list)
        for item_id, text in sorted(items):
            words = plain_words(text)
            if not words:
                continue
            size = K1 * (1 - B + B * len(words) / mean_words)
            weights = {term: math.log(1 + (count - frequency[term] + 0.5) / (frequency[term] + 0.5)) * n * (K1 + 1) / (n + size)
                       for term, n in Counter(words).items()}
            total = sum(weights.values())
            for term, weight in weights.items():
                found[term].append((len(self.items), weight / total))
            self.items.append((item_id, words, shingles(words), [(part, shingles(part)) for part in question_and_answer(text)]))
        self.terms = {term: k for k, term in enumerate(found, 1)}
        self.postings = [([], [], [])] + [
            ([item for item, _ in hits], [weight for _, weight in hits],
             [max(weight for _, weight in hits[k:k + BLOCK]) for k in range(0, len(hits), BLOCK)]) for hits in found.values()]
        self.most = np.array([max(maxima, default=0.0) for *_, maxima in self.postings])
        #: Words of the longest item.
        self.span = max((len(words) for _, words, *_ in self.items), default=1)
        self._remember_phrases()

    def _remember_phrases(self) -> None:
        """Keep the hashes of runs of words, by length, of which every passage that passes verification has one.

        Changes to a fifth of the words of question and answer leave a run of this length between them.
        """
        runs = defaultdict(list)
        for _, words, _, parts in self.items:
            changes = sum(len(part) // SHINGLE for part in {tuple(part) for part, _ in parts})
            size = min(SHINGLE, math.ceil((len(words) - changes) / (changes + 1)))
            runs[size].append(self._runs(np.array([self.terms[word] for word in words], dtype=np.int64), size))
        self.runs = {}
        for size, hashes in runs.items():
            known = np.unique(np.concatenate(hashes))
            likely = np.zeros(1 << max(16, (16 * len(known)).bit_length()), dtype=bool)
            likely[known & len(likely) - 1] = True
            self.runs[size] = known, likely

    @staticmethod
    def _runs(codes: np.ndarray, size: int) -> np.ndarray:
        count = max(0, len(codes) - size + 1)
        hashes = np.zeros(count, dtype=np.int64)
        for k in range(size):
            hashes = (hashes + codes[k:k + count]) * 0x1E3779B97F4A7C15
            hashes ^= hashes >> 32
        return hashes

    def _phrases(self, codes: np.ndarray) -> np.ndarray:
        """Places where a run of words stands in an item; a passage without one cannot pass verification."""
        found = [np.zeros(0, dtype=np.int64)]
        for size, (known, likely) in self.runs.items():
            hashes = self._runs(codes, size)
            places = np.flatnonzero(likely[hashes & len(likely) - 1])
            nearest = np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)
            found.append(places[known[nearest] == hashes[places]])
        return np.concatenate(found)

    def search(self, terms: list[int], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All items whose score for these terms reaches the threshold, by block-max WAND."""
        cursors = [[self.postings[term][0][0], term, 0] for term in terms]
        hits = []
        while cursors:
            cursors.sort()
            bound = 0.0
            for pivot, (item, term, _) in enumerate(cursors):
                bound += self.most[term]
                if bound >= threshold:
                    break
            else:
                break
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block_bound, following = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.items)
            for _, term, at in cursors[:pivot + 1]:
                own, _, maxima = self.postings[term]
                block = bisect_left(own, item, at) // BLOCK
                if block < len(maxima):
                    block_bound += maxima[block]
                    following = min(following, own[min(len(own), (block + 1) * BLOCK) - 1] + 1)
            target = max(item + 1, following)
            if block_bound >= threshold:
                score, target = 0.0, item + 1
                for _, term, at in cursors[:pivot + 1]:
                    own, weights, _ = self.postings[term]
                    place = bisect_left(own, item, at)
                    score += weights[place] if place < len(own) and own[place] == item else 0.0
                if score >= threshold:
                    hits.append((item, score))
            moved = []
            for cursor in cursors[:pivot + 1]:
                own = self.postings[cursor[1]][0]
                place = bisect_left(own, target, cursor[2])
                if place < len(own):
                    moved.append([own[place], cursor[1], place])
            cursors = moved + cursors[pivot + 1:]
        return hits

    def matches(self, text: str | None) -> dict[int, tuple[int, float, float, float]]:
        """For each item found in a text: first word of the passage, score, and the two overlaps.

        Passages are twice as long as the longest item and begin an item's length apart, so
        every item stands in one of them as a whole.
        """
        words = plain_words(text)
        codes = np.fromiter((self.terms.get(word, 0) for word in words), dtype=np.int64, count=len(words))
        number = np.unique(self._phrases(codes) // self.span)
        found: dict[int, tuple[int, float, float, float]] = {}
        for first in np.unique(np.concatenate([number, np.maximum(number - 1, 0)])).tolist():
            first *= self.span
            passage = words[first:first + 2 * self.span]
            terms = np.unique(codes[first:first + 2 * self.span])
            hits = self.search(terms[terms > 0].tolist())
            own = shingles(passage) if hits else set()
            for item, score in hits:
                item_id, item_words, item_runs, parts = self.items[item]
                runs = own if len(item_words) >= SHINGLE else shingles(passage, len(item_words))
                alike = share_in_order if len(item_runs & runs) >= OVERLAP * len(item_runs) else likeness
                asked, answered = (max(len(part_runs & runs) / len(part_runs), alike(part, passage)) for part, part_runs in parts)
                if asked >= OVERLAP and answered >= OVERLAP and score > found.get(item_id, (0, 0.0))[1]:
                    found[item_id] = first, float(score), asked, answered
        return found


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = pa.array([plain_words(text.as_py()) for text in batch.column("text")], pa.list_(pa.binary()))
        yield pa.RecordBatch.from_arrays([*batch.columns, words], ["item_id", "text", "words"])


def _search(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in HITS.split(", ")]
    for batch in slices(batches):
        rows = [(doc_id, item, *hit) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                for item, hit in index.matches(text.as_py()).items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. An item is found if a passage reaches 0.6 of the item's own BM25 score and its question and
    answer both overlap with the passage by 0.8. The overlap of a part is the share of its five-word runs
    there or, if larger, one less the edits for each of its words; where the passage holds 0.8 of the whole
    item's runs, the share of the part's words in order counts instead of the edits. So one changed word in
    five is allowed. Letter case, punctuation and the width of characters do not count, in any script.
    Returns the two ids, the passage's ``first_word``, ``score`` and both overlaps. Term counts cover
    the whole benchmark; an index holds about 8 MB of item texts, and a larger benchmark is searched in as many passes as it needs.
    Items and documents without words match nothing; repeated rows are each searched.
    """
    known = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    items = durable(in_python(known, _split, "item_id long, text string, words array<binary>"))
    count, mean_words, size = items.agg(F.count("*"), F.avg(F.size("words")), F.sum(F.octet_length("text"))).first()
    blocks = max(1, math.ceil((size or 0) / INDEX_BYTES))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    terms = items.select("block", F.explode(F.array_distinct("words")).alias("term"))
    frequency = terms.groupBy("term").agg(F.count("*").alias("items"))
    found = []
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").collect()
        counts = terms.where(F.col("block") == block).select("term").distinct().join(frequency, "term").collect()
        index = Index([tuple(row) for row in rows], {bytes(term): n for term, n in counts}, count, mean_words or 1.0)
        found.append(in_python(docs.select("doc_id", "text"), partial(_search, index=index), HITS))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item stands, with all their columns. Rows without a doc_id stay."""
    gone = durable(contaminated(docs, benchmark).select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
