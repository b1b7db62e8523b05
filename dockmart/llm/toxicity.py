"""Toxicity scores from boosted trees over dense features of whole texts, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from dockmart.llm.shared import WordCodes, durable, in_python, slices, words_of

#: Bound of the labelled sample that lexicon, trees and calibration are fitted on.
LABELLED = 20_000
#: A lexicon entry is a word or word start of these lengths that at least so many toxic texts have,
#: so many times as often as others; the strongest MOST_STEMS are kept.
STEMS, TOXIC_TEXTS, RATIO, MOST_STEMS = (4, 5, 6), 5, 20.0, 1000
#: Words for "you" and "your" in the languages covered.
SECOND_PERSON = frozenset(word.encode() for word in (
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
    "sie ihnen tú ti tus usted ustedes vosotros").split())
#: Words from a lexicon word within which a second person counts as near it; words of a passage.
NEAR, PASSAGE = 6, 50
#: Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("0134578@$!|", "oieastbasil")
DISGUISED = re.compile(rb"(?<![A-Za-z\x80-\xFF])[A-Za-z\x80-\xFF]++[0-9@$!|*]++[A-Za-z\x80-\xFF]++")
CAPITALS, LETTERS = (bytes(range(first, last + 1)) for first, last in ((65, 90), (97, 122)))
FEATURES = ("hits", "distinct", "density", "passage", "near_you", "you", "capitals", "shouted", "exclamations",
            "punctuation", "disguised", "disguised_hits", "words")


def stems(word: bytes) -> list[bytes]:
    """The word itself, marked as whole, and its starts, cut at characters."""
    text = word.decode("utf-8", "replace")
    return [word + b"$", *(text[:size].encode() for size in STEMS if len(text) >= size)]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({stem for word in set(words_of(text)) for stem in stems(word)})
        # Most stems occur in no toxic text and cannot be in the lexicon.
        found = list(counts[1])
        yield pa.RecordBatch.from_arrays([
            pa.array([stem.decode() for stem in found], pa.string()), pa.array([counts[1][stem] for stem in found], pa.int64()),
            pa.array([0] * len(found), pa.int64())], ["stem", "toxic", "other"])


def _count_others(batches: Iterator[pa.RecordBatch], wanted: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = Counter()
        for text in batch.column("text").to_pylist():
            counts.update({stem for word in set(words_of(text)) for stem in stems(word)} & wanted)
        yield pa.RecordBatch.from_arrays([pa.array([stem.decode() for stem in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["stem", "other"])


def learn_lexicon(labelled: DataFrame) -> frozenset[bytes]:
    """Words and word starts that mark toxic texts, from a bounded table of ``text`` and ``toxic``."""
    toxic, others = labelled.where("toxic = 1"), labelled.where("toxic = 0")
    counted = in_python(toxic, _count_stems, "stem string, toxic long, other long")
    frequent = counted.groupBy("stem").agg(F.sum("toxic").alias("toxic")).where(F.col("toxic") >= TOXIC_TEXTS)
    # Bounded: a stem needs TOXIC_TEXTS texts of a bounded sample.
    common = {stem: n for stem, n in frequent.collect()}
    wanted = frozenset(stem.encode() for stem in common)
    counted = in_python(others, partial(_count_others, wanted=wanted), "stem string, other long")
    other = dict(counted.groupBy("stem").agg(F.sum("other")).collect())
    scale = max(1, others.count()) / max(1, toxic.count())
    ratio = {stem: n * scale / (other.get(stem, 0) + 0.5) for stem, n in common.items()}
    chosen = sorted((stem for stem in common if ratio[stem] >= RATIO), key=lambda stem: (-common[stem] * np.log(ratio[stem]), stem))
    return frozenset(stem.encode() for stem in chosen[:MOST_STEMS])


def _densities(text: str, codes: WordCodes) -> list[float]:
    """The features of one text, in the order of FEATURES."""
    words = words_of(text)
    found = codes.of(words)
    hits, you = np.flatnonzero(found & 1), np.flatnonzero(found & 2)
    count, length = max(1, len(words)), max(1, len(text))
    passage = int((np.searchsorted(hits, hits + PASSAGE) - np.arange(len(hits))).max(initial=0))
    near = int((np.searchsorted(you, hits + NEAR, "right") > np.searchsorted(you, hits - NEAR)).sum())
    raw = text.encode("utf-8", "replace")
    capitals, letters = (len(raw) - len(raw.translate(None, those)) for those in (CAPITALS, CAPITALS + LETTERS))
    marks = sum(raw.count(mark) for mark in b"!?.,;:*#%&$@")
    disguised = DISGUISED.findall(raw)
    undone = sum(codes[word] & 1 for each in disguised for word in words_of(each.decode("utf-8", "replace").translate(DISGUISE)))
    return [len(hits), len({words[k] for k in hits.tolist()}), len(hits) / count, passage, near, len(you) / count, capitals / length,
            float(capitals > 0.5 * letters), raw.count(b"!") / length, marks / length, len(disguised) / count, undone, np.log1p(len(words))]


def _add_features(batches: Iterator[pa.RecordBatch], lexicon: frozenset[bytes], name: str) -> Iterator[pa.RecordBatch]:
    codes = WordCodes(lambda word: any(stem in lexicon for stem in stems(word)) + 2 * (word in SECOND_PERSON))
    for batch in slices(batches):
        rows = [_densities(text.as_py() or "", codes) for text in batch.column("text")]
        yield batch.append_column(name, pa.array(rows, pa.list_(pa.float64())))


class Toxicity:
    """A fitted scorer; ``score`` adds columns to documents without shuffling them."""

    def __init__(self, lexicon: frozenset[bytes], trees: GBTClassificationModel | None,
                 calibration: IsotonicRegressionModel | None, rate: float) -> None:
        self.lexicon, self.trees, self.calibration, self.rate = lexicon, trees, calibration, rate

    def features(self, docs: DataFrame, name: str) -> DataFrame:
        schema = StructType([*docs.schema.fields, StructField(name, ArrayType(DoubleType()))])
        return in_python(docs, partial(_add_features, lexicon=self.lexicon, name=name), schema)

    def score(self, docs: DataFrame, name: str = "toxicity") -> DataFrame:
        """Documents with all their columns and ``name``, the calibrated chance of being toxic.

        The name must be free. Null and empty texts are scored like a text without words.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.rate))
        found = self.features(docs, name).select(F.struct(*docs.columns).alias("row"), array_to_vector(name).alias("features"))
        raw = self.trees.transform(found).select("row", vector_to_array("probability")[1].alias("raw"))
        # Calibration has steps; a hundredth of the trees' own chance keeps the order within one.
        score = 0.99 * F.col("calibrated") + 0.01 * F.col("raw")
        return self.calibration.transform(raw).select("row.*", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias(name))


def fit_toxicity(docs: DataFrame, marks: DataFrame) -> Toxicity:
    """Learn from texts marked ``toxic`` 0 or 1 in ``marks``, which is joined on ``doc_id``.

    At most about LABELLED marked documents are used, chosen by a hash of their ids. A quarter of
    them calibrates the scores, the others give the lexicon and the trees. Marks other than 0 and 1 are ignored.
    If one of the two marks is missing there, every text gets the mean mark as its score.
    """
    marks = marks.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, LABELLED / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0
    sample = durable(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", fold.alias("held")))
    seen = {(held, toxic): n for held, toxic, n in sample.groupBy("held", "toxic").count().collect()}
    total = sum(seen.values())
    rate = sum(n for (_, toxic), n in seen.items() if toxic) / total if total else 0.0
    if len(seen) < 4:
        return Toxicity(frozenset(), None, None, rate)
    fitted = Toxicity(learn_lexicon(sample.where("not held")), None, None, rate)
    rows = durable(fitted.features(sample, "values").select(array_to_vector("values").alias("features"), F.col("toxic").cast("double").alias("label"), "held"))
    fitted.trees = GBTClassifier(maxIter=25, maxDepth=3, stepSize=0.2, seed=11).fit(rows.where("not held"))
    raw = fitted.trees.transform(rows.where("held")).select(vector_to_array("probability")[1].alias("raw"), "label")
    fitted.calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(raw)
    return fitted


def drop_toxic(docs: DataFrame, marks: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    name = "toxicity" + "_" * max(map(len, docs.columns))
    return fit_toxicity(docs, marks).score(docs, name).where(F.col(name) < limit).select(*docs.columns)
