"""Removing lines that repeat across documents, exactly or with one word changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockmart.llm.shared import stored

#: Lines with fewer words are only compared exactly: one word is too large a part of them.
MIN_NEAR_WORDS = 10
#: Words in a run; the starts of a line are hashed from its whole runs and the words after them.
RUN = 16


def _plain(line: Column) -> Column:
    """What is compared: the lower-case words between single spaces, white space at the ends aside."""
    return F.trim(F.lower(line), F.lit(" \t\r"))


def _count_words(plain: Column) -> Column:
    return F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit(" "), F.lit(""))) + 1


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even if ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _starts(words: Column) -> Column:
    """Hashes of the first 0, 1, 2, ... words. Each word is read for its own run only, not for every later start."""
    whole = F.sequence(F.lit(0), F.floor(F.size(words) / RUN).cast("int"))
    runs = F.transform(whole, lambda k: F.xxhash64(F.slice(words, k * RUN + 1, F.lit(RUN))))
    known = _once(runs, lambda own: F.transform(whole, lambda k: F.xxhash64(F.slice(own, F.lit(1), k))))
    return _once(known, lambda known: F.transform(F.sequence(F.lit(0), F.size(words)), lambda n: F.xxhash64(
        F.get(known, F.floor(n / RUN).cast("int")),
        F.slice(words, F.floor(n / RUN).cast("int") * RUN + 1, F.pmod(n, F.lit(RUN))))))


def _deletions(words: Column, same_start: Column, same_end: Column) -> Column:
    """Keys of the variants of a line with at most one word deleted, each with its place.

    A key joins the hash of what stands before the place with that of what follows it, with or
    without the word there. Two lines share a key exactly if they differ in one word, replaced,
    inserted or deleted, at that place. Lines that have the first half of their words in common can
    only differ after it, and those with a common last half before that, so a line needs the
    places on one side only, unless other lines share both of its halves.
    """
    def keys(hashes: Column) -> Column:
        def key(before: Column, after: Column) -> Column:
            return F.xxhash64(F.get(hashes["starts"], before), F.get(hashes["ends"], after))

        size = F.size(words)
        half = F.floor(size / 2).cast("int")
        # Words before the first and the last place where the line can differ from another one.
        first, last = F.when(same_end, F.lit(0)).otherwise(half), F.when(same_start, size).otherwise(size - half)
        most = F.least(last, size - 1)
        return F.concat(F.transform(F.sequence(first, last), lambda n: key(n, size - n)),
                        F.transform(F.sequence(first, most), lambda n: key(n, size - n - 1)))

    return _once(F.struct(_starts(words).alias("starts"), _once(F.reverse(words), _starts).alias("ends")), keys)


def _halves(plain: Column, size: Column) -> Column:
    """Keys of which lines that differ in one word share one: the half before or after the change.

    Halves at the start and at the end of the line take turns.

    A line with an odd number of words has halves of two lengths, because it may be the longer or
    the shorter one of two lines between which a word is missing.
    """
    def words(count: Column) -> Column:
        return F.call_function("substring_index", plain, F.lit(" "), count.cast("int"))

    def both(length: Column) -> list[Column]:
        return [F.xxhash64(F.lit(end), words(length * side)) for end, side in (("start", 1), ("end", -1))]

    shorter, longer = F.floor(size / 2), F.ceil(size / 2)
    return F.when(shorter == longer, F.array(*both(shorter))).otherwise(F.array(*both(shorter), *both(longer)))


def _differ_by_one(a: Column, b: Column) -> Column:
    """Whether two lines of words are at most one edit apart, a word replaced, inserted or deleted."""
    shorter = F.least(F.size(a), F.size(b))
    differs = F.transform(F.sequence(F.lit(1), shorter), lambda k: F.get(a, k - 1) != F.get(b, k - 1))
    place = F.coalesce(F.nullif(F.array_position(differs, True), F.lit(0)), shorter + 1).cast("int")

    def rest(words: Column, length: Column) -> Column:
        return F.slice(words, F.size(words) - length + 1, length)

    after = F.greatest(F.greatest(F.size(a), F.size(b)) - place, F.lit(0))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (after <= shorter) & (rest(a, after) == rest(b, after))


def repeated_lines(docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS) -> DataFrame:
    """The lines that have an earlier equal or nearly equal line: ``row_key``, ``line`` (from 0).

    Earlier means a smaller doc_id (null first), then a smaller line number. Lines are nearly equal
    if one word is replaced, inserted or deleted. Distinct lines that share half of their words
    with another one emit their deletion variants; the earliest line of a variant is what the others
    repeat, so a variant that very many lines share costs one aggregated row a task, not its pairs.
    """
    place = F.struct("doc_id", "row_key", "line")
    texts = docs.select("doc_id", _row_key().alias("row_key"), "text")
    split = texts.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    filled = split.where(F.trim("content", F.lit(" \t\r")) != "")
    plain = filled.select(place.alias("place"), _plain(F.col("content")).alias("plain"))
    counted = plain.select("*", _count_words(F.col("plain")).alias("words"))
    long = F.col("words") >= min_near_words
    lines = stored(counted.select("place", F.xxhash64("plain").alias("hash"), long.alias("long"),
                                  F.when(long, _halves(F.col("plain"), F.col("words"))).alias("halves")))

    distinct = stored(lines.groupBy("hash").agg(
        F.min("place").alias("first"), F.count("*").alias("times"), F.min("long").alias("long"),
        F.min("halves").alias("halves")))
    by_half = distinct.where("long").select("hash", F.posexplode("halves").alias("side", "half"))
    common = by_half.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    hopeful = by_half.join(common, "half").groupBy("hash").agg(
        F.bool_or(F.col("side") % 2 == 0).alias("same_start"), F.bool_or(F.col("side") % 2 == 1).alias("same_end"))
    wanted = distinct.join(hopeful, "hash").groupBy("first.row_key").agg(
        F.collect_list(F.struct("hash", "first", "same_start", "same_end")).alias("wanted"))
    found = (texts.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["row_key"])
             .select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("own")))
    texts = stored(found.select("own.*", _plain(F.get("all", F.col("own.first.line"))).alias("plain")))

    variants = texts.select("first", F.explode(_once(
        F.split("plain", " "), lambda words: _deletions(words, F.col("same_start"), F.col("same_end")))).alias("variant"))
    earliest = variants.groupBy("variant").agg(
        F.min("first").alias("kept"), F.count("*").alias("lines")).where("lines > 1")
    found = (variants.join(earliest, "variant").where("kept < first")
             .groupBy("first").agg(F.min("kept").alias("kept")))
    kept = texts.select(F.col("first").alias("kept"), F.col("plain").alias("kept_plain"))
    both = F.struct(F.split("plain", " ").alias("own"), F.split("kept_plain", " ").alias("kept"))
    near = (found.join(texts, "first").join(kept, "kept")
            .where(_once(both, lambda words: _differ_by_one(words["own"], words["kept"]))).select("hash", F.lit(True).alias("near")))

    repeated = (distinct.join(near, "hash", "left").where("near or times > 1")
                .select("hash", F.col("first").alias("kept"), F.coalesce("near", F.lit(False)).alias("near")))
    return (lines.select("hash", "place").join(repeated, "hash").where("near or place <> kept")
            .select("place.row_key", "place.line"))


def drop_repeated_lines(docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS) -> DataFrame:
    """All documents, with the lines removed that an earlier document or line already has.

    All columns and rows are kept; a document whose every line is repeated has an empty text. Lines of
    any length go if they are equal to an earlier one, letter case and white space at the ends aside;
    those of at least ``min_near_words`` words also go if they are nearly equal. Blank lines always stay.
    Null texts stay null. Equal rows, doc_id included, are one document. No text reaches Python or
    Spark's driver.
    """
    gone = stored(repeated_lines(docs, min_near_words).groupBy("row_key").agg(F.collect_set("line").alias("gone")))
    rows = docs.select(_row_key().alias("row_key"), F.struct(*docs.columns).alias("row"))
    lines = F.split("row.text", "\n")
    left = F.array_join(F.filter(lines, lambda line, k: ~F.array_contains("gone", k)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)
    return rows.join(gone, "row_key", "left").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
