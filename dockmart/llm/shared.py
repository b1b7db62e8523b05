"""What several operators need: words of a text, durable cuts of a plan, text batches."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame

from dockmart.session import fresh_dir, shared_root

#: Byte map to words: A-Z become a-z, other ASCII except digits and a-z become spaces.
#: Bytes of non-ASCII characters stay, so words keep their accents.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
    for c in range(256)
)

#: Rows that are handled together in Python; their texts are the larger part of a worker's memory.
SLICE_BYTES = 4_000_000

#: Spark's setting for deleting the shuffle files of a query when it ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WordCodes(dict):
    """A number for each word, worked out when a word is first met; forgets all when it grows large."""

    def __init__(self, code: Callable[[bytes], int], remembered: int = 300_000) -> None:
        super().__init__()
        self._code, self._remembered = code, remembered

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._remembered:
            self.clear()
        self[word] = code = self._code(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


_shipped: WeakSet[SparkContext] = WeakSet()


def with_package(df: DataFrame) -> DataFrame:
    """The same rows, once executors have this package, which they receive as a small archive."""
    context = df.sparkSession.sparkContext
    if context not in _shipped:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix="dockmart-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for module in package.rglob("*.py"):
                out.write(module, module.relative_to(package.parent))
        context.addPyFile(str(archive))
        _shipped.add(context)
    return df


def in_python(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Map Arrow batches with a function of this package."""
    return with_package(df).mapInArrow(function, schema)


def durable(df: DataFrame) -> DataFrame:
    """Compute a DataFrame now and cut its lineage by a checkpoint in the shared folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Compute a DataFrame now and cut its lineage by a Parquet table in the shared folder.

    Smaller than a checkpoint where columns compress well or a later step reads only some of them.
    Spark deletes the step's shuffle files as soon as the table is written, so executors hold those of one step only.
    """
    conf, folder = df.sparkSession.conf, fresh_dir(df.sparkSession, "step")
    before = conf.get(DELETE_SHUFFLES)
    conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(DELETE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds at most so many bytes of text, or a single longer row."""
    for batch in batches:
        column = batch.column(text)
        first, size = 0, 0
        for row, length in enumerate(pc.binary_length(column).to_pylist()):
            if size and size + (length or 0) > most:
                yield batch.slice(first, row - first)
                first, size = row, 0
            size += length or 0
        if first < batch.num_rows:
            yield batch.slice(first)
