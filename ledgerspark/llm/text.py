"""Helpers shared by the corpus operators: batches of texts, words, and tables looked up by document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split() if text else []


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` as UTF-8 bytes (null stays null), with any further named columns."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, as the words of a text take far more room than the text."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str, keep: tuple[str, ...] = ()
                ) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch.

    It returns the columns of ``schema`` (``name type, ...``) by name; the
    columns named in ``keep`` are passed on before them and need one row each.
    """
    fields = StructType([df.schema[c] for c in keep] + StructType.fromDDL(schema).fields)
    names = fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = kernel(batch)
            arrays = [batch.column(c) for c in keep] + [as_arrow(columns[n]) for n in names[len(keep):]]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, fields)


def as_arrow(values) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values)


def joined(parts: list[np.ndarray], dtype=np.int64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def keep_only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and those without an id, which no decision can name."""
    named = docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


_held: dict[tuple[str, str], WordTable] = {}


def held_table(use: str, path: str, make: Callable[[], WordTable]) -> WordTable:
    """The worker's word table for one use of a vocabulary file, made if it is not there.

    A worker serves one stage after another, so only the latest table is held.
    """
    if (use, path) not in _held:
        _held.clear()
        _held[use, path] = make()
    return _held[use, path]


class WordTable(dict):
    """Numbers the different words that a worker meets and keeps a few numbers about each.

    ``describe`` gets new words and returns the columns kept for them, plus the
    list of values (such as token ids) of each word.  The table is emptied
    between batches once it holds ``limit`` words, so its size is bounded.
    """

    def __init__(self, describe: Callable[[list[bytes]], tuple[list[np.ndarray], list]], limit: int = 1 << 18):
        super().__init__()
        self.describe, self.limit = describe, limit
        self.empty()

    def empty(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.columns: list[np.ndarray] | None = None
        self.values, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The number of every word of each text, with the columns up to date for all of them."""
        if len(self) > self.limit:
            self.empty()
        found = [np.fromiter(map(self.__getitem__, text), np.int64, len(text)) for text in texts]
        if self.new:
            columns, values = self.describe(self.new)
            sizes = np.fromiter(map(len, values), np.int64, len(values))
            flat = np.concatenate(values).astype(np.uint32) if len(values) else np.empty(0, np.uint32)
            self.columns = [np.concatenate(pair) for pair in zip(self.columns, columns, strict=True)
                            ] if self.columns else columns
            self.values = np.concatenate((self.values, flat))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.starts = np.cumsum(self.sizes) - self.sizes
            self.new = []
        return found

    def values_of(self, numbers: np.ndarray) -> np.ndarray:
        """The values of the given words, one after another."""
        sizes = self.sizes[numbers]
        shift = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
