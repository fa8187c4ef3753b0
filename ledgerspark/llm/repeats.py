"""Finding repeated windows of a sequence without listing every window.

A window of ``w`` symbols is represented by the smallest-hashed run of ``k``
symbols inside it, its anchor.  Equal windows have equal anchors wherever they
stand, so a window can repeat only if its anchor does.  Neighbouring windows
mostly share an anchor and form one region, which keeps the number of rows per
text near ``2 / (w - k + 2)`` of its length.  Regions that repeat as a whole
settle all their windows at once; only the windows of the other regions with a
repeated anchor are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.text import joined, map_batches, texts_of

#: Symbols handled at a time, so that memory does not grow with the text.
BLOCK = 1 << 16
_POSITION = np.uint64((1 << 18) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, b, np.uint64)))) for b in (_BASE, _INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Regions(NamedTuple):
    """Runs of windows that share an anchor: first and last window start, and 64-bit hashes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    region: np.ndarray


class Hashes:
    """Hashes of any stretch of a block of symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        up, self.down = _powers(BLOCK * 2)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * up[:n], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Of the stretches of ``length`` symbols at each start."""
        diff = self.sums[length:] - self.sums[:-length]
        return mix(diff * self.down[: len(diff)])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _sliding_min(x: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while 2 * size <= span:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = span - size
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def blocks(symbols: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offsets and overlapping blocks that together hold each window exactly once."""
    for at in range(0, len(symbols) - window + 1, BLOCK):
        yield at, symbols[at : at + BLOCK + window - 1]


def regions(hashes: Hashes, window: int, part: int) -> Regions:
    """The regions of a block with at least one window; anchors are ``part`` symbols long."""
    grams = hashes.every(part)
    order = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    chosen = (_sliding_min(order, window - part + 1) & _POSITION).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1))
    last = np.append(first[1:], len(chosen)) - 1
    return Regions(first, last, grams[chosen[first]], hashes.between(first, last + window))


def cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the half-open stretches."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window start of the given regions, and the index of its region."""
    sizes = last - first + 1
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def region_rows(docs: DataFrame, symbols: Callable[[bytes], np.ndarray], window: int, part: int) -> DataFrame:
    """``doc_id, anchor, region, copies`` for each different region of each document with an id."""

    def kernel(batch) -> dict:
        out: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = [regions(Hashes(block), window, part) for _, block in blocks(symbols(text), window)]
            if found:
                region, at, copies = np.unique(joined([r.region for r in found]), return_index=True, return_counts=True)
                out.append((np.full(len(at), doc_id), joined([r.anchor for r in found])[at], region, copies))
        return {name: joined([row[i] for row in out], np.int64)
                for i, name in enumerate(("doc_id", "anchor", "region", "copies"))}

    rows = texts_of(docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()))
    return map_batches(rows, kernel, "doc_id long, anchor long, region long, copies long")


def lists_by_document(**tables: DataFrame) -> DataFrame:
    """One row per document with a list of 64-bit hashes from each ``(doc_id, hash)`` table; never longer than its text."""
    rows = None
    for name in tables:
        one = tables[name].select("doc_id", *[F.col("hash").alias(n) if n == name else F.lit(None).cast("long").alias(n)
                                              for n in tables])
        rows = one if rows is None else rows.unionByName(one)
    return rows.groupBy("doc_id").agg(*[F.collect_list(n).alias(n) for n in tables])


def hash_list(value) -> np.ndarray:
    """A list of hashes from a batch, sorted."""
    return np.sort(np.array(value if value is not None else [], np.int64).view(np.uint64))


def members(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def repeated_positions(symbols: np.ndarray, window: int, part: int, whole: np.ndarray, single: np.ndarray,
                       window_hashes: Callable[[Hashes], np.ndarray]) -> np.ndarray:
    """Mask of the symbols covered by the listed regions and the listed single windows."""
    starts, ends = [], []
    for at, block in blocks(symbols, window):
        hashes = Hashes(block)
        if len(whole):
            found = regions(hashes, window, part)
            hit = members(found.region, whole)
            starts.append(found.first[hit] + at)
            ends.append(found.last[hit] + window + at)
        if len(single):
            hit = np.flatnonzero(members(window_hashes(hashes), single)) + at
            starts.append(hit)
            ends.append(hit + window)
    return cover(joined(starts), joined(ends), len(symbols))
