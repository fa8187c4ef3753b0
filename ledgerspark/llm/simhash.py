"""Near-duplicate documents by SimHash fingerprints compared in bit-sliced blocks.

Fingerprints within the radius agree in at least half of ``2 * radius`` bit
groups, so each fingerprint goes to one bucket for every such choice of groups,
and fingerprints are compared inside buckets only.  An overfull bucket is dealt
again by the bits it does not fix yet, after which at most 2**16 different
fingerprints can share one.  Inside a task the fingerprints of a block stand as
64 vertical bit planes; shifting the planes compares every fingerprint with the
one ``d`` places further on at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import components
from ledgerspark.llm.text import keep_only, map_batches, texts_of, words
from ledgerspark.operators.materialize import materialize

BITS = 64
SEED = 42
_BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's lower-cased word shingles, repeats included; 0 if it has no word."""
    found = words(text.lower()) if text else []
    if not found:
        return 0
    size = min(shingle, len(found))
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = (np.concatenate(([-1], ends[:-1])) + 1)[: len(found) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _BLOCK):
        part = [digest(line[s:e], SEED) for s, e in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK], strict=True)]
        rows = np.array(part, np.uint64).view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print``: the 64-bit fingerprint of each document as a signed long."""

    def kernel(batch) -> dict:
        return {"print": np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)}

    return map_batches(texts_of(docs), kernel, "print long", ("doc_id",))


def band_masks(bits: list[int], radius: int) -> list[int]:
    """Masks, one of which two fingerprints within the radius must agree in, over the given bit positions."""
    groups = [sum(1 << b for b in g.tolist()) for g in np.array_split(np.array(bits), 2 * radius)]
    return [sum(chosen) for chosen in combinations(groups, radius)]


def _masked(masks: list[int]):
    return F.array(*[F.col("print").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))) for m in masks])


def buckets(prints: DataFrame, radius: int, bucket_prints: int) -> DataFrame:
    """``band, value, print``: the buckets in which each different fingerprint is compared."""
    masks = band_masks(list(range(BITS)), radius)
    rows = prints.select("print", F.posexplode(_masked(masks)).alias("band", "value"))
    full = materialize(rows.groupBy("band", "value").count().where(F.col("count") > bucket_prints)
                       .select("band", "value"))
    finer = [_masked([m | inner for inner in band_masks([b for b in range(BITS) if not m >> b & 1], radius)])
             for m in masks]
    again = rows.join(full, ["band", "value"], "left_semi").select(
        "print", "band", F.posexplode(F.element_at(F.array(*finer), F.col("band") + 1)).alias("inner", "value"))
    return rows.join(full, ["band", "value"], "left_anti").select("band", "value", "print").unionByName(
        again.select((F.col("band") + (F.col("inner") + 1) * len(masks)).alias("band"), "value", "print"))


def _number(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _within(planes: list[int], shift: int, live: int, radius: int) -> int:
    """Lanes of ``live`` whose fingerprint differs in at most ``radius`` bits from the one ``shift`` lanes on.

    Carry-save counters of ``radius.bit_length()`` bits start so that a lane
    overflows, and is abandoned, with the first difference beyond the radius.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [live if start >> i & 1 else 0 for i in range(width)]
    for plane in planes:
        carry = (plane ^ (plane >> shift)) & live
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        live ^= carry
        if not live:
            break
    return live


def linked(group: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of rows within the radius that connect everything such pairs connect inside each group.

    Rows of a group are adjacent.  Rows already connected are not compared again.
    """
    parent, pairs, shift = np.arange(len(group)), [], 1

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    rows, planes = np.arange(len(group)), None
    while shift < len(rows):
        apart = np.append((group[rows[shift:]] == group[rows[:-shift]]), np.zeros(shift, bool))
        if not apart.any():
            break
        if planes is None or 2 * apart.sum() < len(rows) > 64:
            longer = np.isin(group[rows], group[rows[apart]])
            rows = rows[longer]
            bits = np.unpackbits(prints[rows].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            planes = [_number(column) for column in bits.T]
            apart = np.append(group[rows[shift:]] == group[rows[:-shift]], np.zeros(shift, bool))
        apart[:-shift] &= parent[rows[:-shift]] != parent[rows[shift:]]
        near = _within(planes, shift, _number(apart), radius) if apart.any() else 0
        if near:
            lanes = np.unpackbits(np.frombuffer(near.to_bytes(len(rows) // 8 + 1, "little"), np.uint8), bitorder="little")
            for at in np.flatnonzero(lanes).tolist():
                i, j = int(rows[at]), int(rows[at + shift])
                a, b = root(i), root(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    pairs.append((i, j))
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
        shift += 1
    return pairs


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            group = np.cumsum(np.concatenate(([False], new)))
            several = np.bincount(group)[group] > 1
            prints = np.ascontiguousarray(rows[2][several])
            pairs = np.array(linked(group[several], prints, radius), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, i]]) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            rows = np.concatenate((held, [batch.column(i).to_numpy().astype(np.int64) for i in range(3)]), axis=1)
            whole = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
            cut = whole[-1] + 1 if len(whole) else 0  # the last bucket may go on in the next batch
            if cut:
                yield links(rows[:, :cut])
            held = rows[:, cut:]
        if held.shape[1]:
            yield links(held)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, bucket_prints: int = 4096) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per document with the group of near copies it is in.

    Texts are lower-cased (A to Z) and cut into ``shingle``-word shingles; two
    documents are linked if their fingerprints differ in at most ``radius``
    bits, and a group is everything links connect, named by its smallest
    ``doc_id``.  Texts without a word, null ones included, share fingerprint
    zero.  Rows without an id count in their group; the group has a null name
    only if no row in it has an id.  ``bucket_prints`` is the size beyond which
    a bucket of fingerprints is dealt again; it does not change the result.
    """
    prints = materialize(fingerprints(docs, shingle))
    lowest = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("low")))
    dealt = (buckets(lowest.select("print"), radius, bucket_prints)
             .repartition("band", "value").sortWithinPartitions("band", "value", "print"))
    roots = materialize(components(dealt.mapInArrow(_compare(radius), "a long, b long"))
                        .select(F.col("node").alias("print"), "root"))
    grouped = materialize(lowest.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    names = materialize(grouped.groupBy("root").agg(F.min("low").alias("component_id")))
    labels = materialize(grouped.join(names, "root").select("print", "component_id"))
    return prints.join(labels, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; rows without id stay."""
    return keep_only(docs, near_duplicates(docs, shingle, radius).where("doc_id = component_id"))
