"""Removal of byte strings that occur more than once in a corpus, with a range-partitioned suffix array.

A first pass keeps the suffixes that can have an equal start elsewhere: their
anchor (see ``repeats``) occurs twice or more, and their region does not
already repeat as a whole.  Those suffixes are ordered by their leading
tokens, each the hash of an equal share of the string.  Spark samples the
splitters and deals the suffixes to buckets by range, as many as the size of
the corpus asks for; with the document as the last sort key, a string that a
third of the corpus shares spreads over many buckets.  Equal suffixes of one
document, as in a long run of one letter, are counted before.  Each bucket is sorted by multikey quicksort and compared with its
neighbours inside the bucket and across its two boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.repeats import (
    Hashes,
    blocks,
    hash_list,
    lists_by_document,
    members,
    mix,
    region_rows,
    regions,
    repeated_positions,
    spread,
)
from ledgerspark.llm.text import as_arrow, joined, map_batches, texts_of
from ledgerspark.operators.materialize import materialize

#: Suffixes that a bucket holds at most on average.
BUCKET_ROWS = 1 << 22
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _symbols(text: bytes | None) -> np.ndarray:
    return _BYTE[np.frombuffer(text or b"", np.uint8)]


def _tokens(hashes: Hashes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The two leading tokens of the suffix at each start that has ``length`` bytes."""
    half = hashes.every(length // 2)
    rest = hashes.every(length - length // 2)
    n = len(hashes.sums) - length
    return half[:n], rest[length // 2 :][:n]


def _string(hashes: Hashes, length: int) -> np.ndarray:
    first, second = _tokens(hashes, length)
    return mix(first + np.uint64(3) * second)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Row order by several keys; a later key is looked at only where the earlier ones tie."""
    order = np.argsort(keys[0], kind="stable")
    if len(keys) > 1 and len(order) > 1:
        sorted_key = keys[0][order]
        same = sorted_key[1:] == sorted_key[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
        if len(tied):
            run = np.cumsum(np.insert(~same, 0, True))[tied]
            rows = order[tied]
            inner = multikey_order([k[rows] for k in keys[1:]])
            order[tied] = rows[inner[np.argsort(run[inner], kind="stable")]]
    return order


def _pending_suffixes(docs: DataFrame, pending: DataFrame, length: int) -> DataFrame:
    def kernel(batch) -> dict:
        out = []
        for doc_id, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "regions")),
                                        strict=True):
            listed = hash_list(listed)
            for _, block in blocks(_symbols(text), length):
                hashes = Hashes(block)
                found = regions(hashes, length, length // 2)
                hit = members(found.region, listed)
                starts, _ = spread(found.first[hit], found.last[hit])
                first, second = _tokens(hashes, length)
                _, at, copies = np.unique(_string(hashes, length)[starts], return_index=True, return_counts=True)
                out.append((np.full(len(at), doc_id), first[starts[at]], second[starts[at]], copies))
        return {n: joined([row[i] for row in out], np.int64) for i, n in enumerate(("doc_id", "first", "second", "copies"))}

    lists = lists_by_document(regions=pending)
    return map_batches(texts_of(docs).join(lists, "doc_id"), kernel, "doc_id long, first long, second long, copies long")


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that occur twice or equal a neighbour in the bucket, and the bucket's outermost ones for its neighbours."""
    parts = [[b.column(i).to_numpy() for i in range(4)] for b in batches if b.num_rows]
    if not parts:
        return
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    order = multikey_order(columns[1:3])
    doc_id, first, second, copies = (c[order] for c in columns)
    same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    repeated = np.append(same, False) | np.insert(same, 0, False) | (copies > 1)
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    out = repeated | edge
    yield pa.RecordBatch.from_arrays(
        [as_arrow(c[out]) for c in (doc_id, first, second, repeated, edge)],
        ["doc_id", "first", "second", "repeated", "edge"])


def repeated_suffixes(suffixes: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, first, second`` of the suffixes whose two leading tokens occur more than once.

    ``copies`` is how often a suffix stands in a part of its document.
    """
    compared = materialize(
        suffixes.select("doc_id", "first", "second", "copies").repartitionByRange(buckets, "first", "second", "doc_id")
        .mapInArrow(_sort_bucket, "doc_id long, first long, second long, repeated boolean, edge boolean"))
    edges = compared.where("edge")
    across = edges.groupBy("first", "second").count().where("count > 1").select("first", "second")
    return (compared.where("repeated").select("doc_id", "first", "second")
            .unionByName(edges.where("not repeated").join(across, ["first", "second"])
                         .select("doc_id", "first", "second")))


def repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, regions, strings``: hashes of what occurs more than once, per document that has any."""
    spans = materialize(region_rows(docs, _symbols, length, length // 2))
    seen = materialize(spans.groupBy("anchor").agg(F.sum("copies").alias("copies")).where("copies > 1")
                       .select("anchor"))
    live = materialize(spans.join(seen, "anchor", "left_semi"))
    counts = materialize(live.groupBy("anchor", "region").agg(F.sum("copies").alias("total"),
                                                              F.min("doc_id").alias("holder")))
    several = materialize(counts.groupBy("anchor").count().where("count > 1").select("anchor"))
    whole = (live.join(counts.where("total > 1"), ["anchor", "region"])
             .select("doc_id", F.col("region").alias("hash")))
    pending = (counts.join(several, "anchor", "left_semi")
               .select(F.col("holder").alias("doc_id"), F.col("region").alias("hash")))
    # no byte starts more than one suffix
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_ROWS)
    found = repeated_suffixes(_pending_suffixes(docs, pending, length), buckets)
    strings = map_batches(found, lambda b: {
        "doc_id": b.column("doc_id"),
        "hash": mix(b.column("first").to_numpy().view(np.uint64)
                    + np.uint64(3) * b.column("second").to_numpy().view(np.uint64))}, "doc_id long, hash long")
    return lists_by_document(regions=whole, strings=strings)


def drop_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes that lie in a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes,
    concatenated).  All occurrences go, in the same document or another, and
    strings are judged on the input.  A null text is empty; a document without
    an id is returned whole and does not count as an occurrence.  A repeated
    row is a second document.  Texts are processed in blocks of fixed size.
    """

    def kernel(batch) -> dict:
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, whole, single in zip(*(batch.column(c).to_pylist() for c in ("text", "regions", "strings")), strict=True):
            text, removed, spans = text or b"", 0, 0
            out["n_bytes"].append(len(text))
            if whole or single:
                gone = repeated_positions(_symbols(text), length, length // 2, hash_list(whole), hash_list(single),
                                          lambda h: _string(h, length))
                removed = int(gone.sum())
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out["n_removed"].append(removed)
            out["n_spans"].append(spans)
            out["kept"].append(text)
        return out

    rows = texts_of(docs).join(repeated_strings(docs, length), "doc_id", "left")
    return map_batches(rows, kernel, "n_bytes long, n_removed long, n_spans long, kept binary", ("doc_id",))
