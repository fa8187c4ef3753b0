"""Removal of passages that an earlier document already holds, by level-wise doubling.

Short runs of words come first, one anchor per region of a text.  Only where
one occurs in two documents or more is it extended to twice the length, and so
on until no candidate survives or the full length is reached.  That last level
compares whole regions first and then, where a region as a whole is new but its
anchor is not, window by window.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.repeats import (
    Hashes,
    blocks,
    cover,
    hash_list,
    lists_by_document,
    region_rows,
    regions,
    members,
    repeated_positions,
    spread,
)
from ledgerspark.llm.text import joined, map_batches, texts_of, words
from ledgerspark.operators.materialize import materialize


def _symbols(text: bytes | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def _in_two_documents(rows: DataFrame, key: str, doc: str) -> DataFrame:
    """Keys that two different documents hold, as a table of its own so that joins on it can split a hot key."""
    return materialize(rows.groupBy(key).agg(F.min(doc).alias("low"), F.max(doc).alias("high"))
                       .where("low < high").select(key))


def levels(window: int, shortest: int) -> list[int]:
    """Anchor lengths from about ``shortest`` words up to half the window, each about twice the one before."""
    lengths = [window // 2]
    while lengths[0] // 2 >= shortest:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _extended(docs: DataFrame, live: DataFrame, window: int, part: int, longer: int) -> DataFrame:
    """``doc_id, anchor, region`` by anchors of ``longer`` words, where a window also lies in a ``live`` region by ``part``."""

    def kernel(batch) -> dict:
        out = []
        for doc_id, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "regions")),
                                        strict=True):
            listed = hash_list(listed)
            for _, block in blocks(_symbols(text), window):
                hashes = Hashes(block)
                short, found = regions(hashes, window, part), regions(hashes, window, longer)
                hit = members(short.region, listed)
                inside = cover(short.first[hit], short.last[hit] + 1, len(block) - window + 1)
                before = np.insert(np.cumsum(inside), 0, 0)
                kept = before[found.last + 1] > before[found.first]
                region, at = np.unique(found.region[kept], return_index=True)
                out.append((np.full(len(at), doc_id), found.anchor[kept][at], region))
        return {n: joined([row[i] for row in out], np.int64) for i, n in enumerate(("doc_id", "anchor", "region"))}

    lists = lists_by_document(regions=live.select("doc_id", F.col("region").alias("hash")))
    return map_batches(texts_of(docs).join(lists, "doc_id"), kernel, "doc_id long, anchor long, region long")


def _candidates(docs: DataFrame, window: int, shortest: int) -> DataFrame:
    """``doc_id, anchor, region`` where runs of words of every level occur in two documents or more."""
    live, part = None, 0
    for length in levels(window, shortest):
        found = (region_rows(docs, _symbols, window, length).drop("copies") if live is None
                 else _extended(docs, live, window, part, length))
        spans, part = materialize(found), length
        live = materialize(spans.join(_in_two_documents(spans, "anchor", "doc_id"), "anchor", "left_semi"))
        if live.isEmpty():
            break
    return live


def _pending_windows(docs: DataFrame, pending: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchor, hash`` of the windows in the regions listed per document."""

    def kernel(batch) -> dict:
        out = []
        for doc_id, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "regions")),
                                        strict=True):
            listed = hash_list(listed)
            for _, block in blocks(_symbols(text), window):
                hashes = Hashes(block)
                found = regions(hashes, window, window // 2)
                hit = members(found.region, listed)
                starts, owner = spread(found.first[hit], found.last[hit])
                values, at = np.unique(hashes.every(window)[starts], return_index=True)
                out.append((np.full(len(at), doc_id), found.anchor[hit][owner[at]], values))
        return {n: joined([row[i] for row in out], np.int64) for i, n in enumerate(("doc_id", "anchor", "hash"))}

    lists = lists_by_document(regions=pending)
    return map_batches(texts_of(docs).join(lists, "doc_id"), kernel, "doc_id long, anchor long, hash long")


def repeated_passages(docs: DataFrame, window: int = 50, shortest: int = 12) -> DataFrame:
    """``doc_id, regions, windows``: hashes of what an earlier document holds too, per document that has any."""
    live = _candidates(docs, window, shortest)
    owners = materialize(live.groupBy("anchor", "region").agg(F.min("doc_id").alias("owner")))
    copied = (live.join(owners, ["anchor", "region"]).where("owner < doc_id")
              .select("doc_id", F.col("region").alias("hash")))
    pending = (owners.join(_in_two_documents(owners, "anchor", "owner"), "anchor", "left_semi")
               .select(F.col("owner").alias("doc_id"), F.col("region").alias("hash")))
    windows = materialize(_pending_windows(docs, pending, window))
    first = materialize(windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("owner"),
                                                              F.max("doc_id").alias("last")).where("owner < last"))
    later = windows.join(first, ["anchor", "hash"]).where("owner < doc_id").select("doc_id", "hash")
    return lists_by_document(regions=copied, windows=later)


def _cut(docs: DataFrame, window: int, shortest: int, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the counts and the kept words of its column ``text``, which is binary."""

    def kernel(batch) -> dict:
        n_words, n_removed, kept = [], [], []
        for text, whole, single in zip(*(batch.column(c).to_pylist() for c in ("text", "cut_regions", "cut_windows")),
                                       strict=True):
            found = words(text)
            n_words.append(len(found))
            if whole or single:
                gone = repeated_positions(_symbols(text), window, window // 2, hash_list(whole), hash_list(single),
                                          lambda h: h.every(window))
                found = [w for w, g in zip(found, gone.tolist(), strict=True) if not g]
            n_removed.append(n_words[-1] - len(found))
            kept.append(b" ".join(found).decode("utf-8", "replace"))
        return {"n_words": n_words, "n_removed": n_removed, "kept_text": kept}

    lists = repeated_passages(docs, window, shortest).select(
        "doc_id", F.col("regions").alias("cut_regions"), F.col("windows").alias("cut_windows"))
    return map_batches(docs.join(lists, "doc_id", "left"), kernel,
                       "n_words long, n_removed long, kept_text string", keep)


def cut_repeated_passages(docs: DataFrame, window: int = 50, shortest: int = 12) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` without the words in passages that an earlier document holds.

    A passage is ``window`` consecutive words; the document with the smallest
    id keeps it.  The search starts with runs of ``shortest`` words or a few
    more, which changes its cost but not its result.  ``kept_text`` is the kept words joined by one space.  Passages
    are judged on the input, not on what is left.  A null text has no words; a
    document without an id is returned whole and is no source of passages.
    Rows that repeat an id count as one document.  Texts are processed in
    blocks, so their length is free; other columns are ignored.
    """
    return _cut(texts_of(docs), window, shortest, ("doc_id",))


def drop_repeated_passages(docs: DataFrame, window: int = 50, shortest: int = 12) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text`` (and ``n_chars`` brought up to date, if there).

    Texts without such a passage keep their white space; in the others the kept
    words are joined by one space.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.lit(None).cast("string")
    cut = _cut(texts_of(docs, rest.alias("rest")), window, shortest, ("doc_id", "text", "rest"))
    text = F.when(F.col("n_removed") == 0, F.col("text").cast("string")).otherwise(F.col("kept_text"))
    columns = {"doc_id": F.col("doc_id"), "text": text, **{c: F.col("rest").getField(c) for c in others}}
    if "n_chars" in others:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])
