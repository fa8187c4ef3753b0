"""Packs tokenised documents into training sequences by minimum bin slack.

Documents are cut into full windows and one remainder.  Only the remainders
need packing, and only their lengths matter: a histogram with at most
``capacity`` rows describes any corpus.  For each new window a bitset dynamic
programme over the remaining lengths finds the sum closest to the capacity, and
backtracking gives the count of each length in it.  That multiset is used as
often as the histogram allows, so the plan is as short for a trillion pieces as
for a thousand.  Pieces find their place by their rank among those of their
length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.text import WordTable, as_arrow, held_table, slices, texts_of, words
from ledgerspark.operators.materialize import materialize


class Words:
    """Cuts texts into words whose tokens do not depend on their neighbours, and finds the tokens of each different one.

    White space ends a token.  Where the tokenizer takes no account of case, or
    parts a word from the punctuation after it, texts are lower-cased or cut
    there beforehand, which leaves far fewer different words.  Words of letters
    that the tokenizer leaves as they are skip its clean-up and go to its model
    at once, many in a row.
    """

    GROUP = 256

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.model = Tokenizer(self.whole.model)
        self.folds = all(self._clean(c) == c.lower() for c in ascii_uppercase)
        self.parts = all(self._pieces(c + mark * 2) == [*self._pieces(c), *self._pieces(mark * 2)] and len(self._pieces(c + mark)) == 2
                         for c in ascii_lowercase + digits for mark in ",.;:!?")
        letters = [c for c in map(chr, range(0x250)) if c.isalpha() and self._clean(c) == c and len(self._pieces(c)) == 1]
        self.spelled = str.maketrans({c: self._pieces(c)[0] for c in letters})
        together = "".join(letters)
        self.plain = re.compile(f"[{together}]+" if self._pieces(together) == [together.translate(self.spelled)] else "(?!)")
        self.whole_tokens = [t.content.lower().encode() for t in self.whole.get_added_tokens_decoder().values()]
        self.table = WordTable(self._describe)

    def _clean(self, text: str) -> str:
        return self.whole.normalizer.normalize_str(text) if self.whole.normalizer else text

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model is given for a text."""
        return [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(text)] if self.whole.pre_tokenizer else [text]

    def cut(self, text: bytes | None) -> list[bytes]:
        low = (text or b"").lower()
        if any(token in low for token in self.whole_tokens):  # the tokenizer looks for these before all else
            return words(text)
        if self.folds:
            text = low
        return words(_BEFORE_MARK.sub(b" ", text) if text and self.parts else text)

    def _describe(self, new: list[bytes]) -> tuple[list[np.ndarray], list]:
        out: list = [None] * len(new)
        texts = [w.decode("utf-8", "replace") for w in new]
        plain = [i for i, t in enumerate(texts) if self.plain.fullmatch(t)]
        for at in range(0, len(plain), self.GROUP):
            group = plain[at : at + self.GROUP]
            row = self.model.encode([texts[i].translate(self.spelled) for i in group], is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(row.word_ids, np.arange(len(group) + 1))
            ids = np.array(row.ids, np.uint32)
            for i, start, end in zip(group, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                out[i] = ids[start:end]
        others = [i for i, ids in enumerate(out) if ids is None]
        for at in range(0, len(others), 4096):  # an encoding is far larger than its ids
            group = others[at : at + 4096]
            for i, e in zip(group, self.whole.encode_batch_fast([texts[i] for i in group], add_special_tokens=False), strict=True):
                out[i] = np.array(e.ids, np.uint32)
        return [], out


#: Between an ASCII letter or digit and a punctuation mark.
_BEFORE_MARK = re.compile(rb"\b(?<!_)(?=[,.;:!?])")


@lru_cache(maxsize=1)
def tokenizer_words(path: str) -> Words:
    return Words(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, start, length, ids_crc32, doc_tokens, task, rank``.

    ``rank`` numbers the pieces of one length within the task that wrote them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        cutter = tokenizer_words(tokenizer)
        table = held_table("packing", tokenizer, lambda: cutter.table)
        task = TaskContext.get().partitionId()
        used = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows: list[tuple] = []
            numbers = table.numbers([cutter.cut(t) for t in batch.column("text").to_pylist()])
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), numbers, strict=True):
                ids = np.append(table.values_of(own) if len(own) else [], end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, used[len(piece)]))
                    used[len(piece)] += 1
            if rows:
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank"]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), *(as_arrow(np.array(c, np.int64)) for c in columns[1:])], names)

    return texts_of(docs).mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                          "task long, rank long")


def closest_fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Count of each length in the multiset whose sum comes closest to ``capacity`` from below.

    It always holds the longest length left, so that long pieces go while there
    are short ones to fill up with.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest, mask = lengths[0], (1 << (capacity - lengths[0] + 1)) - 1
    room, steps, reach = capacity - longest, [], 1
    for length in lengths:
        if length > room or reach >> room & 1:
            continue
        free, batch = min(int(counts[length]) - (length == longest), room // length), 1
        while free > 0:  # counts in powers of two reach every number of copies
            take = min(batch, free)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            free, batch = free - take, 2 * batch
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where ranks of each length go: ``length, first_rank, last_rank, per_sequence, first_sequence, offset``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    used, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while counts.any():
        chosen = closest_fill(counts, capacity)
        times = min(int(counts[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, int(used[length]), int(used[length]) + n * times - 1, n, sequence, offset))
            used[length] += n * times
            counts[length] -= n * times
            offset += length * n
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces that all documents are cut into and their places in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  A document is its token ids and ``end_id``; a null or empty text
    is ``end_id`` alone, and a row without an id is packed like any other.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers.  Repeated rows are packed as often as they occur.
    ``tokenizer`` is a tokenizer file that every worker can open; its tokens
    must not reach across white space, as words are tokenised on their own.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, tokenizer, capacity, end_id))
    per_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(per_task.select("length", "task", "count", F.coalesce(F.sum("count").over(before), F.lit(0))
                                          .alias("earlier")))
    histogram = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        plan(histogram, capacity) or [],
        "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long")
    ranked = pieces.join(offsets.drop("count"), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    within = F.col("rank") - F.col("first_rank")
    # at most a few places for each length up to the capacity, whatever the corpus holds
    return (ranked.join(F.broadcast(places), "length").where("rank between first_rank and last_rank")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset")))
