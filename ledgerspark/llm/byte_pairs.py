"""Encodes texts with a byte-level BPE vocabulary, and decodes them, in numpy batches.

A split pattern cuts each text into words, which merge on their own, so each
different word is encoded once.  Words of equal length are the rows of one
matrix of token ids, starting with their bytes.  In each round every row joins
its pair of lowest rank, the leftmost of equals, and closes the gap; a hash
table of all pairs that join gives the ranks of the new neighbours.  Further
places of the same pair join in the same round where this cannot change the
result, so a long run of one character takes few rounds.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from ledgerspark.llm.text import WordTable, held_table, map_batches, texts_of

#: Cuts a text into the words that the public byte-level vocabularies were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands after a row's last token, and for the rank of a pair that does not join.
NONE = np.int32(2**31 - 1)
#: Tokens in a matrix.
CELLS = 1 << 18


class Pairs:
    """All pairs of tokens that join, with the token each gives, in a hash table with linear probing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                          if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 3)
        left, right, joined = pairs.T
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        self.keys, self.joined = np.full(1 << self.bits, -1), np.full(1 << self.bits, NONE)
        keys, todo = left << 32 | right, np.arange(len(pairs))
        slots = self._slots(keys)
        while len(todo):
            free = todo[self.keys[slots[todo]] < 0]
            self.keys[slots[free]] = keys[free]  # of several, the last one stays
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = self._next(slots[todo])
        self.joined[slots] = joined
        # a token may join everywhere at once if nothing made with it ranks below it
        self.steady = np.ones(max(ranks.values(), default=0) + 1, bool)
        self.steady[np.concatenate((left[joined < left], right[joined < right]))] = False

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self.bits) - 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins to, which is its rank, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.joined[slots], NONE)
        todo = np.flatnonzero((found != keys) & (found >= 0))
        while len(todo):
            slots[todo] = self._next(slots[todo])
            found = self.keys[slots[todo]]
            same = found == keys[todo]
            out[todo[same]] = self.joined[slots[todo[same]]]
            todo = todo[~same & (found >= 0)]
        return out


def _closed(cells: np.ndarray, stay: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The cells that stay, moved to the left of their rows."""
    out = np.full((len(cells), int(sizes.max())), NONE)
    out[np.arange(out.shape[1]) < sizes[:, None]] = cells[stay]
    return out


def _without_overlap(hits: np.ndarray) -> np.ndarray:
    """Every second place of each unbroken run, from its first."""
    places = np.arange(hits.shape[1])
    starts = hits.copy()
    starts[:, 1:] &= ~hits[:, :-1]
    return hits & ((places - np.maximum.accumulate(np.where(starts, places, 0), axis=1)) % 2 == 0)


def _at_once(tokens: np.ndarray, hits: np.ndarray, best: np.ndarray, pairs: Pairs) -> np.ndarray:
    """The places, from each row's first, that join before any other pair can rank as low."""
    row, place = np.nonzero(hits)
    new, first = best[row], np.append(True, row[1:] != row[:-1])
    # a place whose new token could join next, or that touches the place before, is the last of this round
    last = (~first & (place == np.append(-1, place[:-1] + 2)) | (pairs.rank(new, tokens[row, place + 2]) <= new)
            | (place > 0) & (pairs.rank(tokens[row, place - 1], new) <= new))
    passed = np.cumsum(last) - last
    joins = pairs.steady[new] | (passed == passed[first][np.cumsum(first) - 1])
    out = np.zeros(hits.shape, bool)
    out[row[joins], place[joins]] = True
    return out


def merge(tokens: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Joins the pairs of each row of token ids until none is left; NONE fills up the shorter rows."""
    tokens = np.pad(tokens.astype(np.int32), ((0, 0), (0, 1)), constant_values=NONE)
    out, rows = np.full(tokens.shape, NONE), np.arange(len(tokens))
    ranks = np.full(tokens.shape, NONE)
    ranks[:, :-2] = pairs.rank(tokens[:, :-2].ravel(), tokens[:, 1:-1].ravel()).reshape(len(tokens), -1)
    while len(rows):
        best = ranks.min(axis=1)
        more = best < NONE
        if not more.all():
            out[rows[~more], : tokens.shape[1]] = tokens[~more]
            rows, tokens, ranks, best = rows[more], tokens[more], ranks[more], best[more]
            if not len(rows):
                break
        hits = ranks == best[:, None]
        if np.count_nonzero(hits) > len(rows):
            hits = _at_once(tokens, _without_overlap(hits), best, pairs)
        np.copyto(tokens, best[:, None], where=hits)
        stay = np.ones(hits.shape, bool)
        stay[:, 1:] = ~hits[:, :-1]
        sizes = np.count_nonzero(stay, axis=1)
        # the new tokens' ranks, and those of the tokens before them, are to be looked up again
        ranks[hits] = -1
        tokens, ranks = _closed(tokens, stay, sizes), _closed(ranks, stay, sizes)
        changed = ranks < 0
        changed[:, :-1] |= changed[:, 1:]
        row, place = np.nonzero(changed)
        ranks[row, place] = pairs.rank(tokens[row, place], tokens[row, place + 1])
    return out


class Vocabulary:
    """A .tiktoken rank file: the tokens' bytes, and the pairs that join."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pairs = Pairs(self.ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        spelled = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            spelled[rank] = token
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(t) for t in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word; a word that is itself a token stays whole."""
        out: list = [None] * len(words)
        parts = []
        for i, word in enumerate(words):
            if (rank := self.ranks.get(word)) is None:
                parts.append(i)
            else:
                out[i] = np.array([rank], np.int32)
        sizes = np.array([len(words[i]) for i in parts])
        for n in np.unique(sizes):
            own = np.array(parts)[sizes == n]
            for at in range(0, len(own), step := max(1, CELLS // int(n))):
                some = own[at : at + step].tolist()
                letters = np.frombuffer(b"".join([words[i] for i in some]), np.uint8).reshape(len(some), -1)
                ids = merge(self.bytes[letters], self.pairs)
                ends = np.count_nonzero(ids != NONE, axis=1).tolist()
                for i, row, end in zip(some, ids, ends, strict=True):
                    out[i] = row[:end]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens spell."""
        size = self.sizes[ids]
        place = np.repeat(self.starts[ids] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        return self.spelled[place].tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(docs: DataFrame, path: str, split: str = SPLIT) -> DataFrame:
    """``doc_id, ids, decoded`` for every row.

    ``ids`` are the tokens of the text, each match of ``split`` encoded on its
    own and without special tokens; ``decoded`` holds the bytes they spell,
    which are the text's own.  A null or empty text has no ids.  Repeated rows,
    and rows without an id, are encoded like any other; no rows give no rows,
    and other columns are ignored.  ``path`` is a .tiktoken rank file that every
    worker can open.
    """

    def kernel(batch) -> dict:
        import regex

        vocabulary, pattern = load(path), regex.compile(split)
        table = held_table("byte pairs", path, lambda: WordTable(
            lambda new: ([], vocabulary.encode([w.encode("utf-8", "replace") for w in new]))))
        texts = [(t or b"").decode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        ids = [table.values_of(own).astype(np.int32) if len(own) else np.empty(0, np.int32)
               for own in table.numbers([pattern.findall(t) for t in texts])]
        return {"ids": ids, "decoded": [vocabulary.decode(i) for i in ids]}

    return map_batches(texts_of(docs), kernel, "ids array<int>, decoded binary", ("doc_id",))
