"""Encodes texts into the pieces of a SentencePiece model, and decodes them, in numpy batches.

No piece reaches from a word into the space after it, so each different word is
encoded once.  Words of equal length advance together, and the hashes of their
substrings are looked up in the sorted hashes of the pieces.  For a unigram
model that gives the score of every possible piece at once; the Viterbi
algorithm then takes, end by end, the best last piece of every word and stores
it as a backpointer.  A BPE model defines its result by merges instead, so its
words join their best neighbouring pair step by step, and only the substrings
next to a new piece are looked up again.  Words of any length take the same way.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import sentencepiece
import zlib
from pyspark.sql import DataFrame

from ledgerspark.llm.repeats import _powers, mix
from ledgerspark.llm.text import WordTable, held_table, map_batches, texts_of

_SPACE = "▁"
_UNIT = re.compile(rb" *[^ \n]+| +|\n")
#: Stands for the rank of a pair that is no piece.
NONE = np.int32(2**31 - 1)


class Vocabulary:
    """The pieces of a model, ordered by hash, with their ids and scores."""

    def __init__(self, pieces: list[str], ids: np.ndarray, scores: np.ndarray, merges: bool, byte_ids: np.ndarray):
        hashes = np.empty(len(pieces), np.uint64)
        sizes = np.array([len(p) for p in pieces])
        for n in np.unique(sizes):
            own = np.flatnonzero(sizes == n)
            hashes[own] = self._hashes(self._codes([pieces[i] for i in own]))(slice(None), 0, n)
        order = np.argsort(hashes)
        self.keys, self.ids, self.scores = hashes[order], ids[order], scores[order]
        self.longest, self.merges, self.byte_ids = int(sizes.max()), merges, byte_ids
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.ranks = ranks[order]
        # a piece may be joined everywhere at once if no longer piece that starts or ends with it ranks as high
        self.steady = np.ones(len(pieces), bool)
        if merges:
            rank_of = dict(zip(pieces, ranks.tolist(), strict=True))
            self.steady[[own for piece, rank in rank_of.items() for i in range(1, len(piece))
                         for part in (piece[:i], piece[i:]) if (own := rank_of.get(part, -1)) >= rank]] = False

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).reshape(len(words), -1)

    @staticmethod
    def _hashes(codes: np.ndarray):
        """A function that gives the hashes of substrings by row, start and end."""
        n = codes.shape[1]
        up, down = _powers(1 << max(17, n.bit_length()))
        sums = np.zeros((len(codes), n + 1), np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[:n], axis=1, out=sums[:, 1:])
        return lambda row, start, end: mix((sums[row, end] - sums[row, start]) * down[start])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row in the vocabulary of each substring, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def probe(self, codes: np.ndarray) -> np.ndarray:
        """Row in the vocabulary of the substring at ``[word, start, length - 1]``, or -1."""
        between, n = self._hashes(codes), codes.shape[1]
        found = np.full((len(codes), n, min(n, self.longest)), -1, np.int32)
        for size in range(1, found.shape[2] + 1):
            starts = np.arange(n - size + 1)
            found[:, : len(starts), size - 1] = self.find(between(slice(None), starts, starts + size))
        return found

    def viterbi(self, found: np.ndarray) -> np.ndarray:
        """Per word and position, where the piece that starts there ends (0: no piece starts there)."""
        m, n, longest = found.shape
        score = np.where(found >= 0, self.scores[found], -np.inf)
        score[:, :, 0] = np.where(found[:, :, 0] >= 0, score[:, :, 0], self.scores.min() - 10)  # an unknown character
        best, back = np.zeros((m, n + 1)), np.zeros((m, n + 1), np.int64)
        for end in range(1, n + 1):
            starts = np.arange(max(0, end - longest), end)
            options = best[:, starts] + score[:, starts, end - starts - 1]
            pick = options.argmax(axis=1)
            best[:, end], back[:, end] = options[np.arange(m), pick], starts[pick]
        ends, at = np.zeros((m, n), np.int64), np.full(m, n)
        while (rows := np.flatnonzero(at > 0)).size:
            start = back[rows, at[rows]]
            ends[rows, start] = at[rows]
            at[rows] = start
        return ends

    def merged(self, codes: np.ndarray) -> np.ndarray:
        """As ``viterbi``, by joining the pair with the best score, the leftmost of equals, until none is a piece."""
        (m, n), between = codes.shape, self._hashes(codes)

        def rank(row, start, end) -> np.ndarray:
            at = self.find(between(row, start, end))
            return np.where(at >= 0, self.ranks[at], NONE)

        ends = np.tile(np.append(np.arange(1, n + 1), 0), (m, 1))  # by a piece's start
        starts = np.tile(np.arange(-1, n), (m, 1))  # by a piece's end
        ranks = np.full((m, n), NONE)  # of a piece joined with the next
        ranks[:, :-1] = rank(slice(None), np.arange(n - 1), np.arange(2, n + 1))
        rows = np.arange(m)
        while True:
            own = ranks[rows]
            best = own.min(axis=1, initial=NONE)
            if not (more := best < NONE).all():
                rows, own, best = rows[more], own[more], best[more]
            if not len(rows):
                return ends[:, :n]
            line, start = np.nonzero(own == best[:, None])
            row = rows[line]
            middle = ends[row, start]
            if len(row) > len(rows):
                # of places that overlap, every second one joins
                place, first = np.arange(len(row)), np.append(True, row[1:] != row[:-1])
                overlaps = ~first & (start == np.append(-1, middle[:-1]))
                joins = (place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0
                line, row, start, middle, first = line[joins], row[joins], start[joins], middle[joins], first[joins]
                # a place whose new piece could join at once, or that touches the one before, is the last of this step
                end, least = ends[row, middle], best[line]
                after, before = ends[row, end], starts[row, start]
                last = ((start == np.append(-1, end[:-1])) | (after > 0) & (rank(row, start, after) <= least)
                        | (before >= 0) & (rank(row, before, end) <= least))
                passed = np.cumsum(last) - last
                joins = self.steady[least] | (passed == passed[first][np.cumsum(first) - 1])
                row, start, middle = row[joins], start[joins], middle[joins]
            end = ends[row, middle]
            ends[row, start], ends[row, middle], starts[row, end], ranks[row, middle] = end, 0, start, NONE
            after, before = ends[row, end], starts[row, start]
            ranks[row, start] = np.where(after > 0, rank(row, start, after), NONE)
            inner = before >= 0
            ranks[row[inner], before[inner]] = rank(row[inner], before[inner], end[inner])

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Piece ids of each word; all have the same length."""
        codes = self._codes(words)
        ends = self.merged(codes) if self.merges else self.viterbi(self.probe(codes))
        row, start = np.nonzero(ends)
        at = self.find(self._hashes(codes)(row, start, ends[row, start]))
        limits = np.cumsum(np.bincount(row, minlength=len(words)))
        out = np.split(self.ids[at].astype(np.uint32), limits[:-1])
        for i in np.unique(row[at < 0]).tolist():  # words with characters that are spelled in bytes
            own = slice(limits[i - 1] if i else 0, limits[i])
            out[i] = np.concatenate([self.ids[[a]] if a >= 0 else self.byte_ids[list(words[i][s].encode())]
                                     for a, s in zip(at[own].tolist(), start[own].tolist(), strict=True)]).astype(np.uint32)
        return out


@lru_cache(maxsize=2)
def load(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """A model file's own processor and its vocabulary; BPE models score their pieces by rank, in whole numbers."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    ids = np.array([i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                             or model.is_unused(i))])
    scores = np.array([model.get_score(int(i)) for i in ids])
    spelled = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    return model, Vocabulary([model.id_to_piece(int(i)) for i in ids], ids, scores, bool((scores % 1 == 0).all()), spelled)


def _table(path: str) -> WordTable:
    _, vocabulary = load(path)

    def describe(new: list[bytes]) -> tuple[list[np.ndarray], list]:
        texts = [w.decode("utf-8", "replace").replace(" ", _SPACE) for w in new]
        sizes = np.array([len(t) for t in texts])
        out: list = [None] * len(new)
        for n in np.unique(sizes):
            own = np.flatnonzero(sizes == n)
            step = max(1, (1 << 19) // int(n))
            for at in range(0, len(own), step):
                part = own[at : at + step].tolist()
                for i, found in zip(part, vocabulary.encode([texts[i] for i in part]), strict=True):
                    out[i] = found
        return [], out

    return WordTable(describe)


def encode(texts: list[bytes | None], path: str) -> list[np.ndarray]:
    """Piece ids of each text; none for a null or empty one."""
    table = held_table("pieces", path, lambda: _table(path))
    return [table.values_of(own) if len(own) else np.empty(0, np.uint32)
            for own in table.numbers([_UNIT.findall(b" " + t) if t else [] for t in texts])]


@lru_cache(maxsize=2)
def _spellings(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pieces, one after another, with the start and size of each id's."""
    model, _ = load(path)
    texts = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
             else model.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(model.get_piece_size())]
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode(ids: np.ndarray, path: str) -> bytes:
    """The text that the ids spell, without the space that encoding puts in front."""
    spelled, starts, sizes = _spellings(path)
    size = sizes[ids]
    place = np.repeat(starts[ids] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
    return spelled[place].tobytes()[1:]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, ids_crc32, decoded`` for every row.

    ``ids`` are the model's piece ids, ``decoded`` is the text they spell; it
    equals the text unless that holds the model's own space sign.  A null text
    has no ids.  ``path`` is a model file without text normalisation that every
    worker can open.
    """
    def kernel(batch) -> dict:
        ids = encode(batch.column("text").to_pylist(), path)
        return {"ids": [i.astype(np.int32) for i in ids], "ids_crc32": [zlib.crc32(i.astype("<u4").tobytes()) for i in ids],
                "decoded": [decode(i, path).decode("utf-8", "replace") for i in ids]}

    return map_batches(texts_of(docs), kernel, "ids array<int>, ids_crc32 long, decoded string", ("doc_id",))
