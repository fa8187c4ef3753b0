"""Scores the quality of texts with a linear support vector machine on naive Bayes features.

A text is described by which n-grams occur in it: its words, and runs of one to
three word shapes, where a shape also tells whether the word repeats one of the
two before it.  Each indicator is scaled by the log of the ratio of its smoothed
counts in good and bad texts; dual coordinate descent then fits the hinge loss.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.repeats import mix
from ledgerspark.llm.text import WordTable, held_table, map_batches, texts_of, words

SLOTS = 1 << 18
_CLASSES = bytes(ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else ord("a") if 97 <= c <= 122 or c > 127 else c
                 for c in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


class Model(NamedTuple):
    """Weights and squared log-count ratios by feature slot, and what turns a margin into a probability."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / np.sqrt(1 + self.squares[slots].sum()) + self.bias)

    def probability(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.shift, -30, 30))))


def _describe(new: list[bytes]) -> tuple[list[np.ndarray], list]:
    """Hashes of the words and of their shapes."""
    shapes = [_RUN.sub(rb"\1", w.translate(_CLASSES))[:8] for w in new]
    hashed = [np.fromiter(map(xxhash.xxh64_intdigest, of), np.uint64, len(new)) for of in (new, shapes)]
    return hashed, [()] * len(new)


def features(batch_texts: list[bytes | None]) -> list[np.ndarray]:
    """The different feature slots of each text."""
    table, out = held_table("quality model", "", lambda: WordTable(_describe)), []
    for own in table.numbers([words(t) for t in batch_texts]):
        if not len(own):
            out.append(np.empty(0, np.int64))
            continue
        word, shape = (c[own] for c in table.columns)
        echo = np.zeros(len(own), np.uint64)
        echo[1:] += own[1:] == own[:-1]
        echo[2:] += np.uint64(2) * (own[2:] == own[:-2])
        gram = mix(shape + echo)
        grams, found = gram, [word, gram]
        for n in (1, 2):
            grams = mix(grams[: len(gram) - n] * np.uint64(31) + gram[n:])
            found.append(grams)
        out.append(np.unique(np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64))
    return out


def _sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps; smoothed so that it stays finite."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * at)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def fit(examples: list[np.ndarray], good: np.ndarray, calibration: np.ndarray, penalty: float = 1.0, rounds: int = 12
        ) -> Model:
    """Fit on the examples outside the mask ``calibration``, and the probabilities on those inside."""
    train = np.flatnonzero(~calibration)
    counts = np.ones((2, SLOTS))
    for i in train:
        counts[int(good[i]), examples[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = {i: ratio[examples[i]] / np.sqrt(1 + (ratio[examples[i]] ** 2).sum()) for i in train}
    share = np.bincount(good[train].astype(int), minlength=2) / max(1, len(train))
    weights, duals, bias, dice = np.zeros(SLOTS), np.zeros(len(examples)), 0.0, np.random.default_rng(0)
    for _ in range(rounds):
        for i in dice.permutation(train):
            x, side = rows[i], 1.0 if good[i] else -1.0
            gradient = side * (weights[examples[i]] @ x + bias) - 1
            dual = min(max(duals[i] - gradient / (x @ x + 1), 0.0), penalty / (2 * share[int(good[i])]))
            step, duals[i] = (dual - duals[i]) * side, dual
            if step:
                weights[examples[i]] += step * x
                bias += step
    model = Model(weights * ratio, ratio**2, bias)
    held = np.flatnonzero(calibration)
    if not len(held):
        return model
    slope, shift = _sigmoid(np.array([model.margin(examples[i]) for i in held]), good[held])
    return model._replace(slope=slope, shift=shift)


def held_out():
    """Whether a document is kept from training: the checksum of its id as text is a multiple of five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most_examples: int = 8192, most_bytes: int = 64 << 20) -> Model:
    """Fit to the labelled documents that are not held out.

    At most ``most_examples`` of them are used, those whose ids hash lowest, and
    of these as many as have ``most_bytes`` of text together, so that the fit
    takes the same time and memory for any corpus; a fifth of them sets the
    probabilities.  A document with over a 64th of ``most_bytes`` is no example.
    Neither are rows with a null label or id, and a document labelled twice
    counts with its lower label.  With no examples the score is one half
    everywhere.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    # both broadcasts have most_examples rows of a few numbers at most; so has the window's input
    sizes = (docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 64).alias("size"))
             .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.sum("size").alias("size"))
             .where(F.col("size") <= most_bytes // 64))
    total = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.withColumn("total", total).where(F.col("total") <= most_bytes).select("doc_id", "quality")
    texts = texts_of(docs).join(F.broadcast(fitting), "doc_id")

    def kernel(batch) -> dict:
        slots = features(batch.column("text").to_pylist())
        return {"slots": [s.astype(np.int32).tobytes() for s in slots]}

    rows = map_batches(texts, kernel, "slots binary", ("doc_id", "quality")).toArrow().sort_by("doc_id").to_pydict()
    examples = [np.frombuffer(s, np.int32).astype(np.int64) for s in rows["slots"]]
    if not examples:
        return Model(np.zeros(SLOTS), np.zeros(SLOTS), 0.0)
    return fit(examples, np.array(rows["quality"]) == 1, np.arange(len(examples)) % 5 == 4)


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; a null or empty text has the score of no features at all."""

    def kernel(batch) -> dict:
        return {"score": [model.probability(slots) for slots in features(batch.column("text").to_pylist())]}

    scored = map_batches(texts_of(docs), kernel, "score double", ("doc_id",))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
