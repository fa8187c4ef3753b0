"""Quality rules for documents: plain counts, and how well a public vocabulary fits the text.

Text that a tokeniser has to chop into many short tokens, spell out in single
bytes or build from very few different tokens is rarely prose.  All three are
measured over a text's words; the accepted bands depend on the language, or on
the script where the language is not known.
"""

from __future__ import annotations

import base64
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.repeats import cover
from ledgerspark.llm.text import WordTable, held_table, map_batches, words

SYMBOLS = b"#*$%&|<>"


class Band(NamedTuple):
    """What a language's text must reach: characters per token, share of byte tokens, token entropy in bits.

    A short text only has to reach ``ENTROPY_SHARE`` of the entropy that its number of tokens allows.
    """

    least_chars_per_token: float
    most_byte_share: float
    least_entropy: float


BANDS = {"en": Band(1.90, 0.2, 5.35), "de": Band(1.95, 0.2, 5.30), "fr": Band(1.75, 0.2, 5.40),
         "es": Band(1.82, 0.2, 5.35)}
#: Languages in Latin script whose prose the vocabulary cuts into shorter tokens.
BANDS |= dict.fromkeys(["cs", "is", "lv", "sk", "sq", "vi"], Band(1.5, 0.2, 5.3))
#: For every other language, and where none is given: texts in Latin script or without letters, and all others,
#: of which some scripts are spelled out in bytes.
LATIN, OTHER = Band(1.80, 0.2, 5.35), Band(0.3, 1.0, 3.3)
#: n tokens have log2(n) bits at most; prose of 50 to 120 words has over 0.78 of that.
ENTROPY_SHARE = 0.78

_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_LATIN = re.compile("[A-Za-zªºÀ-ÖØ-öø-\u024f\u1e00-\u1eff]")
_NOT_LATIN = re.compile("[\u0370-\u1dff\u1f00-\u1fff\u2c80-\u2dff\u3005-\ud7ff\uf900-\ufaff\ufb1d-\ufdff\ufe70-\ufefc"
                        "\uff66-\uffdc\U00010000-\U0001cfff\U00020000-\U0003ffff]")


class TokenTable(WordTable):
    """Words with their code points, symbols, letters of other scripts less Latin ones, and token ids in a byte-level vocabulary (a .tiktoken file)."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def describe(new: list[bytes]) -> tuple[list[np.ndarray], list]:
            texts = [w.decode("utf-8", "replace") for w in new]
            return ([np.array([len(t) for t in texts]), np.array([len(w) - len(w.translate(None, SYMBOLS)) for w in new]),
                     np.array([len(_NOT_LATIN.findall(t)) - len(_LATIN.findall(t)) for t in texts])],
                    [encoding.encode_ordinary(" " + t) for t in texts])

        super().__init__(describe)
        # single bytes beyond ASCII stand for pieces of characters that the vocabulary does not know
        self.spelled = np.zeros(max(ranks.values()) + 1, bool)
        self.spelled[[r for t, r in ranks.items() if len(t) == 1 and t[0] > 127]] = True


def repeated_words(numbers: np.ndarray, size: int = 3) -> int:
    """Words that lie in a ``size``-word window found twice or more in the text."""
    if len(numbers) <= size:
        return 0
    _, own = np.unique(numbers, return_inverse=True)
    windows = own[: len(own) - size + 1]
    for i in range(1, size):  # renumbered after each step, so that no two windows share a number
        windows = windows * (int(own.max()) + 1) + own[i : len(own) - size + 1 + i]
        if i < size - 1:
            _, windows = np.unique(windows, return_inverse=True)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    return int(cover(starts, starts + size, len(own)).sum())


def repeated_lines(text: bytes | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and every measure of each text; a null text has no words."""

    def kernel(batch) -> dict:
        texts = batch.column("measured_text").to_pylist()
        table = held_table("quality rules", vocabulary, lambda: TokenTable(vocabulary))
        rows = []
        for text, own in zip(texts, table.numbers([words(t) for t in texts]), strict=True):
            ids = table.values_of(own) if len(own) else np.empty(0, np.uint32)
            _, counts = np.unique(ids, return_counts=True)
            share = counts / max(1, len(ids))
            chars = int(table.columns[0][own].sum()) if len(own) else 0
            rows.append((len(own), chars, int(table.columns[1][own].sum()) if len(own) else 0, repeated_lines(text),
                         repeated_words(own), chars / max(1, len(ids)), float(table.spelled[ids].mean()) if len(ids) else 0.0,
                         float(-(share * np.log2(share)).sum()) if len(ids) else 0.0, len(ids),
                         bool(len(own) and table.columns[2][own].sum() > 0)))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars_per_token", "byte_share",
                 "token_entropy", "n_tokens", "other_script")
        return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))

    rows = docs.select(*keep, F.col("text").cast("binary").alias("measured_text"))
    return map_batches(rows, kernel, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long, chars_per_token double, byte_share double, "
                                     "token_entropy double, n_tokens long, other_script boolean", keep)


def judge(docs: DataFrame, vocabulary: str, bands: dict[str, Band] = BANDS, latin: Band = LATIN,
          other: Band = OTHER, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or if over half its
    words lie in repeated three-word windows.  What passes is kept if it lies in
    its language's band.  ``vocabulary`` is a .tiktoken file every worker can
    open.  Of a ``lang`` such as "en-US" the first part counts, in any case; if it
    is null or has no band, the text's main script chooses ``latin`` or ``other``.
    Null texts and empty texts have no words and fail.  Every row is judged on its
    own, repeated ones too.
    """
    lang = F.col("judged_lang")

    def limit(field: int):
        chosen = F.when(F.col("other_script"), F.lit(other[field])).otherwise(F.lit(latin[field]))
        for name, band in bands.items():
            chosen = F.when(lang == name, F.lit(band[field])).otherwise(chosen)
        return chosen

    tag = F.lower(F.regexp_extract("lang", r"^\s*(\p{L}+)", 1))
    rows = measure(docs.withColumn("judged_lang", tag), vocabulary, (*keep, "judged_lang"))
    fits = ((F.col("chars_per_token") >= limit(0)) & (F.col("byte_share") <= limit(1))
            & (F.col("token_entropy") >= F.least(limit(2), ENTROPY_SHARE * F.log2(F.greatest("n_tokens", F.lit(1))))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fits).drop(
        "judged_lang", "n_tokens", "other_script")


def drop_low_quality(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    rows = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    return judge(rows, vocabulary, keep=("document",)).where("kept").select(
        *[F.col("document").getField(c).alias(c) for c in docs.columns])
