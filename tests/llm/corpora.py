"""Small corpora for the tests of the corpus operators; every text is made up here."""

from __future__ import annotations

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `key` string, text_sha256 string"
_SYLLABLES = ["ka", "lo", "mi", "ren", "sta", "vor", "é", "tu", "ßen", "dal", "qui", "pro"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(dice: random.Random, n: int) -> str:
    """``n`` words of random syllables over several lines."""
    words = ["".join(dice.choices(_SYLLABLES, k=dice.randint(1, 4))) for _ in range(n)]
    return "".join(w + (dice.choice(["\n", "  ", "\t"]) if dice.random() < 0.05 else " ") for w in words)


def corpus(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, texts that repeat themselves, and empty, null and very long texts."""
    dice = random.Random(seed)
    passage, refrain = prose(dice, 90), prose(dice, 60)
    rows: list[tuple[int | None, str | None]] = [(i, prose(dice, dice.randint(1, 300))) for i in range(40)]
    for i in range(40, 60):  # the passage at different places, whole or in part
        part = passage.split(" ")[dice.randint(0, 20) : dice.randint(60, 90)]
        rows.append((i, prose(dice, dice.randint(0, 80)) + " ".join(part) + " " + prose(dice, dice.randint(0, 80))))
    rows += [(i, refrain + prose(dice, 5) + refrain) for i in (60, 61)]
    rows += [(100 + i, rows[3][1]) for i in range(12)]
    rows += [(120 + i, rows[7][1] + f"tail{i}") for i in range(4)]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "one"), (204, "\x1c word \x85 other")]
    rows.append((205, prose(dice, 30_000) + passage))  # longer than a block
    rows.append((206, "ab " * 2000))
    return rows


def frame(spark, rows):
    """The rows as a table of documents whose further columns have names that operators use, or are null."""
    return spark.createDataFrame(
        [(i, t, "en", None, len(t) if t is not None else None, "k", None) for i, t in rows], SCHEMA).repartition(5)
