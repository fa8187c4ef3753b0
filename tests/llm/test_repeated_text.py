"""Passages and byte strings that repeat, against listing every window of every text."""

import random
from collections import Counter

import pytest
from corpora import SCHEMA, corpus, frame, prose

from ledgerspark.llm.substring_dedup import (
    _candidates,
    cut_repeated_passages,
    drop_repeated_passages,
    levels,
    repeated_passages,
)
from ledgerspark.llm.suffix_dedup import drop_repeated_strings


def _words(text):
    return (text or "").encode().split()


def _cut_passages(rows, window):
    first: dict = {}
    for i, text in rows:
        w = _words(text)
        for at in range(len(w) - window + 1):
            key = tuple(w[at : at + window])
            first[key] = min(i, first.get(key, i))
    out = set()
    for i, text in rows:
        w, gone = _words(text), set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.add((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def _cut_strings(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[at : at + length] for _, t in texts for at in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if seen[t[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize("window, shortest", [(50, 12), (50, 3), (9, 12)])
def test_passages_equal_all_windows_compared(spark, window, shortest):
    rows = corpus()
    found = {tuple(r) for r in cut_repeated_passages(frame(spark, rows), window, shortest).collect()}
    assert found == _cut_passages(rows, window)


def test_levels_double_up_to_half_the_window():
    assert levels(50, 12) == [12, 25]
    assert levels(50, 3) == [3, 6, 12, 25]
    assert levels(9, 12) == [4]


def test_shared_runs_shorter_than_a_level_do_not_survive_it(spark):
    dice = random.Random(5)
    short, full = (prose(dice, n).split() for n in (20, 60))
    docs = frame(spark, [(i, " ".join([*prose(dice, 60).split(), *shared, *prose(dice, 60).split()]))
                         for i, shared in enumerate([short, short, full, full])])
    assert {r.doc_id for r in _candidates(docs, 50, 12).collect()} == {2, 3}
    assert {r.doc_id for r in repeated_passages(docs, 50).collect()} == {3}


def test_search_ends_when_no_run_of_words_repeats(spark):
    dice = random.Random(6)
    docs = frame(spark, [(i, prose(dice, 200)) for i in range(4)])
    assert repeated_passages(docs, 50).count() == 0
    assert [r.n_removed for r in cut_repeated_passages(docs).collect()] == [0] * 4


@pytest.mark.parametrize("length", [100, 31])
def test_strings_equal_all_windows_compared(spark, length):
    rows = [(i, t if t is None else t[:90_000]) for i, t in corpus(2)]
    rows += [(300, "start " + "z" * 1500 + " end"), (301, "y" * length), (302, "y" * (length + 1) + "z" * length)]  # runs of one letter
    found = sorted((*r[:4], bytes(r[4])) for r in drop_repeated_strings(frame(spark, rows), length).collect())
    assert found == _cut_strings(rows, length)


def test_cut_documents_keep_their_columns_and_untouched_texts(spark):
    rows = corpus()
    docs = frame(spark, [*rows, (None, rows[3][1])])
    cut = drop_repeated_passages(docs, 50)
    assert cut.schema.simpleString() == docs.schema.simpleString()
    expected = {i: (n, kept) for i, _, n, kept in _cut_passages(rows, 50)}
    before = dict(rows)
    for r in cut.collect():
        if r.doc_id is None:
            assert r.text == rows[3][1]
        else:
            removed, kept = expected[r.doc_id]
            assert r.text == (kept if removed else before[r.doc_id])
        assert r.n_chars == (None if r.text is None else len(r.text))


def test_repeated_row_is_a_second_occurrence_of_its_strings_but_one_source_of_passages(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = frame(spark, [(1, text), (1, text)])
    assert [r.n_removed for r in cut_repeated_passages(docs).collect()] == [0, 0]
    assert [r.n_removed for r in drop_repeated_strings(docs, 50).collect()] == [len(text)] * 2


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cut_repeated_passages(none).count() == drop_repeated_strings(none).count() == 0
    assert drop_repeated_passages(none).columns == none.columns
