"""The corpus pipeline on a small made-up corpus, stage by stage and as a whole."""

import random

import pytest
from corpora import SCHEMA, frame
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerspark.llm.jobs import vocabulary

WORDS = """time year people way day man thing woman life child world school state family student group country problem hand part
place case week company system program question work government number night point home water room mother area money story fact
month lot right study book eye job word business issue side kind head house service friend father power hour game line end member
law car city community name president team minute idea body information back parent face others level office door health person art
war history party result change morning reason research girl guy moment air teacher force education""".split()


def prose(dice, n):
    return " ".join(dice.choice(WORDS) + ("." if dice.random() < 0.1 else "") for _ in range(n))


def documents():
    dice = random.Random(3)
    passage = prose(dice, 70)
    rows = {i: prose(dice, 200) for i in range(12)}
    rows |= {12: f"{prose(dice, 90)} {passage} {prose(dice, 90)}", 13: f"{prose(dice, 90)} {passage} {prose(dice, 90)}"}
    rows |= {i: rows[1] for i in (30, 31, 32)}
    long = prose(dice, 6000).split()
    rows |= {40: " ".join(long), 41: " ".join([*long[:3000], "changed", *long[3001:]])}
    rows |= {50: None, 51: "", 52: "too short", 53: "#$% &|< " * 100, 54: "the same line again\n" * 80}
    return rows, passage


def test_each_stage_drops_what_it_should_and_nothing_else(spark):
    rows, passage = documents()
    kept, left = frame(spark, rows.items()), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.columns, stage(spark, kept, "")
        assert kept.columns == before, name
        left.append({r.doc_id: r.text for r in kept.collect()})
    prosaic = {i: t for i, t in rows.items() if i < 50}
    assert left[0] == prosaic
    assert left[1] == {i: t for i, t in prosaic.items() if i not in (1, 30, 31)}
    assert len(left[2].keys() & {40, 41}) == 1 and left[2].keys() | {40, 41} == left[1].keys()
    assert left[3].keys() == left[2].keys()
    assert {i for i in left[3] if left[3][i].split() != left[2][i].split()} == {13}
    assert passage in left[3][12] and len(left[3][13].split()) <= 180


def test_the_whole_run_packs_what_the_stages_left(spark, scratch_dir):
    rows, _ = documents()
    frame(spark, rows.items()).write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in pieces} - {40, 41} == {*range(14), 32} - {1}
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    assert sum(r.length for r in pieces if r.doc_id == 5) == len(tokenizer.encode(rows[5], add_special_tokens=False).ids) + 1


@pytest.mark.parametrize("rows", [[], [(1, None), (None, None)]])
def test_nothing_to_keep(spark, scratch_dir, rows):
    spark.createDataFrame([(i, t, *[None] * 5) for i, t in rows], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
