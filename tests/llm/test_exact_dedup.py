import hashlib
from collections import defaultdict

from corpora import SCHEMA, corpus, frame
from pyspark.sql import functions as F

from ledgerspark.llm.exact_dedup import Index, drop_exact_duplicates, exact_duplicates


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


def test_groups_equal_a_dictionary_of_texts(spark):
    rows = corpus()
    for bucket_rows in (1 << 16, 4):  # one bucket, and a directory that has to double
        assert {tuple(r) for r in exact_duplicates(frame(spark, rows), bucket_rows).collect()} == grouped(rows)


def test_texts_with_the_same_key_are_told_apart_by_their_bytes(spark):
    rows = corpus()
    for few in (1, 3):
        def clash(text):
            return F.length(text).cast("long") % few
        found = exact_duplicates(frame(spark, rows), 4, clash).collect()
        assert {tuple(r) for r in found} == grouped(rows)
    chain = Index(frame(spark, rows), 4, lambda text: F.lit(7).cast("long")).entries.collect()
    assert sorted(r.chain_position for r in chain) == list(range(1, len({t or "" for _, t in rows}) + 1))


def test_buckets_hold_no_more_than_allowed(spark):
    held = Index(frame(spark, corpus()), 4, F.xxhash64).entries.groupBy("bucket", "bucket_depth").count().collect()
    assert len(held) > 10
    assert max(r["count"] for r in held) <= 4


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b")]
    found = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_duplicates(frame(spark, rows)).collect())
    assert found == [("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 1, True)]


def test_dropping_leaves_one_row_per_text(spark):
    docs = frame(spark, [*corpus(), (3, "another text under a used id"), (111, "copied"), (112, "copied")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({r.text or "" for r in docs.collect()})


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == drop_exact_duplicates(none).count() == 0
