"""Cleans a corpus of documents and packs what is left into training sequences.

``STAGES`` lists the stages in order; each takes the session, the documents its
predecessor kept and the folder of the input tables.  ``run`` applies them all,
with every stage's result written as Parquet before the next one reads it.

Documents that are no prose, or have no text or too little of it, leave in the
first stage.  Rows without an id are judged like
others but never dropped as copies, since no decision can name them.  Of rows
repeated with the same id and text one stays.  No documents give no pieces.
Further columns are passed on up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import exact_dedup, packing, quality_rules, simhash, substring_dedup
from ledgerspark.llm.jobs import read, vocabulary
from ledgerspark.operators.materialize import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_low_quality(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop all but one of the documents with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop all but one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages of 50 words that an earlier document holds."""
    return substring_dedup.drop_repeated_passages(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into pieces and pack them into sequences of 4096 tokens."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), capacity=4096, end_id=2)


STAGES = [
    ("quality rules", keep_prose),
    ("exact duplicates", keep_one_of_each_text),
    ("near duplicates", keep_one_of_near_copies),
    ("shared passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the cleaned ``documents`` table in the folder ``root``."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
