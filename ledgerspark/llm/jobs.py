"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    byte_pairs,
    centroids,
    exact_dedup,
    licenses,
    packing,
    pieces,
    quality_model,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
    warc,
)


def vocabulary(name: str) -> str:
    """A tokeniser file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of identical texts of every document, and which row of it stays."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document because an earlier one holds the same 50-word passage."""
    cut = substring_dedup.cut_repeated_passages(read(spark, root, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document because the same 400-byte string starts elsewhere too."""
    cut = suffix_dedup.drop_repeated_strings(read(spark, root, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 4096 tokens."""
    return packing.pack(read(spark, root, "documents"), vocabulary("word_bpe_49k.json"), capacity=4096, end_id=2)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, radius=3)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled good, by a model trained on the labelled ones."""
    docs = read(spark, root, "documents")
    return quality_model.score(docs, quality_model.train(docs, read(spark, root, "labels")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokeniser fertility and verdict of the quality rules for every document."""
    return quality_rules.judge(read(spark, root, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to web archives and lists the records as read back from them."""
    folder = warc.archive_folder(spark)
    archives = warc.write_archives(read(spark, root, "pages"), folder)
    return warc.read_archives(archives, folder, payload=False).drop("url")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    return licenses.find_licenses(read(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the digest of the text they decode to."""
    docs = read(spark, root, "documents")
    coded = pieces.encode_documents(docs.select("doc_id", "text"), vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "ids_crc32",
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster, its squared distance, and the cluster's inertia and centroid."""
    found = centroids.cluster_vectors(read(spark, root, "embeddings"), k=8, rounds=10, width=64, scale=1024, seed=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        _list_digest("centroid").alias("centroid_sha256"))


def byte_pair_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and the digest of the bytes they decode to."""
    coded = byte_pairs.encode_documents(read(spark, root, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _list_digest("ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def _list_digest(numbers: str) -> Column:
    return F.sha2(F.array_join(F.col(numbers).cast("array<string>"), ","), 256)
