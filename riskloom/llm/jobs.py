"""Jobs over the tables of a data folder: each applies one operator to its whole table.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and
``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe,
    content_sort,
    license_scan,
    line_dedup,
    mixing,
    nearest,
    ngram_join,
    ppm,
    quality_classifier,
    quality_rules,
)
from riskloom.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a tokenizer's rank file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return line_dedup.without_repeated_chunks(read(spark, data_dir, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes they decode to."""
    return bpe.encoded_digests(read(spark, data_dir, "documents"), read_ranks())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = quality_classifier.is_held_out(5, 0)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit(documents, labels)
    score = F.col("quality_score")
    return quality_classifier.with_score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= quality_classifier.THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading plan of a mix: each document once for every pass that reads it, with its position."""
    documents = read(spark, data_dir, "documents")
    plan = mixing.source_passes(documents)
    return mixing.mixed(documents, plan).select("doc_id", "source", "pass", "position")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return content_sort.copies(read(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of similar documents of each document."""
    similar = ngram_join.similar_documents(read(spark, data_dir, "documents"))
    return similar.select("doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    return license_scan.scanned(read(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, compression ratios and verdict of each document."""
    return quality_rules.judged(read(spark, data_dir, "documents"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is, after training on six sevenths of them."""
    return ppm.scored(read(spark, data_dir, "documents"), quality_classifier.is_held_out(7, 2))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
