"""From raw documents to token ids for training.

Each stage takes the documents that the one before kept. Stages are written as Parquet under the session's
shared folder (``spark.checkpoint.dir``), so a stage that fails can be repeated from what precedes it.

Odd input: null and empty texts are scored like others, have nothing to cut, are no copies of each other and have no
tokens; repeated rows become one document; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import bpe, jobs, line_dedup, mixing, ngram_join, quality_classifier
from riskloom.sources.tables import TableStore

def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, jobs.read(spark, sf_dir, "labels"))
    scored = quality_classifier.with_score(docs, model)
    return scored.filter(scored["quality_score"] >= quality_classifier.THRESHOLD).select(docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds.

    Near copies count as one document here, so that the next stage still finds them alike.
    """
    groups = ngram_join.similar_documents(docs)
    return line_dedup.without_repeated_chunks(docs, groups=groups).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources; no document is left out."""
    return mixing.mixed(docs, mixing.source_passes(docs)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.with_ids(docs, jobs.read_ranks(), lambda _, ids: (len(ids), ids), "n_tokens long, ids array<int>")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_passages),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    store = TableStore.fresh(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
