"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before kept; its result is written and
read again as the next one's documents.  A document is known by its doc_id.  All stages but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsdeck.llm import benchmark_overlap, byte_bpe, jaccard_join, private_data, quality_rules
from opsdeck.llm.staging import staged


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id is not rejected."""
    return docs.join(staged(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return _without(docs, quality_rules.judge_quality(docs).where("not kept"), "poor-texts")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that hang together as near copies, keep the one with the smallest doc_id."""
    return _without(docs, jaccard_join.link_texts(docs, width=5, percent=80).where("doc_id != component_id"), "near-copies")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items, and cut such passages from the others."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_overlap.find_overlap(docs, items)
    return benchmark_overlap.cut_overlap(_without(docs, found.where("contaminated"), "contaminated"), found.where("not contaminated"))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    return private_data.redact_documents(docs, private_data.find_private(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
