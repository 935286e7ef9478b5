"""Jobs over a folder of tables: each applies one text operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from . import (benchmark_overlap, byte_bpe, jaccard_join, main_text, packed_ids, pivot_clusters, private_data, quality_rules,
               repeated_spans, weak_quality, web_archive, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Link documents whose three-word shingles agree to nine tenths."""
    return jaccard_join.link_texts(_table(spark, root, "documents"), width=3, percent=90)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by rules that adapt to its language and source."""
    return quality_rules.judge_quality(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find addresses and numbers of persons in every document."""
    return private_data.find_private(_table(spark, root, "documents")).drop("found")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files, read them back and list their captures from the index."""
    archive = web_archive.archive_pages(_table(spark, root, "pages"))
    return web_archive.read_index(spark, archive.index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "key", "url", "file", "offset", "length")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_text(_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document holds."""
    return repeated_spans.remove_repeats(_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and prove the way back."""
    return byte_bpe.encode_texts(_table(spark, root, "documents"), with_ids=False)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Find passages of the benchmark items in every document."""
    return benchmark_overlap.find_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier trained from weak labels."""
    return weak_quality.classify_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight strongest components of all, scaled to variance one."""
    return whitening.whiten(_table(spark, root, "embeddings"), components=8)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds."""
    return pivot_clusters.cluster_vectors(_table(spark, root, "embeddings"), clusters=8, rounds=10)


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to packed files, and say where each document lies."""
    return packed_ids.pack_texts(_table(spark, root, "documents"), with_ids=False)
