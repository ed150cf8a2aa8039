"""Training-data jobs over a folder of tables, one function for each.

Every function takes the session and the folder that holds ``documents``, ``pages``,
``embeddings``, ``labels`` and ``benchmark``, works on the whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm import (
    boilerplate, decontamination, exact_copies, extraction, language, near_copies, packing, search, segmentation, sharding, toxicity,
)
from aisle.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shuffled documents in 16 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest vectors, by exact inner product, of every fiftieth vector."""
    return search.nearest_vectors(read_table(spark, root, "embeddings"))


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    return exact_copies.exact_copies(read_table(spark, root, "documents"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat across the pages of their source."""
    cleaned = boilerplate.drop_frequent_lines(read_table(spark, root, "documents"))
    return cleaned.select("row.doc_id", "row.source", F.col("clean_text").alias("text"), "lines_dropped")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four of five folds."""
    return toxicity.document_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.page_texts(read_table(spark, root, "pages"))


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return near_copies.near_copies(read_table(spark, root, "documents"), size=4)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the tokenised documents lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Four distinct sampled segmentations of every document, each with its chance of being among them."""
    return segmentation.sample_segmentations(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    return language.document_languages(read_table(spark, root, "documents"))


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the number of their words that stand in benchmark passages, and a digest of the items found."""
    found = decontamination.contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
