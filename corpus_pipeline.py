"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept.  A stage's result is
written to the cluster's shared folder and read again, so a lost executor never costs
more than its own part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.llm import boilerplate, language, near_copies, packing, toxicity
from aisle.llm.jobs import vocabulary
from aisle.llm.tables import written
from aisle.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Where no document names its language, none can be learned, and all texts with a letter stay.
    Which language is found, and how surely, drops nothing.
    """
    field = language.fit_languages(docs)
    if not field.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return language.with_languages(docs, field).where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that repeat across a source's documents out of their texts; every document stays."""
    cleaned = boilerplate.drop_frequent_lines(docs)
    new = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and one of repeated rows."""
    groups = written(near_copies.near_copies(docs), "near-copies")
    kept = groups.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    chosen = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    repeats = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    if groups.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty():
        return chosen
    return chosen.withColumn("copy", F.row_number().over(repeats)).where("copy = 1 or doc_id is null").drop("copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
