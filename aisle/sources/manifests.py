"""Request manifests: files holding a JSON array of ready feed W payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions import json as J
from aisle.functions.names import slug_from_url


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Manifest files from storage: one row per file with ``manifest_id`` (a
    stable hash of the file path), ``path`` and the whole ``content``."""
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("content"))
    return files.select(F.xxhash64("path").alias("manifest_id"), "path", "content")


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per payload, in file order.

    A file that is not a JSON array gives one row with ``entry_pos`` null and
    ``valid`` false; an empty array gives none.
    """
    doc = J.parse_json(F.col("content"))
    v = manifests.select("manifest_id", J.array_at(doc).alias("entries"))
    good = v.where(F.col("entries").isNotNull()).select(
        "manifest_id", F.lit(True).alias("valid"), F.posexplode("entries").alias("entry_pos", "e"))
    bad = v.where(F.col("entries").isNull()).select(
        "manifest_id", F.lit(False).alias("valid"), F.lit(None).cast("int").alias("entry_pos"),
        F.lit(None).cast("variant").alias("e"))
    rows = good.unionByName(bad)
    e = F.col("e")
    url = J.string_at(e, "$.url")
    return rows.select(
        "manifest_id", F.col("entry_pos").cast("int").alias("entry_pos"), "valid",
        J.string_at(e, "$.categoryId").alias("category_id"),
        J.int_at(e, "$.pageNumber").alias("page_number"),
        url.alias("url"), slug_from_url(url).alias("slug"),
        J.to_json(e).alias("payload_json"),
    )


def first_n_entries(manifests: DataFrame, n: int = 1) -> DataFrame:
    """The head of each manifest: entries with ``entry_pos < n``, repeats kept."""
    rows = manifest_entries(manifests).where(F.col("valid") & (F.col("entry_pos") < n))
    return rows.select("manifest_id", "entry_pos", "url", "slug")


def manifest_slugs(manifests: DataFrame) -> DataFrame:
    """Distinct non-null entry URLs with the slug after their last slash."""
    rows = manifest_entries(manifests).where(F.col("valid") & F.col("url").isNotNull())
    return rows.select("url").distinct().select("url", slug_from_url(F.col("url")).alias("slug"))

