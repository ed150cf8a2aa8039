"""JSON exports of raw bundles, one export per run and category slug.

All exports are written at once, as one dataset partitioned by run and export
name.  An export ``products1_<slug>.json`` is JSON Lines; each line holds a
bundle's place and the whole bundle: nested and unknown fields kept, nulls
written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACE = ["category_pos", "page", "bundle_pos"]
#: Neighbouring pages of one export that are written to one file.
PAGES_IN_FILE = 256
_BUNDLE = ',"bundle":'


def export_bundles(bundles: DataFrame, root: str) -> None:
    """Write the export of every ``run_id`` and ``slug`` in ``bundles``.

    ``bundles`` has ``run_id, slug, category_pos, page, bundle_pos, bundle_json``.
    Exports of the same runs and slugs are replaced, others stay.
    """
    place = F.to_json(F.struct(*PLACE))
    lines = bundles.select(
        "run_id",
        F.concat(F.lit("products1_"), "slug", F.lit(".json")).alias("export"),
        F.concat(F.substr(place, F.lit(1), F.length(place) - 1), F.lit(_BUNDLE), "bundle_json", F.lit("}")).alias("value"),
        *PLACE,
    )
    # Files grow with the data: a small export has one, and a large category is spread over its pages.
    spread = lines.repartition("run_id", "export", F.floor(F.col("page") / PAGES_IN_FILE)).sortWithinPartitions("run_id", "export", *PLACE)
    (
        spread.select("run_id", "export", "value").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "export").text(root)
    )


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read all exports back: ``run_id, slug, category_pos, page, bundle_pos, bundle_json``."""
    lines = spark.read.schema("value string, run_id bigint, export string").format("text").load(root)
    head = F.substring_index("value", _BUNDLE, 1)
    place = F.from_json(F.concat(head, F.lit("}")), "category_pos int, page int, bundle_pos int").alias("place")
    start = F.length(head) + len(_BUNDLE) + 1
    return lines.select(
        "run_id", F.regexp_extract("export", r"(?s)^products1_(.*)\.json$", 1).alias("slug"), place,
        F.substr("value", start, F.length("value") - start).alias("bundle_json"),
    ).select("run_id", "slug", "place.*", "bundle_json")
