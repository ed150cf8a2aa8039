"""Product records of counted pages: unnesting both feeds and the per-record
field rules.  Every function takes the landed ``page_responses`` DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.feeds import C, W
from aisle.functions import json as J
from aisle.functions import product as P
from aisle.operators.responses import COUNTED_RECORDS_SQL, counted_records, w_bundles

W_KEY = ["run_id", "category_pos", "page", "bundle_pos", "record_pos"]


def w_records(pages: DataFrame, project, page_columns=("slug",)) -> DataFrame:
    return counted_records(pages, "W", project, page_columns=page_columns)


def products_bundled(pages: DataFrame) -> DataFrame:
    """One row per feed W product inside the bundles of counted pages."""
    out = w_records(pages, lambda r: [
        J.long_at(r, "$.Stockcode").alias("stockcode"),
        J.string_at(r, "$.Name").alias("name"),
        J.string_at(r, "$.Brand").alias("brand"),
        J.double_at(r, "$.InstorePrice").alias("instore_price"),
        J.to_json(J.get(r, "$.Barcode")).alias("_barcode"),
        J.to_json(r).alias("product_json"),
    ])
    return out.select(
        "run_id", "category_pos", "slug", "page", "bundle_pos", "record_pos", "stockcode",
        "name", "brand", "instore_price",
        F.coalesce("_barcode", F.lit("null")).alias("barcode_json"), "product_json",
    )


def products_results(pages: DataFrame) -> DataFrame:
    """One row per feed C search-result tile of counted pages, of any type."""
    out = counted_records(pages, "C", lambda r: [
        J.string_at(r, "$._type").alias("tile_type"),
        J.long_at(r, "$.id").alias("product_id"),
        J.string_at(r, "$.name").alias("name"),
        J.double_at(r, "$.pricing.now").alias("price_now"),
        J.to_json(r).alias("tile_json"),
    ])
    return out.select("run_id", "category_pos", "slug", "page", "record_pos", "tile_type",
                      "product_id", "name", "price_now", "tile_json")


def product_tiles(pages: DataFrame, project) -> DataFrame:
    """Feed C tiles whose ``_type`` is exactly ``PRODUCT``."""
    out = counted_records(pages, "C", lambda r: [
        J.string_at(r, "$._type").alias("_tile_type"), *project(r)
    ])
    return out.where(F.col("_tile_type") == "PRODUCT").drop("_tile_type")


def keep_product_tiles(pages: DataFrame) -> DataFrame:
    out = product_tiles(pages, lambda r: [
        J.long_at(r, "$.id").alias("product_id"),
        J.string_at(r, "$.name").alias("name"),
        J.string_at(r, "$.brand").alias("brand"),
        J.double_at(r, "$.pricing.now").alias("price_now"),
    ])
    return out.select("run_id", "category_pos", "slug", "page", "record_pos", "product_id",
                      "name", "brand", "price_now")


def bundles_raw(pages: DataFrame) -> DataFrame:
    """Feed W bundles kept whole, one row per non-null bundle."""
    out = w_bundles(pages, lambda b: [
        F.coalesce(F.size(F.filter(J.array_at(b, "$.Products"), lambda p: ~J.is_null(p))), F.lit(0))
        .cast("int").alias("product_count"),
        J.to_json(b).alias("bundle_json"),
    ])
    return out.select("run_id", "category_pos", "slug", "page", "bundle_pos", "product_count", "bundle_json")


def nan_to_null(pages: DataFrame) -> DataFrame:
    out = w_records(pages, lambda r: [
        J.long_at(r, "$.Stockcode").alias("stockcode"),
        J.string_at(r, "$.Name").alias("name"),
        P.nan_to_null(J.double_at(r, "$.InstorePrice")).alias("instore_price"),
        P.nan_to_null(J.double_at(r, "$.InstoreWasPrice")).alias("instore_was_price"),
        J.string_at(r, "$.InstoreCupString").alias("instore_cup_string"),
    ], page_columns=())
    return out.select(*W_KEY, "stockcode", "name", "instore_price", "instore_was_price", "instore_cup_string")


def product_id(pages: DataFrame) -> DataFrame:
    return w_records(pages, lambda r: [P.product_id(r).alias("id")], page_columns=()).select(*W_KEY, "id")


def capitalize_brand(pages: DataFrame) -> DataFrame:
    out = w_records(pages, lambda r: [J.string_at(r, "$.Brand").alias("brand_raw")], page_columns=())
    return out.select(*W_KEY, "brand_raw", P.capitalize_brand(F.col("brand_raw")).alias("brand"))


def barcode_array(pages: DataFrame) -> DataFrame:
    return w_records(pages, lambda r: [P.barcode_array(r).alias("barcode")], page_columns=()).select(*W_KEY, "barcode")


def cup_price(pages: DataFrame) -> DataFrame:
    return w_records(pages, lambda r: [P.cup_price(r).alias("cup_price")], page_columns=()).select(*W_KEY, "cup_price")


def remap_category(pages: DataFrame) -> DataFrame:
    out = w_records(pages, lambda r: [], page_columns=("slug",))
    return out.select(*W_KEY, P.remap_category(F.col("slug")).alias("category_ids"))


def first_image(pages: DataFrame) -> DataFrame:
    return w_records(pages, lambda r: [P.first_image(r).alias("image_path")], page_columns=()).select(*W_KEY, "image_path")


def canonical_fields(r, slug_col="slug"):
    """The 14 canonical fields (except those needing the slug) from a raw W product."""
    return [
        P.product_id(r).alias("id"),
        J.string_at(r, "$.Name").alias("name"),
        P.capitalize_brand(J.string_at(r, "$.Brand")).alias("brand"),
        P.nan_to_null(J.double_at(r, "$.InstorePrice")).alias("price"),
        P.nan_to_null(J.double_at(r, "$.InstoreWasPrice")).alias("org_price"),
        P.first_image(r).alias("image_path"),
        P.cup_price(r).alias("cup_price"),
        F.lower(J.string_at(r, "$.Unit")).alias("unit"),
        F.lower(J.string_at(r, "$.PackageSize")).alias("package_size"),
        P.barcode_array(r).alias("barcode"),
    ]


CANONICAL_COLUMNS = [
    "id", "store", "name", "brand", "price", "org_price", "category_ids", "image_path",
    "cup_price", "unit", "package_size", "barcode", "is_available", "locations",
]


def canonical_product(pages: DataFrame) -> DataFrame:
    """Each raw feed W product mapped to the fixed 14-field canonical record."""
    out = w_records(pages, canonical_fields)
    return out.select(
        *W_KEY, "id", F.lit(W.store).alias("store"), "name", "brand", "price", "org_price",
        P.remap_category(F.col("slug")).alias("category_ids"), "image_path", "cup_price",
        "unit", "package_size", "barcode", F.lit(True).alias("is_available"),
        F.array(*[F.lit(x) for x in P.LOCATIONS]).alias("locations"),
    )


def _positive(price: Column) -> Column:
    return F.when(price > 0, price)


def canonical_tiles(pages: DataFrame) -> DataFrame:
    """Feed C product tiles mapped onto the canonical product record."""
    out = product_tiles(pages, lambda r: [
        F.concat(F.lit("c"), J.string_at(r, "$.id")).alias("id"),
        J.string_at(r, "$.name").alias("name"),
        P.capitalize_brand(J.string_at(r, "$.brand")).alias("brand"),
        P.nan_to_null(J.double_at(r, "$.pricing.now")).alias("price"),
        _positive(P.nan_to_null(J.double_at(r, "$.pricing.was"))).alias("org_price"),
        J.string_at(r, "$.imageUris[0].uri").alias("image_path"),
        F.lower(J.string_at(r, "$.pricing.comparable")).alias("cup_price"),
        F.lower(J.string_at(r, "$.pricing.unit.ofMeasureUnits")).alias("unit"),
        F.lower(J.string_at(r, "$.size")).alias("package_size"),
        F.coalesce(J.bool_at(r, "$.availability"), F.lit(True)).alias("is_available"),
    ])
    return out.select(
        "feed", "run_id", "slug", "id", F.lit(C.store).alias("store"), "name", "brand", "price", "org_price",
        P.remap_category(F.col("slug")).alias("category_ids"), "image_path", "cup_price", "unit",
        "package_size", F.array(F.lit(None).cast("string")).alias("barcode"), "is_available",
        F.array(*[F.lit(x) for x in P.LOCATIONS]).alias("locations"),
    )


def canonical_both_feeds(pages: DataFrame, completed: DataFrame) -> DataFrame:
    """Canonical products of both feeds from completed runs, for price comparison."""
    w = w_records(pages, canonical_fields).select(
        "feed", "run_id", "slug", "id", F.lit(W.store).alias("store"), "name", "brand", "price", "org_price",
        P.remap_category(F.col("slug")).alias("category_ids"), "image_path", "cup_price", "unit",
        "package_size", "barcode", F.lit(True).alias("is_available"),
        F.array(*[F.lit(x) for x in P.LOCATIONS]).alias("locations"),
    )
    both = w.unionByName(canonical_tiles(pages))
    return both.join(completed, ["feed", "run_id"], "left_semi")


def table_report(pages: DataFrame, deny: tuple[str, ...]) -> DataFrame:
    """Pages and product rows per raw table of feed W pages, after a deny list."""
    from aisle.functions.names import table_name

    recs = w_records(pages, lambda r: []).where(~F.col("slug").isin(*deny) & F.col("slug").isNotNull())
    return recs.groupBy(table_name(F.col("slug")).alias("table_name")).agg(
        F.count_distinct("category_pos", "page").alias("pages"),
        F.count("*").alias("rows"),
    )


# DuckDB statements over ``page_responses`` computing the same results.
KEEP_PRODUCT_TILES_SQL = COUNTED_RECORDS_SQL + """
SELECT run_id, category_pos, slug, page, record_pos,
       TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS product_id,
       json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.brand') AS brand,
       TRY_CAST(json_extract(rec, '$.pricing.now') AS DOUBLE) AS price_now
FROM records WHERE feed = 'C' AND json_extract_string(rec, '$._type') = 'PRODUCT'
"""

NAN_TO_NULL_SQL = COUNTED_RECORDS_SQL + """
SELECT run_id, category_pos, page, bundle_pos, record_pos,
       TRY_CAST(json_extract(rec, '$.Stockcode') AS BIGINT) AS stockcode,
       json_extract_string(rec, '$.Name') AS name,
       CASE WHEN isnan(p) THEN NULL ELSE p END AS instore_price,
       CASE WHEN isnan(w) THEN NULL ELSE w END AS instore_was_price,
       json_extract_string(rec, '$.InstoreCupString') AS instore_cup_string
FROM (SELECT *, TRY_CAST(json_extract(rec, '$.InstorePrice') AS DOUBLE) AS p,
                TRY_CAST(json_extract(rec, '$.InstoreWasPrice') AS DOUBLE) AS w FROM records WHERE feed = 'W')
"""

FIRST_IMAGE_SQL = COUNTED_RECORDS_SQL + """
SELECT run_id, category_pos, page, bundle_pos, record_pos,
       json_extract_string(rec, '$.DetailsImagePaths[0]') AS image_path
FROM records WHERE feed = 'W'
"""

_W_RECORDS_SQL = COUNTED_RECORDS_SQL + """,
w AS (SELECT * FROM records WHERE feed = 'W')
"""

PRODUCT_ID_SQL = _W_RECORDS_SQL + """
SELECT run_id, category_pos, page, bundle_pos, record_pos,
       'w' || replace(CASE WHEN coalesce(json_type(rec, '$.Stockcode'), 'NULL') = 'NULL' THEN 'None'
                           ELSE json_extract_string(rec, '$.Stockcode') END, ' ', '')
       || '-' ||
       replace(CASE coalesce(json_type(rec, '$.Barcode'), 'NULL')
                 WHEN 'NULL' THEN 'None'
                 WHEN 'ARRAY' THEN '[' || array_to_string(list_transform(json_extract_string(rec, '$.Barcode[*]'),
                                     lambda x: CASE WHEN x IS NULL THEN 'None' ELSE '''' || x || '''' END), ', ') || ']'
                 ELSE json_extract_string(rec, '$.Barcode') END, ' ', '') AS id
FROM w
"""

CUP_PRICE_SQL = _W_RECORDS_SQL + """
SELECT run_id, category_pos, page, bundle_pos, record_pos,
       CASE WHEN json_type(rec, '$.InstoreHasCupPrice') = 'BOOLEAN'
             AND CAST(json_extract(rec, '$.InstoreHasCupPrice') AS BOOLEAN)
            THEN lower(json_extract_string(rec, '$.InstoreCupString')) END AS cup_price
FROM w
"""

REMAP_CATEGORY_SQL = _W_RECORDS_SQL + """
SELECT run_id, category_pos, page, bundle_pos, record_pos,
       [CASE WHEN slug = 'lunch-box' THEN 'household' ELSE slug END] AS category_ids
FROM w
"""

CAPITALIZE_BRAND_SQL = _W_RECORDS_SQL + """
SELECT run_id, category_pos, page, bundle_pos, record_pos, brand_raw,
       array_to_string(list_transform(
         list_filter(regexp_split_to_array(coalesce(brand_raw, ''), '[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+'),
                     lambda w: w <> ''),
         lambda w: upper(w[1]) || lower(w[2:])), ' ') AS brand
FROM (SELECT *, json_extract_string(rec, '$.Brand') AS brand_raw FROM w)
"""
