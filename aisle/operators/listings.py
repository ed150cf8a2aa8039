"""Category listings: the counted listing per run and its categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.feeds import FEEDS
from aisle.functions import json as J

RUN_KEY = ["feed", "run_id"]


def counted_listings(listings: DataFrame, require_array: bool = True) -> DataFrame:
    """One row per (feed, run_id): the status-200 listing that parses, latest
    ``(attempt, fetched_at)`` first.  With ``require_array`` the feed's category
    path must also hold an array.  Adds ``categories`` (array<variant>)."""
    doc = F.when(F.col("status") == 200, J.parse_json(F.col("body")))
    v = listings.withColumn("doc", doc).where(F.col("doc").isNotNull())
    cats = None
    for code, feed in FEEDS.items():
        arr = J.array_at(F.col("doc"), feed.listing_path)
        cats = F.when(F.col("feed") == code, arr) if cats is None else cats.when(F.col("feed") == code, arr)
    v = v.withColumn("categories", cats)
    if require_array:
        v = v.where(F.col("categories").isNotNull())
    rank = F.struct("attempt", "fetched_at", "listing_id")
    agg = v.groupBy(*RUN_KEY).agg(
        F.max_by(F.struct("listing_id", "attempt", "fetched_at", "categories"), rank).alias("w")
    )
    return agg.select(*RUN_KEY, "w.*")


def listed_categories(listings: DataFrame, require_array: bool = True) -> DataFrame:
    """One row per element of each counted listing, in listing order.

    Columns: feed, run_id, listing_fetched_at, category_pos (0-based), slug,
    node_id, description, name, cat (the element as VARIANT).
    """
    counted = counted_listings(listings, require_array)
    rows = counted.select(
        *RUN_KEY, F.col("fetched_at").alias("listing_fetched_at"),
        F.posexplode("categories").alias("category_pos", "cat"),
    )
    slug = F.when(F.col("feed") == "W", J.string_at(F.col("cat"), "$.UrlFriendlyName")).otherwise(
        J.string_at(F.col("cat"), "$.seoToken")
    )
    return rows.select(
        *RUN_KEY, "listing_fetched_at", "category_pos",
        slug.alias("slug"),
        J.string_at(F.col("cat"), "$.NodeId").alias("node_id"),
        J.string_at(F.col("cat"), "$.Description").alias("description"),
        J.string_at(F.col("cat"), "$.name").alias("name"),
        "cat",
    )


def deny_filter(feed_col="feed", slug_col="slug"):
    """True for categories a feed fetches: not on its deny list, slug not null."""
    cond = None
    for code, feed in FEEDS.items():
        keep = F.col(slug_col).isNotNull() & ~F.col(slug_col).isin(*feed.deny)
        cond = F.when(F.col(feed_col) == code, keep) if cond is None else cond.when(F.col(feed_col) == code, keep)
    return F.coalesce(cond.otherwise(F.col(slug_col).isNotNull()), F.lit(False))


def kept_categories(listings: DataFrame) -> DataFrame:
    """Listed categories minus the deny lists and null slugs."""
    return listed_categories(listings).where(deny_filter())


# DuckDB statements over ``listing_responses`` computing the same results.
LISTING_CTES = """
l AS (SELECT DISTINCT listing_id, feed, run_id, attempt, fetched_at, status, body FROM listing_responses),
c AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
              CASE feed WHEN 'W' THEN json_extract(body, '$.ListTopLevelPiesCategories.Categories')
                        ELSE json_extract(body, '$.catalogGroupView') END END AS cats
  FROM l),
k AS (SELECT * FROM c WHERE json_type(cats) = 'ARRAY'
      QUALIFY row_number() OVER (PARTITION BY feed, run_id ORDER BY attempt DESC, fetched_at DESC, listing_id DESC) = 1),
e AS (SELECT feed, run_id, cats, unnest(range(CAST(json_array_length(cats) AS BIGINT))) AS pos FROM k),
cat AS (
  SELECT feed, run_id, CAST(pos AS INTEGER) AS category_pos, json_extract(cats, '$[' || pos || ']') AS el FROM e),
named AS (
  SELECT feed, run_id, category_pos,
         json_extract_string(el, CASE feed WHEN 'W' THEN '$.UrlFriendlyName' ELSE '$.seoToken' END) AS slug,
         json_extract_string(el, '$.NodeId') AS node_id,
         json_extract_string(el, '$.Description') AS description,
         json_extract_string(el, '$.name') AS name
  FROM cat),
kept AS (
  SELECT * FROM named
  WHERE slug IS NOT NULL
    AND NOT (feed = 'W' AND slug IN ('specials', 'front-of-store', 'mother-s-day'))
    AND NOT (feed = 'C' AND slug IN ('dropped-locked', 'back-to-school')))
"""
_COUNTED_LISTINGS_SQL = "WITH " + LISTING_CTES

EXCLUDE_CATEGORIES_SQL = _COUNTED_LISTINGS_SQL + "SELECT feed, run_id, category_pos, slug FROM kept"

CATEGORY_ORDINAL_SQL = _COUNTED_LISTINGS_SQL + """
SELECT feed, run_id, category_pos, slug,
       CAST(row_number() OVER (PARTITION BY feed, run_id ORDER BY category_pos) AS INTEGER) AS ordinal
FROM kept
"""

W_CATEGORIES_SQL = _COUNTED_LISTINGS_SQL + """
SELECT run_id, category_pos, node_id, slug, description FROM named WHERE feed = 'W'
"""

C_CATEGORIES_SQL = _COUNTED_LISTINGS_SQL + """
SELECT run_id, category_pos, slug, name FROM named WHERE feed = 'C'
"""
