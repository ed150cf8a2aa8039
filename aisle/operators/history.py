"""Catalogue history across runs: current state, staleness, diffs, price moves,
sizes, duplicates and other per-category metrics.

Aggregations keyed by category (one category can hold a large share of all
rows) rely on partial aggregation, so a hot category is pre-combined on every
executor before the shuffle.  Joins against per-run or per-category tables
(small: one row per run or per category) are broadcast by adaptive execution
after it measures them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions import json as J
from aisle.functions.names import table_name
from aisle.functions.product import capitalize_brand
from aisle.operators.audit import completed_runs
from aisle.operators.listings import deny_filter
from aisle.operators.responses import COUNTED_RECORDS_SQL as _RECORDS_SQL
from aisle.operators.responses import VALIDATED_PAGES_SQL
from aisle.operators.responses import PAGE_KEY, counted_records

RECORD_COLUMNS = ["feed", "run_id", "category_pos", "slug", "page", "bundle_pos", "record_pos"]


def catalog_records(pages: DataFrame, extra=None, product_tiles_only: bool = True) -> DataFrame:
    """Records of both feeds with ``product_id``, ``name`` and ``price``.

    W: every product of ``Bundles[].Products[]`` (id ``Stockcode``, price
    ``InstorePrice``).  C: tiles whose ``_type`` is exactly ``PRODUCT`` (id
    ``id``, price ``pricing.now``).  ``extra(rec, feed)`` adds more fields.
    """
    def project(rec: Column):
        is_w = F.col("feed") == "W"
        cols = [
            F.when(is_w, J.long_at(rec, "$.Stockcode")).otherwise(J.long_at(rec, "$.id")).alias("product_id"),
            F.when(is_w, J.string_at(rec, "$.Name")).otherwise(J.string_at(rec, "$.name")).alias("name"),
            F.when(is_w, J.double_at(rec, "$.InstorePrice")).otherwise(J.double_at(rec, "$.pricing.now")).alias("price"),
            F.when(is_w, F.lit(True)).otherwise(J.string_at(rec, "$._type") == "PRODUCT").alias("_is_product"),
        ]
        if extra:
            cols.extend(extra(rec, is_w))
        return cols

    out = counted_records(pages, None, project)
    if product_tiles_only:
        out = out.where(F.col("_is_product"))
    return out.drop("_is_product")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one record set feeds several branches of a plan, so bodies are
    parsed once; it also cuts the lineage, so a lost executor does not force
    the parse to be redone.
    """
    from aisle.sinks.storage import shared_folder

    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def run_times(pages: DataFrame) -> DataFrame:
    """(feed, run_id, run_time): the earliest landed page of each run."""
    return pages.groupBy("feed", "run_id").agg(F.min("fetched_at").alias("run_time"))


def loaded_runs(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Completed runs with their time: (feed, run_id, run_time)."""
    return completed_runs(log).join(run_times(pages), ["feed", "run_id"], "inner")


def _holders(recs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (feed, slug): the latest loaded run with a record there."""
    present = recs.select("feed", "slug", "run_id").distinct().join(runs, ["feed", "run_id"], "inner")
    return present.groupBy("feed", "slug").agg(
        F.max_by(F.struct("run_id", "run_time"), F.struct("run_time", "run_id")).alias("h")
    ).select("feed", "slug", F.col("h.run_id").alias("holder_run_id"), F.col("h.run_time").alias("holder_time"))


def current_state(pages: DataFrame, log: DataFrame) -> DataFrame:
    """What per-category tables hold after replaying completed runs in time order.

    Each run overwrites the categories where it has records and leaves the rest,
    so a category holds the records of the latest loaded run having any there.
    """
    recs = materialize(catalog_records(pages).where(deny_filter()).select(
        "feed", "category_pos", "slug", "page", "bundle_pos", "record_pos", "product_id", "name", "price", "run_id"))
    runs = loaded_runs(pages, log)
    holders = _holders(recs, runs)
    held = recs.join(
        holders.select("feed", "slug", F.col("holder_run_id").alias("run_id")),
        ["feed", "slug", "run_id"], "left_semi",
    )
    return held.select(
        "feed", "category_pos", "slug", "page", "bundle_pos", "record_pos", "product_id",
        "name", "price", F.col("run_id").alias("source_run_id"),
    )


def stale_categories(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Categories whose stored table comes from an older run than the feed's latest loaded run."""
    recs = catalog_records(pages).where(deny_filter())
    runs = loaded_runs(pages, log)
    holders = _holders(recs, runs)
    latest = runs.groupBy("feed").agg(
        F.max_by("run_id", F.struct("run_time", "run_id")).alias("latest_run_id")
    )
    return holders.join(latest, "feed", "inner").where(
        F.col("holder_run_id") != F.col("latest_run_id")
    ).select("feed", "slug", "holder_run_id", "holder_time", "latest_run_id")


def _ordered_runs(runs: DataFrame) -> DataFrame:
    # One row per run: a per-feed window over it is small.
    w = Window.partitionBy("feed").orderBy("run_time", "run_id")
    return runs.select(
        "feed", "run_id", "run_time",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lead("run_id").over(w).alias("next_run_id"),
    )


def snapshot_diff(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Products entering or leaving each category between consecutive completed runs."""
    runs = _ordered_runs(loaded_runs(pages, log))
    sets = materialize(
        catalog_records(pages).where(F.col("product_id").isNotNull())
        .select("feed", "run_id", "slug", "product_id").distinct()
    )
    cur = sets.join(runs.select("feed", "run_id", "prev_run_id"), ["feed", "run_id"], "inner")
    added = cur.where(F.col("prev_run_id").isNotNull()).join(
        sets.select("feed", F.col("run_id").alias("prev_run_id"), "slug", "product_id"),
        ["feed", "prev_run_id", "slug", "product_id"], "left_anti",
    ).select("feed", "run_id", "prev_run_id", "slug", "product_id", F.lit("added").alias("change"))
    prev = sets.join(runs.select("feed", "run_id", "next_run_id"), ["feed", "run_id"], "inner").where(
        F.col("next_run_id").isNotNull()
    ).select("feed", F.col("next_run_id").alias("run_id"), F.col("run_id").alias("prev_run_id"), "slug", "product_id")
    removed = prev.join(sets.select("feed", "run_id", "slug", "product_id"),
                        ["feed", "run_id", "slug", "product_id"], "left_anti").select(
        "feed", "run_id", "prev_run_id", "slug", "product_id", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def _run_prices(pages: DataFrame, log: DataFrame) -> DataFrame:
    """(feed, product_id, run_id, run_time, price, name): minimum real price per run."""
    runs = loaded_runs(pages, log)
    recs = catalog_records(pages).where(F.col("product_id").isNotNull())
    recs = recs.join(runs, ["feed", "run_id"], "inner")
    real = F.when(~F.isnan("price"), F.col("price"))
    return recs.groupBy("feed", "product_id", "run_id", "run_time").agg(F.min(real).alias("price"))


def price_changes(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Every change of a product's price between consecutive runs that priced it."""
    priced = _run_prices(pages, log).where(F.col("price").isNotNull())
    w = Window.partitionBy("feed", "product_id").orderBy("run_time", "run_id")
    seq = priced.select(
        "feed", "product_id", "run_id", "price", "run_time",
        F.lag("run_id").over(w).alias("prev_run_id"), F.lag("price").over(w).alias("prev_price"),
    )
    return seq.where(F.col("prev_run_id").isNotNull() & (F.col("prev_price") != F.col("price"))).select(
        "feed", "product_id", "prev_run_id", "run_id", "prev_price", "price", "run_time"
    )


def price_history_batch(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Per (feed, product_id, run_id): run time and the run's minimum real price."""
    return _run_prices(pages, log)


def merge_price_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold per-run prices into the history keyed by (feed, product_id).

    The history keeps the set of merged run ids per product, so merging a run
    again changes nothing, and merges in any order give the one-pass result.
    """
    fresh = batch.groupBy("feed", "product_id").agg(
        F.min("run_time").alias("first_seen"),
        F.max_by(F.struct("run_time", "run_id", "price"), F.struct("run_time", "run_id")).alias("last"),
        F.min("price").alias("min_price"),
        F.collect_set("run_id").alias("run_ids"),
    ).select(
        "feed", "product_id", "first_seen", F.col("last.run_time").alias("last_seen"),
        F.col("last.run_id").alias("last_run_id"), F.col("last.price").alias("last_price"),
        "min_price", "run_ids",
    )
    if history is None:
        return fresh
    both = history.unionByName(fresh)
    return both.groupBy("feed", "product_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max_by(F.struct("last_seen", "last_run_id", "last_price"), F.struct("last_seen", "last_run_id")).alias("last"),
        F.min("min_price").alias("min_price"),
        F.array_distinct(F.flatten(F.collect_list("run_ids"))).alias("run_ids"),
    ).select(
        "feed", "product_id", "first_seen", F.col("last.last_seen").alias("last_seen"),
        F.col("last.last_run_id").alias("last_run_id"), F.col("last.last_price").alias("last_price"),
        "min_price", "run_ids",
    )


def price_history_view(history: DataFrame) -> DataFrame:
    return history.select(
        "feed", "product_id", "first_seen", "last_seen", "last_run_id", "last_price", "min_price",
        F.size("run_ids").cast("bigint").alias("runs_seen"),
    )


def category_size_trend(pages: DataFrame) -> DataFrame:
    """Record total of each run's counted page 1 per category, with the change
    from the previous run of that category."""
    from aisle.operators.paging import first_page_totals

    firsts = first_page_totals(pages).where(F.col("total").isNotNull())
    per_slug = firsts.groupBy("feed", "run_id", "slug").agg(
        F.max_by(F.struct("fetched_at", "total"), F.struct("fetched_at", "category_pos")).alias("f")
    ).select("feed", "run_id", "slug", F.col("f.fetched_at").alias("at"), F.col("f.total").alias("total"))
    # One row per run and category: the per-category window is small.
    w = Window.partitionBy("feed", "slug").orderBy("at", "run_id")
    prev = F.lag("total").over(w)
    return per_slug.select(
        "feed", "run_id", "slug", "at", "total", prev.alias("prev_total"),
        (F.col("total") - prev).alias("change"),
    )


def duplicate_products(pages: DataFrame) -> DataFrame:
    """Products appearing two or more times in one run's category snapshot."""
    recs = catalog_records(pages).where(F.col("product_id").isNotNull())
    g = recs.groupBy("feed", "run_id", "slug", "product_id").agg(
        F.count("*").alias("occurrences"),
        F.sort_array(F.collect_set("page")).alias("pages"),
    )
    return g.where(F.col("occurrences") >= 2)


def approx_distinct_products(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record counts and HyperLogLog++ distinct-product estimates per category."""
    recs = catalog_records(pages)
    g = recs.groupBy("feed", "slug").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("product_id", rsd).alias("approx"),
    )
    return g.select("feed", "slug", "records", F.greatest(F.col("approx"), F.lit(1)).cast("bigint").alias("approx_products"))


def brand_directory(pages: DataFrame) -> DataFrame:
    """Normalised brands of both feeds with distinct products and record counts."""
    recs = catalog_records(pages, extra=lambda rec, is_w: [
        F.when(is_w, J.string_at(rec, "$.Brand")).otherwise(J.string_at(rec, "$.brand")).alias("brand_raw")
    ])
    g = recs.select("feed", capitalize_brand(F.col("brand_raw")).alias("brand"), "product_id").groupBy(
        "feed", "brand"
    ).agg(F.count_distinct("product_id").alias("products"), F.count("*").alias("records"))
    return g


def top_discounts(pages: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Per feed W run and category, the ``k`` deepest in-store discounts.

    Two-stage exact top-k: the first ranks within (run, category, hash bucket of
    the stock code), so a hot category spreads over ``salt_buckets`` tasks; the
    second ranks the at most ``salt_buckets * k`` survivors per category.
    """
    recs = counted_records(pages, "W", lambda r: [
        J.long_at(r, "$.Stockcode").alias("stockcode"),
        J.double_at(r, "$.InstorePrice").alias("instore_price"),
        J.double_at(r, "$.InstoreWasPrice").alias("instore_was_price"),
    ])
    p, was = F.col("instore_price"), F.col("instore_was_price")
    valid = p.isNotNull() & was.isNotNull() & ~F.isnan(p) & ~F.isnan(was) & (was > 0) & (p < was)
    disc = recs.where(valid).select("run_id", "slug", "stockcode", "instore_price", "instore_was_price",
                                    (F.lit(1.0) - p / was).alias("discount"))
    best = disc.groupBy("run_id", "slug", "stockcode").agg(
        F.max_by(F.struct("discount", "instore_price", "instore_was_price"),
                 F.struct("discount", -F.col("instore_price"))).alias("b")
    ).select("run_id", "slug", "stockcode", "b.*")
    order = [F.col("discount").desc(), F.col("stockcode").asc_nulls_last()]
    bucket = F.pmod(F.xxhash64("stockcode"), F.lit(salt_buckets))
    w1 = Window.partitionBy("run_id", "slug", bucket).orderBy(*order)
    stage1 = best.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy("run_id", "slug").orderBy(*order)
    ranked = stage1.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return ranked.select("run_id", "slug", F.col("rank").cast("int").alias("rank"), "stockcode",
                         "instore_price", "instore_was_price", "discount")


def load_row_counts(pages: DataFrame) -> DataFrame:
    """Rows written per target table and run, after the deny lists."""
    recs = catalog_records(pages).where(deny_filter())
    return recs.groupBy("feed", "run_id", table_name(F.col("slug")).alias("table_name")).agg(
        F.count_distinct("category_pos", "page").alias("pages"),
        F.count("*").alias("rows"),
    )


def category_record_counts(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Kept categories with their record counts and whether they load."""
    from aisle.operators.listings import kept_categories

    kept = kept_categories(listings).select("feed", "run_id", "category_pos", "slug")
    counts = catalog_records(pages).groupBy("feed", "run_id", "category_pos").agg(
        F.count("*").alias("records")
    )
    out = kept.join(counts, ["feed", "run_id", "category_pos"], "left")
    return out.select(
        "feed", "run_id", "category_pos", "slug",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        (F.coalesce("records", F.lit(0)) > 0).alias("loaded"),
    )


def retry_outcomes(pages: DataFrame) -> DataFrame:
    """Per run: pages, first-attempt failures, recoveries, losses and status tallies."""
    from aisle.operators.responses import with_validation

    v = with_validation(pages).select(*PAGE_KEY, "response_id", "attempt", "status", "accepted")
    rows = v.groupBy(*PAGE_KEY, "response_id").agg(
        F.first("attempt").alias("attempt"), F.first("status", ignorenulls=False).alias("status"),
        F.max("accepted").alias("accepted"),
    )
    per_page = rows.groupBy(*PAGE_KEY).agg(
        F.max(F.col("attempt") == 1).alias("has_first"),
        F.max((F.col("attempt") == 1) & F.col("accepted")).alias("first_ok"),
        F.max((F.col("attempt") > 1) & F.col("accepted")).alias("later_ok"),
        F.max("accepted").alias("any_ok"),
        F.count(F.when(F.col("status") == 500, True)).alias("s500"),
        F.count(F.when(F.col("status") == 429, True)).alias("s429"),
        F.count(F.when(F.col("status") == 403, True)).alias("s403"),
        F.count(F.when(F.col("status").isNull(), True)).alias("snull"),
    )
    first_failed = F.col("has_first") & ~F.col("first_ok")
    return per_page.groupBy("feed", "run_id").agg(
        F.count("*").alias("pages"),
        F.count(F.when(first_failed, True)).alias("first_failed_pages"),
        F.count(F.when(first_failed & F.col("later_ok"), True)).alias("recovered_pages"),
        F.count(F.when(~F.col("any_ok"), True)).alias("lost_pages"),
        F.sum("s500").cast("bigint").alias("status_500"),
        F.sum("s429").cast("bigint").alias("status_429"),
        F.sum("s403").cast("bigint").alias("status_403"),
        F.sum("snull").cast("bigint").alias("transport_errors"),
    )


def listing_drift(listings: DataFrame) -> DataFrame:
    """Categories that appeared or vanished between consecutive listings of a feed."""
    from aisle.operators.listings import counted_listings, listed_categories

    runs = counted_listings(listings).select("feed", "run_id", F.col("fetched_at").alias("run_time"))
    ordered = _ordered_runs(runs)
    slugs = listed_categories(listings).where(F.col("slug").isNotNull()).select("feed", "run_id", "slug").distinct()
    cur = slugs.join(ordered.select("feed", "run_id", "prev_run_id"), ["feed", "run_id"]).where(
        F.col("prev_run_id").isNotNull())
    added = cur.join(slugs.select("feed", F.col("run_id").alias("prev_run_id"), "slug"),
                     ["feed", "prev_run_id", "slug"], "left_anti").withColumn("change", F.lit("added"))
    prev = slugs.join(ordered.select("feed", "run_id", "next_run_id"), ["feed", "run_id"]).where(
        F.col("next_run_id").isNotNull()).select(
        "feed", F.col("next_run_id").alias("run_id"), F.col("run_id").alias("prev_run_id"), "slug")
    removed = prev.join(slugs, ["feed", "run_id", "slug"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["feed", "run_id", "prev_run_id", "slug", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


# DuckDB statements over ``page_responses`` computing the same results.
_TABLE_NAME_SQL = (
    "'raw_' || replace(array_to_string(list_transform("
    "regexp_extract_all(replace(slug, '-', ' '), '(\\p{L}+|\\P{L}+)'), "
    "lambda x: CASE WHEN regexp_matches(x, '^\\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), ' ', '')"
    " || 'Products'"
)

_PRODUCT_RECORDS_SQL = _RECORDS_SQL + """,
products AS (
  SELECT *, TRY_CAST(json_extract(rec, CASE feed WHEN 'W' THEN '$.Stockcode' ELSE '$.id' END) AS BIGINT) AS product_id
  FROM records WHERE feed = 'W' OR json_extract_string(rec, '$._type') = 'PRODUCT')
"""

LOAD_ROW_COUNTS_SQL = _PRODUCT_RECORDS_SQL + f"""
SELECT feed, run_id, {_TABLE_NAME_SQL} AS table_name,
       CAST(count(DISTINCT CAST(category_pos AS VARCHAR) || '/' || CAST(page AS VARCHAR)) AS BIGINT) AS pages,
       CAST(count(*) AS BIGINT) AS rows
FROM products
WHERE slug IS NOT NULL
  AND NOT (feed = 'W' AND slug IN ('specials', 'front-of-store', 'mother-s-day'))
  AND NOT (feed = 'C' AND slug IN ('dropped-locked', 'back-to-school'))
GROUP BY ALL
"""

DUPLICATE_PRODUCTS_SQL = _PRODUCT_RECORDS_SQL + """
SELECT feed, run_id, slug, product_id, CAST(count(*) AS BIGINT) AS occurrences,
       list_sort(list_distinct(list(page))) AS pages
FROM products WHERE product_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

_CATEGORY_NAME_SQL = _TABLE_NAME_SQL.replace("'raw_' || ", "").replace(" || 'Products'", "")

_LISTED_SLUGS_SQL = """
WITH l AS (SELECT * FROM listing_responses WHERE status = 200 AND json_valid(body)),
c AS (SELECT feed, CASE feed WHEN 'W' THEN json_extract(body, '$.ListTopLevelPiesCategories.Categories[*]')
                          ELSE json_extract(body, '$.catalogGroupView[*]') END AS cats FROM l),
s AS (SELECT DISTINCT feed, json_extract_string(el, CASE feed WHEN 'W' THEN '$.UrlFriendlyName' ELSE '$.seoToken' END)
        AS slug FROM (SELECT feed, unnest(cats) AS el FROM c))
"""

TABLE_NAME_SQL = _LISTED_SLUGS_SQL + f"SELECT feed, slug, {_TABLE_NAME_SQL} AS table_name FROM s WHERE slug IS NOT NULL"

CATEGORY_NAME_SQL = _LISTED_SLUGS_SQL + (
    f"SELECT DISTINCT slug, {_CATEGORY_NAME_SQL} AS category_name FROM s WHERE slug IS NOT NULL")

_RUN_TIMES_SQL = """,
done AS (SELECT DISTINCT CASE namespace WHEN 'shop_w' THEN 'W' ELSE 'C' END AS feed, run_id FROM run_log
         WHERE run_status = 'Completed' AND namespace IN ('shop_w', 'shop_c')),
times AS (SELECT feed, run_id, min(fetched_at) AS run_time FROM page_responses GROUP BY ALL),
loaded AS (SELECT * FROM done JOIN times USING (feed, run_id))
"""

SNAPSHOT_DIFF_SQL = _PRODUCT_RECORDS_SQL + _RUN_TIMES_SQL + """,
ordered AS (SELECT feed, run_id, lag(run_id) OVER (PARTITION BY feed ORDER BY run_time, run_id) AS prev_run_id
            FROM loaded),
sets AS (SELECT DISTINCT feed, run_id, slug, product_id FROM products WHERE product_id IS NOT NULL),
cur AS (SELECT s.*, o.prev_run_id FROM sets s JOIN ordered o USING (feed, run_id) WHERE o.prev_run_id IS NOT NULL),
prev AS (SELECT s.feed, o.run_id, s.run_id AS prev_run_id, s.slug, s.product_id
         FROM sets s JOIN ordered o ON s.feed = o.feed AND s.run_id = o.prev_run_id)
SELECT feed, run_id, prev_run_id, slug, product_id, 'added' AS change FROM cur
WHERE NOT EXISTS (SELECT 1 FROM sets x WHERE x.feed = cur.feed AND x.run_id = cur.prev_run_id
                  AND x.slug = cur.slug AND x.product_id = cur.product_id)
UNION ALL
SELECT feed, run_id, prev_run_id, slug, product_id, 'removed' FROM prev
WHERE NOT EXISTS (SELECT 1 FROM sets x WHERE x.feed = prev.feed AND x.run_id = prev.run_id
                  AND x.slug = prev.slug AND x.product_id = prev.product_id)
"""

STALE_CATEGORIES_SQL = _PRODUCT_RECORDS_SQL + _RUN_TIMES_SQL + """,
kept AS (SELECT DISTINCT feed, slug, run_id FROM products
         WHERE slug IS NOT NULL
           AND NOT (feed = 'W' AND slug IN ('specials', 'front-of-store', 'mother-s-day'))
           AND NOT (feed = 'C' AND slug IN ('dropped-locked', 'back-to-school'))),
holders AS (SELECT feed, slug, arg_max(run_id, (run_time, run_id)) AS holder_run_id, max(run_time) AS holder_time
            FROM kept JOIN loaded USING (feed, run_id) GROUP BY ALL),
latest AS (SELECT feed, arg_max(run_id, (run_time, run_id)) AS latest_run_id FROM loaded GROUP BY ALL)
SELECT feed, slug, holder_run_id, holder_time, latest_run_id
FROM holders JOIN latest USING (feed) WHERE holder_run_id <> latest_run_id
"""

CATEGORY_SIZE_TREND_SQL = VALIDATED_PAGES_SQL + """,
acc AS (SELECT * FROM val WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY feed, run_id, category_pos, page
                                   ORDER BY attempt DESC, fetched_at DESC, response_id DESC) = 1),
firsts AS (
  SELECT feed, run_id, slug, fetched_at AS seen,
         TRY_CAST(json_extract(body, CASE feed WHEN 'W' THEN '$.TotalRecordCount'
                                     ELSE '$.pageProps.searchResults.noOfResults' END) AS BIGINT) AS total
  FROM acc WHERE page = 1),
per AS (SELECT feed, run_id, slug, max(seen) AS seen, arg_max(total, seen) AS total
        FROM firsts WHERE total IS NOT NULL GROUP BY ALL)
SELECT feed, run_id, slug, seen AS "at", total,
       lag(total) OVER (PARTITION BY feed, slug ORDER BY seen, run_id) AS prev_total,
       total - lag(total) OVER (PARTITION BY feed, slug ORDER BY seen, run_id) AS change
FROM per
"""
