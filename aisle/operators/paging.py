"""Page planning: record totals from page 1, the pages to request, and how the
landed traffic compares with the plan.

All joins here pair per-category rows (runs x categories, small) with per-page
rows; Spark's adaptive execution turns them into broadcast joins once it has
measured the small side at run time, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.feeds import C, FEEDS, W
from aisle.functions import json as J
from aisle.functions.names import category_name
from aisle.operators.listings import LISTING_CTES as _LISTING_CTES
from aisle.operators.listings import counted_listings, kept_categories
from aisle.operators.responses import PAGE_CTES as _PAGE_CTES
from aisle.operators.responses import PAGE_KEY, with_validation

CAT_KEY = ["feed", "run_id", "category_pos"]


def page_size_of(feed: Column) -> Column:
    return F.when(feed == "W", F.lit(W.page_size)).when(feed == "C", F.lit(C.page_size))


def _total(doc: Column, feed: Column) -> Column:
    return (
        F.when(feed == "W", J.long_at(doc, W.total_path))
        .when(feed == "C", J.long_at(doc, C.total_path))
    )


def page_status(pages: DataFrame) -> DataFrame:
    """One row per landed page: whether it has a counted copy, and for the
    counted copy its record total and arrival time.

    Narrow columns are computed from the body before the shuffle, and the
    grouped ``max_by`` combines map-side.
    """
    v = with_validation(pages)
    rank = F.when(F.col("accepted"), F.struct("attempt", "fetched_at", "response_id"))
    narrow = v.select(
        *PAGE_KEY, "slug", "accepted", rank.alias("rank"),
        F.when(F.col("accepted"), _total(F.col("doc"), F.col("feed"))).alias("total"),
    )
    return narrow.groupBy(*PAGE_KEY).agg(
        F.max("accepted").alias("counted"),
        F.max_by(F.struct(F.col("slug"), F.col("total"), F.col("rank.fetched_at").alias("fetched_at")), F.col("rank")).alias("w"),
        F.first("slug").alias("any_slug"),
    ).select(
        *PAGE_KEY, F.coalesce("w.slug", "any_slug").alias("slug"), "counted",
        F.col("w.total").alias("total"), F.col("w.fetched_at").alias("fetched_at"),
    )


def first_page_totals(pages: DataFrame) -> DataFrame:
    """Counted page 1 per category: (feed, run_id, category_pos, slug, total, fetched_at)."""
    status = page_status(pages.where(F.col("page") == 1))
    return status.where("counted").select(*CAT_KEY, "slug", "total", "fetched_at")


def _pages_needed(total: Column, feed: Column) -> Column:
    return F.when(total.isNull() | (total <= 0), F.lit(0)).otherwise(
        F.ceil(total / page_size_of(feed))
    ).cast("int")


def page_count(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run and kept category: record total of the counted page 1 and pages to fetch."""
    kept = kept_categories(listings).select(*CAT_KEY, "slug")
    totals = first_page_totals(pages).select(*CAT_KEY, "total")
    out = kept.join(totals, CAT_KEY, "left")
    return out.select(*CAT_KEY, "slug", "total", _pages_needed(F.col("total"), F.col("feed")).alias("pages"))


def page_plan(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Every kept category expanded to pages 1..N; N = 0 gives no rows."""
    counts = page_count(listings, pages)
    # sequence(1, 0) is [1, 0], so categories without pages are dropped first.
    return counts.where(F.col("pages") > 0).select(
        *CAT_KEY, "slug", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")
    )


def format_object(description: Column) -> Column:
    """``{"name":"<Description>"}`` as text, with the description JSON-escaped."""
    return F.to_json(F.struct(F.coalesce(description, F.lit("None")).alias("name")))


def request_payload(node_id: Column, slug: Column, description: Column, page: Column) -> Column:
    """The feed W POST body for one page, fields in the server's order."""
    path = F.concat(F.lit("/shop/browse/"), slug)
    return F.to_json(
        F.struct(
            node_id.alias("categoryId"),
            page.alias("pageNumber"),
            F.lit(W.page_size).alias("pageSize"),
            F.lit("CUPAsc").alias("sortType"),
            path.alias("url"),
            path.alias("location"),
            format_object(description).alias("formatObject"),
            F.lit(None).cast("boolean").alias("isSpecial"),
            F.lit(False).alias("isBundle"),
            F.lit(False).alias("isMobile"),
            F.array().cast("array<string>").alias("filters"),
            F.lit("").alias("token"),
            F.lit(False).alias("enableGp"),
            F.lit(False).alias("isHideUnavailableProducts"),
        ),
        {"ignoreNullFields": "false"},
    )


def request_payloads(listings: DataFrame, pages: DataFrame) -> DataFrame:
    w_listings = listings.where(F.col("feed") == "W")
    plan = page_plan(w_listings, pages.where(F.col("feed") == "W"))
    cats = kept_categories(w_listings).select(*CAT_KEY, "node_id", "description")
    rows = plan.join(cats, CAT_KEY, "inner")
    path = F.concat(F.lit("/shop/browse/"), F.col("slug"))
    return rows.select(
        "run_id", "category_pos", "page",
        F.col("node_id").alias("category_id"),
        path.alias("url"), path.alias("location"),
        format_object(F.col("description")).alias("format_object"),
        request_payload(F.col("node_id"), F.col("slug"), F.col("description"), F.col("page")).alias("payload_json"),
    )


def count_url(base: Column, slug: Column) -> Column:
    return F.concat(base, slug, F.lit(".json?slug="), slug)


def page_url(base: Column, slug: Column, page: Column) -> Column:
    return F.concat(base, slug, F.lit(".json?page="), page.cast("string"), F.lit("&slug="), slug)


def request_urls(listings: DataFrame, pages: DataFrame, base: DataFrame | str) -> DataFrame:
    """Feed C GET URLs: one count URL per kept category (page null) and one per
    planned page.  ``base`` is a prefix string, or a DataFrame of
    ``(run_id, base)`` giving each run's own prefix."""
    c_listings = listings.where(F.col("feed") == "C")
    c_pages = pages.where(F.col("feed") == "C")
    kept = kept_categories(c_listings).select("run_id", "category_pos", "slug")
    plan = page_plan(c_listings, c_pages).select("run_id", "category_pos", "slug", "page")
    if isinstance(base, str):
        kept = kept.withColumn("base", F.lit(base))
        plan = plan.withColumn("base", F.lit(base))
    else:
        kept = kept.join(base, "run_id", "left")
        plan = plan.join(base, "run_id", "left")
    counts = kept.select("run_id", "category_pos", F.lit(None).cast("int").alias("page"),
                         count_url(F.col("base"), F.col("slug")).alias("url"))
    paged = plan.select("run_id", "category_pos", "page",
                        page_url(F.col("base"), F.col("slug"), F.col("page")).alias("url"))
    return counts.unionByName(paged)


def page_requests(listings: DataFrame, pages: DataFrame, bases: DataFrame, headers: dict[str, str]) -> DataFrame:
    """One HTTP request for each planned page: feed W posts a payload, feed C gets a URL.

    ``bases`` gives the product URL of each ``(feed, run_id)`` as ``base``; every request
    carries the caller's ``headers``.  A run without a product URL keeps its requests, with a
    null URL.
    """
    def of(feed: str) -> DataFrame:
        return bases.where(F.col("feed") == feed).select("run_id", "base")

    sent = F.from_json(F.lit(json.dumps(headers)), "map<string,string>").alias("headers")
    posts = request_payloads(listings, pages).drop("url").join(of("W"), "run_id", "left").select(
        F.lit("W").alias("feed"), "run_id", "category_pos", "page", F.lit("POST").alias("method"),
        F.col("base").alias("url"), sent, F.col("payload_json").alias("payload"))
    gets = request_urls(listings, pages, of("C")).where("page is not null").select(
        F.lit("C").alias("feed"), "run_id", "category_pos", "page", F.lit("GET").alias("method"),
        "url", sent, F.lit(None).cast("string").alias("payload"))
    return posts.unionByName(gets)


def request_count_estimate(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests the sequential design makes, 1 + sum(1 + pages), against requests landed."""
    counts = page_count(listings, pages)
    runs = counted_listings(listings).select("feed", "run_id")
    design = counts.groupBy("feed", "run_id").agg(
        F.count("*").alias("kept_categories"),
        (F.lit(1) + F.sum(F.lit(1) + F.col("pages"))).alias("requests_design"),
    )
    landed_listing = listings.groupBy("feed", "run_id").agg(F.count_distinct("listing_id").alias("nl"))
    landed_pages = pages.groupBy("feed", "run_id").agg(F.count_distinct("response_id").alias("np"))
    out = (
        runs.join(design, ["feed", "run_id"], "left")
        .join(landed_listing, ["feed", "run_id"], "left")
        .join(landed_pages, ["feed", "run_id"], "left")
    )
    return out.select(
        "feed", "run_id",
        F.coalesce("kept_categories", F.lit(0)).cast("bigint").alias("kept_categories"),
        F.coalesce("requests_design", F.lit(1)).cast("bigint").alias("requests_design"),
        (F.coalesce("nl", F.lit(0)) + F.coalesce("np", F.lit(0))).cast("bigint").alias("requests_landed"),
    )


def _expected_pages(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Kept categories with ``expected`` = max(1, ceil(total / size)), 1 without a total."""
    kept = kept_categories(listings).select(*CAT_KEY, "slug")
    totals = first_page_totals(pages).select(*CAT_KEY, "total")
    out = kept.join(totals, CAT_KEY, "left")
    return out.withColumn(
        "expected", F.greatest(F.lit(1), _pages_needed(F.col("total"), F.col("feed")))
    )


def _page_tally(listings: DataFrame, pages: DataFrame) -> DataFrame:
    expected = _expected_pages(listings, pages)
    status = page_status(pages).select(*PAGE_KEY, "counted")
    joined = expected.join(status, CAT_KEY, "left")
    planned = F.col("page").between(F.lit(1), F.col("expected"))
    return joined.groupBy(*CAT_KEY, "slug", "expected").agg(
        F.count(F.when(planned & F.col("counted"), True)).cast("int").alias("counted"),
        F.count(F.when(planned & ~F.col("counted"), True)).cast("int").alias("failed_only"),
    )


def page_completeness(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Expected pages against pages that arrived intact, per run and kept category."""
    t = _page_tally(listings, pages)
    return t.select(*CAT_KEY, "slug", F.col("expected").cast("int").alias("expected"), "counted",
                    "failed_only", (F.col("counted") == F.col("expected")).alias("complete"))


def strict_page_check(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: planned pages, counted pages and whether every planned page arrived."""
    runs = counted_listings(listings).select("feed", "run_id")
    t = _page_tally(listings, pages)
    per_run = t.groupBy("feed", "run_id").agg(
        F.sum("expected").cast("bigint").alias("pages_planned"),
        F.sum("counted").cast("bigint").alias("pages_counted"),
    )
    out = runs.join(per_run, ["feed", "run_id"], "left").select(
        "feed", "run_id",
        F.coalesce("pages_planned", F.lit(0)).cast("bigint").alias("pages_planned"),
        F.coalesce("pages_counted", F.lit(0)).cast("bigint").alias("pages_counted"),
    )
    missing = F.col("pages_planned") - F.col("pages_counted")
    return out.select("*", missing.alias("pages_missing"), (missing == 0).alias("ok"))


def pages_to_resume(listings: DataFrame, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Page requests still needed for each given (feed, run_id).

    Page 1 when it has no counted copy; otherwise pages 2..N without one.  A run
    without an accepted listing gives one row with null category and page.
    """
    listings = listings.join(runs, ["feed", "run_id"], "left_semi")
    pages = pages.join(runs, ["feed", "run_id"], "left_semi")
    kept = kept_categories(listings).select(*CAT_KEY, "slug")
    totals = first_page_totals(pages).select(*CAT_KEY, F.lit(True).alias("has_first"), "total")
    cats = kept.join(totals, CAT_KEY, "left")
    wanted = cats.select(
        *CAT_KEY, "slug",
        F.when(F.col("has_first").isNull(), F.array(F.lit(1)))
        .when(_pages_needed(F.col("total"), F.col("feed")) >= 2,
              F.sequence(F.lit(2), _pages_needed(F.col("total"), F.col("feed"))))
        .otherwise(F.array().cast("array<int>")).alias("pages"),
    ).select(*CAT_KEY, "slug", F.explode("pages").alias("page"))
    counted = page_status(pages).where("counted").select(*PAGE_KEY)
    needed = wanted.join(counted, PAGE_KEY, "left_anti")
    listed = counted_listings(listings).select("feed", "run_id")
    unlisted = runs.join(listed, ["feed", "run_id"], "left_anti").select(
        "feed", "run_id", F.lit(None).cast("int").alias("category_pos"),
        F.lit(None).cast("string").alias("slug"), F.lit(None).cast("int").alias("page"),
    )
    return needed.select("feed", "run_id", "category_pos", "slug", "page").unionByName(unlisted)


def category_names(listings: DataFrame) -> DataFrame:
    """Distinct (feed, slug) of every parseable status-200 listing."""
    doc = F.when(F.col("status") == 200, J.parse_json(F.col("body")))
    v = listings.select("feed", doc.alias("doc")).where(F.col("doc").isNotNull())
    cats = None
    for code, feed in FEEDS.items():
        arr = J.array_at(F.col("doc"), feed.listing_path)
        cats = F.when(F.col("feed") == code, arr) if cats is None else cats.when(F.col("feed") == code, arr)
    rows = v.select("feed", F.explode(cats).alias("cat"))
    slug = F.when(F.col("feed") == "W", J.string_at(F.col("cat"), "$.UrlFriendlyName")).otherwise(
        J.string_at(F.col("cat"), "$.seoToken"))
    return rows.select("feed", slug.alias("slug")).where(F.col("slug").isNotNull()).distinct()


def category_name_table(listings: DataFrame) -> DataFrame:
    slugs = category_names(listings).select("slug").distinct()
    return slugs.select("slug", category_name(F.col("slug")).alias("category_name"))


# DuckDB statements over ``listing_responses`` and ``page_responses``.
_PLAN_CTES = "WITH " + _LISTING_CTES + "," + _PAGE_CTES + """,
acc AS (SELECT * FROM val WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY feed, run_id, category_pos, page
                                   ORDER BY attempt DESC, fetched_at DESC, response_id DESC) = 1),
p1 AS (
  SELECT feed, run_id, category_pos,
         TRY_CAST(json_extract(body, CASE feed WHEN 'W' THEN '$.TotalRecordCount'
                                     ELSE '$.pageProps.searchResults.noOfResults' END) AS BIGINT) AS total
  FROM acc WHERE page = 1),
counts AS (
  SELECT k.feed, k.run_id, k.category_pos, k.slug, p1.total,
         CAST(CASE WHEN p1.total IS NULL OR p1.total <= 0 THEN 0
                   ELSE ceil(p1.total / (CASE k.feed WHEN 'W' THEN 24 ELSE 48 END)) END AS INTEGER) AS pages
  FROM kept k LEFT JOIN p1 USING (feed, run_id, category_pos)),
status AS (SELECT feed, run_id, category_pos, page, bool_or(accepted) AS counted FROM val GROUP BY ALL),
tally AS (
  SELECT c.feed, c.run_id, c.category_pos, c.slug, greatest(1, c.pages) AS expected,
         CAST(count(*) FILTER (WHERE s.page BETWEEN 1 AND greatest(1, c.pages) AND s.counted) AS INTEGER) AS counted,
         CAST(count(*) FILTER (WHERE s.page BETWEEN 1 AND greatest(1, c.pages) AND NOT s.counted) AS INTEGER)
           AS failed_only
  FROM counts c LEFT JOIN status s USING (feed, run_id, category_pos)
  GROUP BY ALL)
"""

PAGE_COUNT_SQL = _PLAN_CTES + "SELECT feed, run_id, category_pos, slug, total, pages FROM counts"

PAGE_PLAN_SQL = _PLAN_CTES + """
SELECT feed, run_id, category_pos, slug, CAST(unnest(range(1, pages + 1)) AS INTEGER) AS page
FROM counts WHERE pages > 0
"""

PAGE_COMPLETENESS_SQL = _PLAN_CTES + """
SELECT feed, run_id, category_pos, slug, CAST(expected AS INTEGER) AS expected, counted, failed_only,
       counted = expected AS complete
FROM tally
"""

STRICT_PAGE_CHECK_SQL = _PLAN_CTES + """,
runs AS (SELECT DISTINCT feed, run_id FROM k),
per_run AS (SELECT feed, run_id, sum(expected) AS planned, sum(counted) AS got FROM tally GROUP BY ALL)
SELECT feed, run_id, CAST(coalesce(planned, 0) AS BIGINT) AS pages_planned,
       CAST(coalesce(got, 0) AS BIGINT) AS pages_counted,
       CAST(coalesce(planned, 0) - coalesce(got, 0) AS BIGINT) AS pages_missing,
       coalesce(planned, 0) = coalesce(got, 0) AS ok
FROM runs LEFT JOIN per_run USING (feed, run_id)
"""

REQUEST_COUNT_ESTIMATE_SQL = _PLAN_CTES + """,
runs AS (SELECT DISTINCT feed, run_id FROM k),
design AS (SELECT feed, run_id, count(*) AS kept_categories, 1 + sum(1 + pages) AS requests_design
           FROM counts GROUP BY ALL),
nl AS (SELECT feed, run_id, count(DISTINCT listing_id) AS n FROM listing_responses GROUP BY ALL),
np AS (SELECT feed, run_id, count(DISTINCT response_id) AS n FROM page_responses GROUP BY ALL)
SELECT feed, run_id, CAST(coalesce(kept_categories, 0) AS BIGINT) AS kept_categories,
       CAST(coalesce(requests_design, 1) AS BIGINT) AS requests_design,
       CAST(coalesce(nl.n, 0) + coalesce(np.n, 0) AS BIGINT) AS requests_landed
FROM runs LEFT JOIN design USING (feed, run_id) LEFT JOIN nl USING (feed, run_id) LEFT JOIN np USING (feed, run_id)
"""
