"""Landed page responses: validation, the final response per page, and records.

A landed row is *accepted* when its status is 200 and its body parses as JSON
(bare NaN is a number) with the feed's record path holding an array.  Rows
written twice share a ``response_id``; retries of one page carry a higher
``attempt``.  Per page ``(feed, run_id, category_pos, page)`` only the accepted
row with the highest ``(attempt, fetched_at)`` counts.

Records are exploded *before* the per-page choice, and callers project the few
record fields they need at that point, so the shuffle that picks the winning
response per page moves narrow record columns rather than whole bodies.  The
page key is fine-grained (a page holds at most a few attempts), so that shuffle
has no hot key even when one category holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.feeds import FEEDS
from aisle.functions import json as J

PAGE_KEY = ["feed", "run_id", "category_pos", "page"]
LANDED_COLUMNS = [
    "response_id", "run_id", "feed", "category_pos", "slug", "node_id", "page",
    "attempt", "request", "fetched_at", "status", "body", "error",
]


def _per_feed(feed_col: Column, fn: Callable) -> Column:
    expr = None
    for code, feed in FEEDS.items():
        branch = fn(feed)
        expr = F.when(feed_col == code, branch) if expr is None else expr.when(feed_col == code, branch)
    return expr


def with_validation(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``records`` (the record array) and ``accepted``.

    Narrow, per-row expressions only: no shuffle.  Rows that already tell whether
    they are accepted (validated once and persisted) are passed through.
    """
    if "accepted" in pages.columns:
        return pages
    doc = F.when(F.col("status") == 200, J.parse_json(F.col("body")))
    out = pages.withColumn("doc", doc)
    out = out.withColumn(
        "records", _per_feed(F.col("feed"), lambda f: J.array_at(F.col("doc"), f.records_path))
    )
    return out.withColumn("accepted", F.col("records").isNotNull())


def rejection_reason() -> Column:
    """First failing check of a row produced by :func:`with_validation`."""
    return (
        F.when(F.col("status").isNull(), F.lit("transport"))
        .when(F.col("status") != 200, F.lit("http"))
        .when(
            F.col("doc").isNull() | ~J.is_json_object_text(F.col("body")),
            F.lit("bad_body"),
        )
        .when(F.col("records").isNull(), F.lit("no_records"))
    )


def _rank_struct() -> Column:
    return F.struct("attempt", "fetched_at", "response_id")


def final_pages(pages: DataFrame) -> DataFrame:
    """One row per page: the latest accepted response if any, else the latest row.

    Implemented as a grouped ``max_by`` so that the partial (map-side)
    aggregation already drops copies and superseded attempts before the shuffle.
    ``attempts`` counts distinct landed responses of the page.
    """
    v = with_validation(pages).drop("doc", "records")
    rank = F.struct(F.col("accepted"), _rank_struct())
    agg = v.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct(*[c for c in LANDED_COLUMNS if c not in PAGE_KEY], "accepted"), rank).alias("w"),
        F.size(F.collect_set("response_id")).cast("bigint").alias("attempts"),
    )
    return agg.select(*PAGE_KEY, "w.*", "attempts").select(*LANDED_COLUMNS, "accepted", "attempts")


def counted_page_facts(pages: DataFrame, facts: Callable[[Column], Sequence[Column]] | None = None) -> DataFrame:
    """One row per page that has a counted (accepted, latest) response.

    ``facts(doc)`` may return extra narrow columns computed from the parsed body
    (for example the record total); they are evaluated before the shuffle.
    Columns: the page key, slug, node_id, response_id, attempt, fetched_at, and facts.
    """
    v = with_validation(pages).where("accepted")
    extra = list(facts(F.col("doc"))) if facts else []
    narrow = v.select(*PAGE_KEY, "slug", "node_id", "response_id", "attempt", "fetched_at", *extra)
    names = [c for c in narrow.columns if c not in PAGE_KEY]
    agg = narrow.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct(*names), _rank_struct()).alias("w")
    )
    return agg.select(*PAGE_KEY, "w.*")


def _pick_winners(projected: DataFrame, position: Sequence[str], has: str, keep_rank: bool = False) -> DataFrame:
    """Keep rows of the latest accepted response per page, one per copy position."""
    page_w = Window.partitionBy(*PAGE_KEY)
    winner = F.max(F.when(F.col("accepted"), _rank_struct())).over(page_w)
    chosen = projected.withColumn("_win", winner).where(
        F.col("accepted") & F.col(has) & (_rank_struct() == F.col("_win"))
    )
    copy_w = Window.partitionBy(*PAGE_KEY, *position).orderBy("response_id")
    return (
        chosen.withColumn("_copy", F.row_number().over(copy_w))
        .where(F.col("_copy") == 1)
        .drop("_win", "_copy", has, "accepted", *([] if keep_rank else ["attempt"]))
    )


def counted_records(
    pages: DataFrame,
    feed: str | None,
    project: Callable[[Column], Sequence[Column]],
    page_columns: Sequence[str] = ("slug",),
    keep_rank: bool = False,
) -> DataFrame:
    """Records of counted pages, one row per record, with caller-chosen fields.

    ``feed`` is ``"W"`` (``Bundles[].Products[]``), ``"C"`` (search-result tiles)
    or ``None`` for both.  ``project(rec)`` maps the record variant to the
    columns wanted; it is evaluated before the shuffle.  Output columns: the page
    key, ``page_columns``, ``response_id``, ``fetched_at``, ``bundle_pos``
    (null for C), ``record_pos`` and the projected columns.  Null records are
    skipped but keep their index.

    Nothing is filtered before the explode, so each body is parsed exactly once;
    rejected rows ride along with a null record array and drop out after the
    per-page choice.
    """
    projected = landed_records(pages, feed, project, page_columns)
    return _pick_winners(projected, ["bundle_pos", "record_pos"], "_has_record", keep_rank)


def landed_records(
    pages: DataFrame, feed: str | None, project: Callable[[Column], Sequence[Column]], page_columns: Sequence[str] = ("slug",),
) -> DataFrame:
    """Records of all landed responses, before :func:`counted_records` chooses one response for each page.

    ``accepted`` tells which responses may count and ``_has_record`` which rows hold a record: a
    response without any has one row too.
    """
    v = with_validation(pages.where(F.col("feed") == feed) if feed else pages)
    base = [*PAGE_KEY, *page_columns, "response_id", "attempt", "fetched_at", "accepted"]
    w_rows = (
        v.where(F.col("feed") == "W")
        .select(*base, F.posexplode_outer("records").alias("bundle_pos", "bundle"))
        .select(
            *base, "bundle_pos",
            F.posexplode_outer(J.array_at(F.col("bundle"), "$.Products")).alias("record_pos", "rec"),
        )
    )
    c_rows = (
        v.where(F.col("feed") == "C")
        .select(*base, F.lit(None).cast("int").alias("bundle_pos"),
                F.posexplode_outer("records").alias("record_pos", "rec"))
    )
    if feed == "W":
        rows = w_rows
    elif feed == "C":
        rows = c_rows
    else:
        rows = w_rows.unionByName(c_rows)
    rec = F.col("rec")
    return rows.select(
        *base, "bundle_pos", "record_pos",
        (~J.is_null(rec)).alias("_has_record"),
        *project(rec),
    )


def w_bundles(pages: DataFrame, project: Callable[[Column], Sequence[Column]]) -> DataFrame:
    """Bundles of counted feed W pages, one row per non-null bundle."""
    v = with_validation(pages.where(F.col("feed") == "W"))
    base = [*PAGE_KEY, "slug", "response_id", "attempt", "fetched_at", "accepted"]
    rows = v.select(*base, F.posexplode_outer("records").alias("bundle_pos", "bundle"))
    b = F.col("bundle")
    projected = rows.select(*base, "bundle_pos", (~J.is_null(b)).alias("_has"), *project(b))
    return _pick_winners(projected, ["bundle_pos"], "_has")


def status_gate(pages: DataFrame) -> DataFrame:
    """One row per distinct landed response, accepted when its status is 200.

    Body content is not judged here.  Copies are dropped with a grouped
    aggregation (map-side combined) on narrow columns only.
    """
    narrow = pages.select("response_id", "feed", "run_id", "slug", "page", "attempt", "status")
    one = narrow.groupBy("response_id").agg(
        F.first(F.struct("feed", "run_id", "slug", "page", "attempt", "status")).alias("r")
    )
    return one.select("response_id", "r.*", F.coalesce(F.col("r.status") == 200, F.lit(False)).alias("accepted"))


def validated_responses(pages: DataFrame) -> DataFrame:
    """Every distinct landed response with ``accepted``, ``reason`` (null when
    accepted) and ``recovered`` (its page has some accepted response).

    Bodies are parsed before the shuffle and only narrow columns move; copies
    of a response share its page, so one shuffle on the page key serves both
    the copy removal and the per-page check.
    """
    v = with_validation(pages)
    narrow = v.select(
        "response_id", *PAGE_KEY, "slug", "attempt", "status", "accepted",
        F.col("reason") if "reason" in v.columns else rejection_reason().alias("reason"),
    )
    page_w = Window.partitionBy(*PAGE_KEY)
    copy_w = Window.partitionBy(*PAGE_KEY, "response_id").orderBy("attempt")
    return (
        narrow.withColumn("recovered", F.max("accepted").over(page_w))
        .withColumn("_copy", F.row_number().over(copy_w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def rejected_responses(pages: DataFrame) -> DataFrame:
    """Rejected responses with the first failing check and whether the page recovered."""
    v = validated_responses(pages).where(~F.col("accepted"))
    return v.select("response_id", "feed", "run_id", "category_pos", "slug", "page", "attempt",
                    "status", "reason", "recovered")


# DuckDB statements over ``page_responses`` computing the same results.
PAGE_CTES = """
pr AS (SELECT DISTINCT * FROM page_responses),
v AS (
  SELECT *,
         status = 200 AND json_valid(body) AS parses,
         CASE WHEN status = 200 AND json_valid(body) THEN
           json_extract(body, CASE feed WHEN 'W' THEN '$.Bundles' ELSE '$.pageProps.searchResults.results' END)
         END AS recs
  FROM pr),
val AS (SELECT *, coalesce(json_type(recs) = 'ARRAY', false) AS accepted FROM v)
"""
VALIDATED_PAGES_SQL = "WITH " + PAGE_CTES

COUNTED_RECORDS_SQL = VALIDATED_PAGES_SQL + """,
acc AS (SELECT * FROM val WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY feed, run_id, category_pos, page
                                   ORDER BY attempt DESC, fetched_at DESC, response_id DESC) = 1),
wb AS (SELECT *, unnest(range(CAST(len(json_extract(recs, '$[*]')) AS BIGINT))) AS bpos,
              unnest(json_extract(recs, '$[*]')) AS bundle
       FROM acc WHERE feed = 'W'),
wp AS (SELECT *, json_extract(bundle, '$.Products[*]') AS prods FROM wb),
wr AS (SELECT feed, run_id, category_pos, slug, page, fetched_at, response_id,
              CAST(bpos AS INTEGER) AS bundle_pos,
              unnest(range(CAST(coalesce(len(prods), 0) AS BIGINT))) AS rpos, unnest(prods) AS rec
       FROM wp),
cr AS (SELECT feed, run_id, category_pos, slug, page, fetched_at, response_id, CAST(NULL AS INTEGER) AS bundle_pos,
              unnest(range(CAST(len(json_extract(recs, '$[*]')) AS BIGINT))) AS rpos,
              unnest(json_extract(recs, '$[*]')) AS rec
       FROM acc WHERE feed = 'C'),
records AS (
  SELECT feed, run_id, category_pos, slug, page, fetched_at, response_id, bundle_pos,
         CAST(rpos AS INTEGER) AS record_pos, rec
  FROM (SELECT * FROM wr UNION ALL SELECT * FROM cr)
  WHERE rec IS NOT NULL AND json_type(rec) <> 'NULL')
"""

STATUS_GATE_SQL = """
SELECT DISTINCT response_id, feed, run_id, slug, page, attempt, status, coalesce(status = 200, false) AS accepted
FROM page_responses
"""

REJECTED_RESPONSES_SQL = VALIDATED_PAGES_SQL + """,
pages AS (SELECT feed, run_id, category_pos, page, bool_or(accepted) AS recovered FROM val GROUP BY ALL)
SELECT response_id, val.feed, val.run_id, val.category_pos, slug, val.page, attempt, status,
       CASE WHEN status IS NULL THEN 'transport'
            WHEN status <> 200 THEN 'http'
            WHEN NOT coalesce(parses, false) OR NOT regexp_matches(body, '^\\s*\\{') THEN 'bad_body'
            ELSE 'no_records' END AS reason,
       recovered
FROM val JOIN pages USING (feed, run_id, category_pos, page)
WHERE NOT accepted
"""

RETRY_OUTCOMES_SQL = VALIDATED_PAGES_SQL + """,
pages AS (
  SELECT feed, run_id, category_pos, page,
         bool_or(attempt = 1) AND NOT bool_or(attempt = 1 AND accepted) AS first_failed,
         bool_or(attempt > 1 AND accepted) AS later_ok,
         bool_or(accepted) AS any_ok,
         count(*) FILTER (WHERE status = 500) AS s500, count(*) FILTER (WHERE status = 429) AS s429,
         count(*) FILTER (WHERE status = 403) AS s403, count(*) FILTER (WHERE status IS NULL) AS snull
  FROM val GROUP BY ALL)
SELECT feed, run_id, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE first_failed) AS BIGINT) AS first_failed_pages,
       CAST(count(*) FILTER (WHERE first_failed AND later_ok) AS BIGINT) AS recovered_pages,
       CAST(count(*) FILTER (WHERE NOT any_ok) AS BIGINT) AS lost_pages,
       CAST(sum(s500) AS BIGINT) AS status_500, CAST(sum(s429) AS BIGINT) AS status_429,
       CAST(sum(s403) AS BIGINT) AS status_403, CAST(sum(snull) AS BIGINT) AS transport_errors
FROM pages GROUP BY ALL
"""
