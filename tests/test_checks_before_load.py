"""Listing changes, open requests, name clashes and table schemas, on landed rows made up for the tests."""

import datetime as dt
import json

from aisle.operators import history, paging, records

T0 = dt.datetime(2026, 1, 1)


LISTING = "listing_id bigint, feed string, run_id bigint, attempt int, fetched_at timestamp, status int, body string"
PAGE = ("response_id bigint, run_id bigint, feed string, category_pos int, slug string, node_id string, "
        "page int, attempt int, request string, fetched_at timestamp, status int, body string, error string")


def _listing(run, *slugs):
    body = json.dumps({"catalogGroupView": [{"seoToken": s, "name": s} for s in slugs]})
    return run, "C", run, 1, T0 + dt.timedelta(days=run), 200, body


def _tiles(response, run, position, slug, total, *names):
    """First page of a feed C category."""
    results = [{"_type": "PRODUCT", "id": k, "name": name, "pricing": {"now": 4.0}} for k, name in enumerate(names)]
    body = json.dumps({"pageProps": {"searchResults": {"noOfResults": total, "results": results}}})
    return response, run, "C", position, slug, None, 1, 1, "", T0, 200, body, None


def test_listing_drift_reports_added_and_removed_categories(spark):
    rows = [_listing(1, "bakery", "pantry"), _listing(2, "pantry", "frozen"), _listing(3, "pantry", "frozen")]
    found = history.listing_drift(spark.createDataFrame(rows, LISTING)).collect()
    assert {tuple(r) for r in found} == {("C", 2, 1, "frozen", "added"), ("C", 2, 1, "bakery", "removed")}
    assert len(found) == 2


def test_a_stopped_run_asks_only_for_missing_pages_and_loads_only_filled_categories(spark):
    listings = spark.createDataFrame([_listing(1, "bakery", "pantry", "frozen")], LISTING)
    pages = spark.createDataFrame([_tiles(1, 1, 0, "bakery", 49, "Rye"), _tiles(2, 1, 1, "pantry", 0)], PAGE)
    runs = spark.createDataFrame([("C", 1), ("C", 2)], "feed string, run_id bigint")
    needed = {tuple(r) for r in paging.pages_to_resume(listings, pages, runs).collect()}
    assert needed == {("C", 1, 0, "bakery", 2), ("C", 1, 2, "frozen", 1), ("C", 2, None, None, None)}
    counts = {tuple(r)[3:] for r in history.category_record_counts(listings, pages).collect()}
    assert counts == {("bakery", 1, True), ("pantry", 0, False), ("frozen", 0, False)}


def test_canonical_products_of_both_feeds_come_from_completed_runs(spark):
    tiles = spark.createDataFrame([_tiles(8, 1, 0, "pantry", 1, "Rice"), _tiles(9, 2, 0, "pantry", 1, "Salt")], PAGE)
    pages = _pages(spark, ("pantry", [{"Stockcode": 1, "Name": "Oats", "InstorePrice": 2.5}])).unionByName(tiles)
    completed = spark.createDataFrame([("W", 1), ("C", 1)], "feed string, run_id bigint")
    found = records.canonical_both_feeds(pages, completed).select("feed", "run_id", "name", "price").collect()
    assert sorted(map(tuple, found)) == [("C", 1, "Rice", 4.0), ("W", 1, "Oats", 2.5)]


def _pages(spark, *pages):
    """Accepted first pages of feed W from (slug, products)."""
    return spark.createDataFrame([
        (k, 1, "W", k, slug, None, 1, 1, "", T0, 200,
         json.dumps({"TotalRecordCount": len(products), "Bundles": [{"Products": products}]}), None)
        for k, (slug, products) in enumerate(pages)
    ], PAGE)
