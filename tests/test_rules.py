"""Edge cases of the per-field rules and small operators, on rows built here.

All rows below are made up for the tests; they only mimic the landed shape.
"""

import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aisle import jobs
from aisle.functions import json as J
from aisle.functions import names as N
from aisle.functions import product as P
from aisle.operators import audit, records, responses
from aisle.operators.listings import deny_filter
from aisle.operators.paging import _pages_needed
from aisle.plans.ingest import LoadError, column_plan

T0 = dt.datetime(2026, 1, 1)


def landed(spark, rows):
    """page_responses rows from (feed, run_id, category_pos, slug, page, attempt, status, body)."""
    data = [
        (i + 1, run, feed, pos, slug, None, page, attempt, "", T0 + dt.timedelta(minutes=i), status, body, None)
        for i, (feed, run, pos, slug, page, attempt, status, body) in enumerate(rows)
    ]
    schema = ("response_id bigint, run_id bigint, feed string, category_pos int, slug string, node_id string, "
              "page int, attempt int, request string, fetched_at timestamp, status int, body string, error string")
    return spark.createDataFrame(data, schema)


W_SAMPLE = json.dumps({"TotalRecordCount": 2, "Bundles": [
    {"Products": [{"Stockcode": 101, "Barcode": "93 001", "Name": "Oat Milk", "Brand": "GOOD  farm",
                   "InstorePrice": 2.5, "InstoreWasPrice": 3.0, "InstoreHasCupPrice": True,
                   "InstoreCupString": "$2.50 / 1L", "Unit": "Each", "PackageSize": "1L",
                   "DetailsImagePaths": ["a.jpg", "b.jpg"],
                   "AdditionalAttributes": {"Colour": "white", "MaximumSize": 2}},
                  {"Stockcode": 102, "Barcode": None, "Brand": None, "DetailsImagePaths": []}]},
    {"Products": []},
    {"Products": None}]})

C_SAMPLE = json.dumps({"pageProps": {"searchResults": {"noOfResults": 49, "results": [
    {"_type": "PRODUCT", "id": 1, "name": "Rice", "pricing": {"now": 4.0}},
    {"_type": "SINGLE_TILE"},
    {"id": 3}]}}})


def test_feed_w_sample_unnests(spark):
    pages = landed(spark, [("W", 1, 0, "lunch-box", 1, 1, 200, W_SAMPLE)])
    rows = records.products_bundled(pages).orderBy("record_pos").collect()
    assert [r.stockcode for r in rows] == [101, 102]
    assert records.bundles_raw(pages).count() == 3
    canon = records.canonical_product(pages).orderBy("record_pos").collect()
    first = canon[0]
    assert first.id == "w101-93001" and first.brand == "Good Farm" and first.category_ids == ["household"]
    assert first.image_path == "a.jpg" and first.cup_price == "$2.50 / 1l" and first.unit == "each"
    assert first.package_size == "1l" and first.barcode == ["93 001"] and first.store == "shop_w"
    assert list(first.locations) == ["vic", "nsw", "qld", "wa", "sa", "tas", "nt", "act"]
    second = canon[1]
    assert second.id == "w102-None" and second.brand == "" and second.barcode == [None]
    assert second.image_path is None and second.cup_price is None


def test_latest_accepted_attempt_wins_and_copies_count_once(spark):
    one = json.dumps({"Bundles": [{"Products": [{"Stockcode": 1}, {"Stockcode": 2}]}]})
    two = json.dumps({"Bundles": [{"Products": [{"Stockcode": 3}]}]})
    pages = landed(spark, [
        ("W", 1, 0, "x", 1, 1, 200, one),
        ("W", 1, 0, "x", 1, 2, 200, two),
        ("W", 1, 0, "x", 1, 3, 500, ""),
        ("W", 1, 0, "x", 2, 1, 200, one),
    ])
    copy = pages.where("page = 2")
    rows = records.products_bundled(pages.unionByName(copy)).collect()
    assert sorted((r.page, r.stockcode) for r in rows) == [(1, 3), (2, 1), (2, 2)]


def test_empty_latest_attempt_replaces_older_records(spark):
    full = json.dumps({"Bundles": [{"Products": [{"Stockcode": 1}]}]})
    empty = json.dumps({"Bundles": []})
    pages = landed(spark, [("W", 1, 0, "x", 1, 1, 200, full), ("W", 1, 0, "x", 1, 2, 200, empty)])
    assert records.products_bundled(pages).count() == 0


def test_rejection_reasons(spark):
    pages = landed(spark, [
        ("W", 1, 0, "x", 1, 1, None, None),
        ("W", 1, 0, "x", 2, 1, 429, '{"message": "slow down"}'),
        ("W", 1, 0, "x", 3, 1, 200, '{"Bundles": [{"Prod'),
        ("W", 1, 0, "x", 4, 1, 200, '{"Message": "error", "Bundles": null}'),
        ("W", 1, 0, "x", 4, 2, 200, '{"Bundles": []}'),
        ("C", 1, 0, "y", 1, 1, 200, '{"pageProps": {"__N_REDIRECT": "/x"}}'),
    ])
    got = {(r.feed, r.page, r.attempt): (r.reason, r.recovered) for r in responses.rejected_responses(pages).collect()}
    assert got == {
        ("W", 1, 1): ("transport", False), ("W", 2, 1): ("http", False), ("W", 3, 1): ("bad_body", False),
        ("W", 4, 1): ("no_records", True), ("C", 1, 1): ("no_records", False),
    }


@pytest.mark.parametrize("total,size,pages", [(0, 24, 0), (1, 24, 1), (24, 24, 1), (25, 24, 2),
                                              (48, 48, 1), (49, 48, 2), (None, 24, 0)])
def test_page_count_rule(spark, total, size, pages):
    feed = "W" if size == 24 else "C"
    df = spark.createDataFrame([(feed, total)], "feed string, total bigint")
    assert df.select(_pages_needed(F.col("total"), F.col("feed")).alias("p")).collect()[0].p == pages


def test_deny_lists_are_exact(spark):
    df = spark.createDataFrame(
        [("W", "specials"), ("W", "Specials"), ("W", None), ("C", "back-to-school"), ("C", "Back-To-School"),
         ("W", "back-to-school")], "feed string, slug string")
    kept = sorted((r.feed, r.slug) for r in df.where(deny_filter()).collect())
    assert kept == [("C", "Back-To-School"), ("W", "Specials"), ("W", "back-to-school")]


@pytest.mark.parametrize("slug,name", [
    ("fruit-veg", "FruitVeg"), ("mother-s-day", "MotherSDay"), ("3for2-deals", "3For2Deals"),
    ("Back-To-School", "BackToSchool"), ("crème-pâtisserie", "CrèmePâtisserie"), ("", ""),
])
def test_category_and_table_names(spark, slug, name):
    row = spark.createDataFrame([(slug,)], "s string").select(
        N.category_name(F.col("s")).alias("n"), N.table_name(F.col("s")).alias("t")).collect()[0]
    assert row.n == name and row.t == f"raw_{name}Products"


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab-3 XyZé")), max_size=12))
def test_category_name_matches_python_title(spark, slug):
    want = slug.replace("-", " ").title().replace(" ", "")
    got = spark.createDataFrame([(slug,)], "s string").select(N.category_name(F.col("s")).alias("n")).collect()[0].n
    assert got == want


@pytest.mark.parametrize("url,slug", [("/shop/browse/bakery", "bakery"), ("/shop/", ""), ("bakery", "bakery")])
def test_slug_from_url(spark, url, slug):
    got = spark.createDataFrame([(url,)], "u string").select(N.slug_from_url(F.col("u")).alias("s")).collect()[0].s
    assert got == slug


def test_shortened_names_and_clashes():
    assert N.shorten_name("AdditionalAttributes.MaximumSize") == "AddAttrMaxSz"
    assert N.shorten_name("ThirdPartyProductInfo.ThirdPartyVendorID") == "ThirdPartyProductVendorID"
    assert N.shorten_name("PackageSize") == "PackageSz"
    with pytest.raises(LoadError):
        column_plan([("a.b", "bigint"), ("a_b", "bigint")], shorten=True)
    with pytest.raises(LoadError):
        column_plan([("Name", "string"), ("name", "string")], shorten=True)


@settings(max_examples=40, deadline=None)
@given(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aB c\tD-é ")), max_size=15)))
def test_capitalize_brand_matches_python(spark, text):
    want = "" if text is None else " ".join(w.capitalize() for w in text.split())
    got = spark.createDataFrame([(text,)], "b string").select(P.capitalize_brand(F.col("b")).alias("x")).collect()[0].x
    assert got == want


def test_product_rules_on_odd_values(spark):
    rows = [
        '{"Stockcode": 102, "Barcode": null}',
        '{"Stockcode": 101, "Barcode": "93 001"}',
        '{"Stockcode": 5, "Barcode": ["1 2", "3"]}',
        '{"Stockcode": 6}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "s string").select(J.parse_json(F.col("s")).alias("r"))
    got = df.select(P.product_id(F.col("r")).alias("id"), P.barcode_array(F.col("r")).alias("b")).collect()
    assert [g.id for g in got] == ["w102-None", "w101-93001", "w5-['12','3']", "w6-None"]
    assert [g.b for g in got] == [[None], ["93 001"], ["1 2", "3"], [None]]


def test_first_image_and_cup_price(spark):
    rows = ['{"DetailsImagePaths": [], "InstoreHasCupPrice": false, "InstoreCupString": "X"}',
            '{"DetailsImagePaths": ["a"], "InstoreHasCupPrice": true, "InstoreCupString": "$1 / 1KG"}',
            '{"InstoreHasCupPrice": true}']
    df = spark.createDataFrame([(r,) for r in rows], "s string").select(J.parse_json(F.col("s")).alias("r"))
    got = df.select(P.first_image(F.col("r")).alias("i"), P.cup_price(F.col("r")).alias("c")).collect()
    assert [(g.i, g.c) for g in got] == [(None, None), ("a", "$1 / 1kg"), (None, None)]


def test_next_run_id(spark):
    log = spark.createDataFrame([(T0, "ns", 1, "Started", "{}", ""), (T0, "ns", 1, "Completed", "{}", ""),
                                 (T0, "ns", 7, "Started", "{}", "")], audit.RUN_LOG_SCHEMA)
    got = {r.namespace: r.next_run_id for r in audit.next_run_id(log, ["ns", "empty"]).collect()}
    assert got == {"ns": 8, "empty": 1}


def test_redaction_masks_secrets_at_any_depth(spark):
    # Made-up configuration with invented secret values.
    config = json.dumps({"extract": {"subscription_key": "k-123", "url": "u"}, "db": {"Password": "p-9",
                         "nested": [{"api_token": "t-1"}]}, "name": "key"})
    log = spark.createDataFrame([(T0, "ns", 1, "Started", config, ""), (T0, "ns", 2, "Started", "not json", "")],
                                audit.RUN_LOG_SCHEMA)
    out = {r.run_id: r.run_config for r in audit.redact_run_config(log).collect()}
    assert out[2] is None
    text = out[1]
    for secret in ("k-123", "p-9", "t-1"):
        assert secret not in text
    assert json.loads(text)["extract"]["url"] == "u" and json.loads(text)["name"] == "key"


def test_every_planned_page_is_requested_once_with_the_callers_headers(spark, data_dir):
    def transport(method, url, headers, payload):
        # A made-up server that repeats what it was sent.
        page = json.loads(payload)["pageNumber"] if method == "POST" else int(url.split("page=")[1].split("&")[0])
        return 200, json.dumps([headers["x-key"], page]), None

    folder = f"{data_dir}/sf0.001"
    got = jobs.land_responses(spark, folder, transport, {"x-key": "k"}).collect()
    key = ("feed", "run_id", "category_pos", "page")
    plan = jobs.page_plan(spark, folder).select(*key).collect()
    assert plan and sorted(tuple(r[c] for c in key) for r in got) == sorted(map(tuple, plan))
    assert all(r.status == 200 and json.loads(r.body) == ["k", r.page] for r in got)


def test_fetch_lands_status_body_and_errors(spark):
    from aisle.sources.fetch import fetch

    def transport(method, url, headers, payload):
        # Made-up responses: one page, one server error, one network failure.
        if url.endswith("/ok"):
            return 200, json.dumps({"echo": payload, "auth": headers.get("x-key")}), None
        if url.endswith("/busy"):
            return 429, '{"message": "slow down"}', None
        return None, None, "ConnectionError: refused"

    requests = spark.createDataFrame(
        [("POST", "http://h/ok", {"x-key": "k"}, '{"page": 1}'), ("GET", "http://h/busy", {}, None),
         ("GET", "http://h/down", {}, None)],
        "method string, url string, headers map<string,string>, payload string")
    got = {r.url: (r.status, r.body, r.error) for r in fetch(requests, transport, partitions=2).collect()}
    assert got["http://h/ok"][0] == 200 and json.loads(got["http://h/ok"][1]) == {"echo": '{"page": 1}', "auth": "k"}
    assert got["http://h/busy"][:2] == (429, '{"message": "slow down"}')
    assert got["http://h/down"] == (None, None, "ConnectionError: refused")


def test_manifest_files_from_storage(spark):
    import os
    import tempfile

    from aisle.sources.manifests import first_n_entries, manifest_entries, read_manifest_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up manifests: one pretty, one cut off, one empty.
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"categoryId": "1", "pageNumber": 1, "url": "/shop/browse/Bakery/"},
                   {"categoryId": "2", "url": "/shop/browse/pet"}], f, indent=4)
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('[{"categoryId": "3", "url": "/shop/bro')
    with open(os.path.join(folder, "c.json"), "w") as f:
        f.write("[]")
    files = read_manifest_files(spark, folder)
    rows = manifest_entries(files).collect()
    good = sorted((r.entry_pos, r.url, r.slug, r.page_number) for r in rows if r.valid)
    assert good == [(0, "/shop/browse/Bakery/", "", 1), (1, "/shop/browse/pet", "pet", None)]
    assert sum(1 for r in rows if not r.valid and r.entry_pos is None) == 1
    assert [r.slug for r in first_n_entries(files, 1).collect()] == [""]


def test_json_bodies_are_accepted_whole_or_not_at_all(spark):
    from aisle.sources.tables import page_responses

    page_responses(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")  # readers allow repeated keys
    expected = {
        '{"a":1}': '{"a":1}', '{"a":1} x': None, '{"a":1}}': None, '1,"x":2': None, "": None, '{"a":': None,
        '{"a":1,"a":2}': '{"a":2}', ' [1, NaN] ': "[1,NaN]", "null": "null",
    }
    rows = spark.createDataFrame([(b,) for b in expected], "body string")
    assert {r[0]: r[1] for r in rows.select("body", J.to_json(J.parse_json(F.col("body")))).collect()} == expected


def test_bare_nan_in_a_text_field_is_null(spark):
    row = spark.createDataFrame([('{"a":NaN,"b":"NaN"}',)], "body string").select(J.parse_json(F.col("body")).alias("v"))
    assert tuple(row.select(J.string_at(F.col("v"), "$.a"), J.string_at(F.col("v"), "$.b")).first()) == (None, "NaN")


def test_urls_use_the_configuration_a_run_started_with(spark):
    from test_sinks import tables_folder

    listing = json.dumps({"catalogGroupView": [{"seoToken": "bakery"}]})
    pages = landed(spark, [("C", 1, 0, "bakery", 1, 1, 200, C_SAMPLE)])
    config = [json.dumps({"extract": {"product_url": url}}) for url in ("https://z.test/", "https://a.test/", "https://zz.test/")]
    log = [(T0 + dt.timedelta(hours=2), "shop_c", 1, "Started", config[0], ""), (T0 + dt.timedelta(hours=1), "shop_c", 1, "Started", config[1], ""),
           (T0, "shop_c", 1, "Error", config[2], "")]
    folder = tables_folder(spark, pages, log)
    spark.createDataFrame([(1, 1, "C", 1, "", T0, 200, listing, None)], (
        "listing_id bigint, run_id bigint, feed string, attempt int, request string, fetched_at timestamp, status int, body string, error string"
    )).write.parquet(f"{folder}/listing_responses.parquet")
    got = {r.url for r in jobs.request_urls(spark, folder).collect()}
    assert got == {"https://a.test/bakery.json?slug=bakery", "https://a.test/bakery.json?page=1&slug=bakery", "https://a.test/bakery.json?page=2&slug=bakery"}
