"""Loads, audit appends, exports and streams, written to fresh folders.

Rows are made up for the tests; they only mimic the landed shape.
"""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from aisle import jobs
from aisle.operators import audit
from aisle.plans.exports import export_runs
from aisle.plans.replay import TARGET_SCHEMA, price_history
from aisle.plans.tables import load_category_tables
from aisle.sinks.tables import append_run_log, load_overwrite, load_per_category, read_partitioned, read_run_log
from aisle.streaming.pages import add_batch, ingest_stream, product_table
from aisle.streaming.runs import monitor_runs
from test_rules import landed

T0 = dt.datetime(2026, 1, 1)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def target_rows(spark, feed, slug, run, n):
    return spark.createDataFrame(
        [(run, 0, 1, 0, i, i, f"p{i}", 1.0, feed, slug) for i in range(n)], TARGET_SCHEMA)


def test_per_category_load_keeps_absent_targets(spark):
    path = f"{fresh()}/targets"
    load_per_category(target_rows(spark, "W", "a", 1, 2).unionByName(target_rows(spark, "W", "b", 1, 3)), path)
    load_per_category(target_rows(spark, "W", "a", 2, 1), path)
    got = sorted((r.slug, r.source_run_id) for r in read_partitioned(spark, path, TARGET_SCHEMA).collect())
    assert got == [("a", 2), ("b", 1), ("b", 1), ("b", 1)]


def test_overwrite_replaces_schema_and_is_repeatable(spark):
    root = fresh()
    load_overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), "ns", "t", root)
    df = spark.createDataFrame([(5,), (6,)], "c int")
    first = sorted(r.c for r in load_overwrite(df, "ns", "t", root).collect())
    again = load_overwrite(df, "ns", "t", root)
    assert first == [5, 6] and again.columns == ["c"] and sorted(r.c for r in again.collect()) == [5, 6]
    with pytest.raises(ValueError):
        load_overwrite(df, "ns", "t", root, load_method="append")


def test_audit_append_refuses_a_logged_key(spark):
    path = f"{fresh()}/run_log"
    row = spark.createDataFrame([(T0, "ns", 1, "Started", "{}", "")], audit.RUN_LOG_SCHEMA)
    append_run_log(spark, path, row)
    with pytest.raises(ValueError):
        append_run_log(spark, path, row)
    assert read_run_log(spark, path).count() == 1


def test_export_round_trip(spark):
    body = json.dumps({"Bundles": [{"Products": [{"Stockcode": 1, "X": {"y": None}}], "Name": "b0"},
                                   {"Products": None, "Extra": [1, 2]}, None]})
    pages = landed(spark, [("W", 1, 0, "bakery", 1, 1, 200, body), ("W", 1, 1, "café", 1, 1, 200, body)])
    out = export_runs(pages, f"{fresh()}/export")
    got = sorted((r.slug, r.bundle_pos, json.dumps(json.loads(r.bundle_json), sort_keys=True)) for r in out.collect())
    bundles = json.loads(body)["Bundles"]
    want = sorted((s, i, json.dumps(bundles[i], sort_keys=True)) for s in ("bakery", "café") for i in (0, 1))
    assert got == want


def test_page_stream_ignores_arrival_order(spark):
    one = json.dumps({"Bundles": [{"Products": [{"Stockcode": 1, "Name": "a", "InstorePrice": 1.0}]}]})
    two = json.dumps({"Bundles": [{"Products": [{"Stockcode": 2, "Name": "b", "InstorePrice": 2.0}]}]})
    rows = landed(spark, [("W", 1, 0, "x", 1, 2, 200, two), ("W", 1, 0, "x", 1, 1, 200, one),
                          ("W", 1, 0, "specials", 1, 1, 200, one)])
    src = fresh()
    # Later attempt lands first; the earlier one arrives in a second file.
    rows.where("attempt = 2").write.parquet(f"{src}/in/part1")
    rows.where("attempt = 1").write.parquet(f"{src}/in/part2")
    union = spark.read.parquet(f"{src}/in/part1", f"{src}/in/part2")
    union.write.mode("overwrite").parquet(f"{src}/all")
    got = ingest_stream(spark, f"{src}/all", f"{src}/out").collect()
    assert [(r.page, r.product_id) for r in got] == [(1, 2)]


def _page(*codes: int) -> str:
    return json.dumps({"Bundles": [{"Products": [{"Stockcode": c, "Name": "a", "InstorePrice": 1.0}]} for c in codes]})


def test_page_stream_resumes_and_an_empty_later_attempt_clears_its_page(spark):
    rows = landed(spark, [("W", 1, 0, "x", 1, 1, 200, _page(1)), ("W", 1, 0, "x", 2, 1, 200, _page(2)),
                          ("W", 1, 0, "x", 1, 2, 200, _page()), ("W", 1, 0, "x", 2, 2, 500, _page(3))])
    src = fresh()
    rows.where("attempt = 1").coalesce(1).write.parquet(f"{src}/in")
    first = ingest_stream(spark, f"{src}/in", f"{src}/out").collect()
    rows.where("attempt = 2").coalesce(1).write.mode("append").parquet(f"{src}/in")
    second = ingest_stream(spark, f"{src}/in", f"{src}/out").collect()
    assert sorted((r.page, r.product_id) for r in first) == [(1, 1), (2, 2)]
    assert [(r.page, r.product_id) for r in second] == [(2, 2)]
    assert spark.read.parquet(f"{src}/out/pages").count() == 3  # the restart read the new file only


def test_a_batch_that_runs_twice_counts_once(spark):
    rows = landed(spark, [("W", 1, 0, "x", 1, 1, 200, _page(1, 1, 2))])
    out = fresh()
    assert product_table(spark, out + "/none").count() == 0
    add_batch(rows, out)
    add_batch(rows, out)
    assert sorted(r.product_id for r in product_table(spark, out).collect()) == [1, 1, 2]


def test_price_history_grows_from_run_to_run(spark):
    def body(price):
        return json.dumps({"Bundles": [{"Products": [{"Stockcode": 1, "Name": "a", "InstorePrice": price}]}]})

    one, two = (landed(spark, [("W", run, 0, "x", 1, 1, 200, body(price))]) for run, price in ((1, 2.0), (2, 3.0)))
    log = spark.createDataFrame([(T0, "shop_w", run, "Completed", "{}", "") for run in (1, 2)], audit.RUN_LOG_SCHEMA)
    store = fresh()

    def merged(pages):
        return [(r.product_id, r.last_run_id, r.last_price, r.min_price, r.runs_seen) for r in price_history(pages, log, store).collect()]

    assert merged(one) == [(1, 1, 2.0, 2.0, 1)]
    assert merged(two) == [(1, 2, 3.0, 2.0, 2)]
    assert merged(one) == [(1, 2, 3.0, 2.0, 2)]


def test_run_monitor_states(spark):
    log = spark.createDataFrame([
        (T0, "shop_w", 1, "Started", "{}", ""), (T0 + dt.timedelta(seconds=5), "shop_w", 1, "Completed", "{}", "x"),
        (T0, "shop_w", 2, "Started", "{}", ""),
        (T0, "shop_c", 3, "Started", "{}", ""), (T0 + dt.timedelta(seconds=5), "shop_c", 3, "Completed", "{}", ""),
        (T0 + dt.timedelta(seconds=5), "shop_c", 3, "Error", "{}", ""),
    ], audit.RUN_LOG_SCHEMA)
    root = fresh()
    log.write.parquet(f"{root}/log")
    got = {(r.namespace, r.run_id): (r.state, r.rows_seen) for r in
           monitor_runs(spark, f"{root}/log/", f"{root}/states", f"{root}/ck").collect()}
    assert got == {("shop_w", 1): ("Completed", 2), ("shop_w", 2): ("Running", 1), ("shop_c", 3): ("Error", 3)}


def test_ingest_run_writes_tables_and_audit(spark, data_dir):
    out = jobs.ingest_catalog_w(spark, f"{data_dir}/sf0.001")
    assert out.count() == jobs.load_row_counts(spark, f"{data_dir}/sf0.001").where("feed = 'W'").agg(
        F.sum("rows")).collect()[0][0]


def test_page_stream_equals_batch_records(spark, data_dir):
    from aisle.operators.history import catalog_records
    from aisle.operators.listings import deny_filter

    folder = f"{data_dir}/odd"
    streamed = jobs.stream_ingest_pages(spark, folder)
    cols = ["feed", "run_id", "category_pos", "slug", "page", "bundle_pos", "record_pos", "product_id", "name"]
    batch = catalog_records(spark.read.parquet(f"{folder}/page_responses.parquet")).where(deny_filter())
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_strict_run_with_a_missing_page_logs_error_and_raises(spark):
    from aisle.plans.ingest import LoadError, Warehouse, ingest_run

    listing = json.dumps({"ListTopLevelPiesCategories": {"Categories": [
        {"NodeId": "1", "UrlFriendlyName": "bakery", "Description": "Bakery"}]}})
    lists = spark.createDataFrame(
        [(1, 1, "W", 1, "u", T0, 200, listing, None)],
        "listing_id bigint, run_id bigint, feed string, attempt int, request string, fetched_at timestamp, "
        "status int, body string, error string")
    page1 = json.dumps({"TotalRecordCount": 30, "Bundles": [{"Products": [{"Stockcode": 1}]}]})
    pages = landed(spark, [("W", 1, 0, "bakery", 1, 1, 200, page1), ("W", 1, 0, "bakery", 2, 1, 500, "")])
    wh = Warehouse(fresh())
    with pytest.raises(LoadError):
        ingest_run(spark, pages, lists, "W", 1, wh, strict=True)
    log = sorted((r.run_id, r.run_status) for r in read_run_log(spark, wh.audit_log).collect())
    assert log == [(1, "Error"), (1, "Started")]
    done = ingest_run(spark, pages, lists, "W", 1, wh)
    assert done.status == "Completed" and done.audit_run_id == 2 and done.tables == {"raw_BakeryProducts": "bakery"}


def test_later_runs_replace_tables_and_refused_runs_touch_none(spark):
    from aisle.plans.ingest import Warehouse, ingest_runs

    def page(run, position, slug, *products):
        return "W", run, position, slug, 1, 1, 200, json.dumps({"Bundles": [{"Products": list(products)}]})

    listing = json.dumps({"ListTopLevelPiesCategories": {"Categories": [
        {"NodeId": "1", "UrlFriendlyName": "a", "Description": "A"}, {"NodeId": "2", "UrlFriendlyName": "b", "Description": "B"}]}})
    lists = spark.createDataFrame(
        [(run, run, "W", 1, "u", T0, 200, listing, None) for run in (1, 2, 3)],
        "listing_id bigint, run_id bigint, feed string, attempt int, request string, fetched_at timestamp, "
        "status int, body string, error string")
    pages = landed(spark, [
        page(1, 0, "a", {"Stockcode": 1, "Old": 1}), page(1, 1, "b", {"Stockcode": 2}, {"Stockcode": 2}),
        page(2, 0, "a", {"Stockcode": 3, "New": {"Field": "x"}}), page(2, 1, "b"),
        page(3, 0, "a", {"Stockcode": 4, "a.b": 1, "a_b": 2}),  # two columns would be called "ab"
        page(4, 0, "a", {"Stockcode": 5})])  # has no listing
    wh = Warehouse(fresh())
    reports, records = ingest_runs(spark, pages, lists, "W", [1, 2, 3, 4], wh)
    assert [(r.audit_run_id, r.status, sorted(r.tables)) for r in reports] == [
        (1, "Completed", ["raw_AProducts", "raw_BProducts"]), (2, "Completed", ["raw_AProducts"]), (3, "Error", []), (4, "Error", [])]
    assert sorted((r.run_id, r.table_name) for r in records.collect()) == [
        (1, "raw_AProducts"), (1, "raw_BProducts"), (1, "raw_BProducts"), (2, "raw_AProducts")]
    a, b = (spark.read.parquet(f"{wh.tables}/shop_w/raw_{x}Products") for x in "AB")
    assert [(r.Stockcode, r.NewField) for r in a.collect()] == [(3, "x")] and "Old" not in a.columns
    assert [(r._run_id, r.Stockcode) for r in b.collect()] == [(1, 2), (1, 2)]
    texts = {(r.run_id, r.run_status): r.run_log for r in read_run_log(spark, wh.audit_log).collect()}
    assert len(texts) == 8 and all(text == "" for (_, status), text in texts.items() if status == "Started")
    assert "category B has no records and is not loaded" in texts[2, "Completed"]
    assert "replaced by run 2" in texts[1, "Completed"] and "clashes" in texts[3, "Error"] and "no accepted" in texts[4, "Error"]
    again, _ = ingest_runs(spark, pages, lists, "W", [1], wh)
    assert again[0].audit_run_id == 5 and [r.Stockcode for r in spark.read.parquet(f"{wh.tables}/shop_w/raw_AProducts").collect()] == [1]
    assert ingest_runs(spark, pages, lists, "W", [], wh) == ([], None)


def tables_folder(spark, pages, log=()):
    """A folder with made-up landed tables."""
    root = fresh()
    pages.write.parquet(f"{root}/page_responses.parquet")
    spark.createDataFrame(list(log), audit.RUN_LOG_SCHEMA).write.parquet(f"{root}/run_log.parquet")
    return root


def test_load_overwrite_skips_runs_whose_tables_clash(spark):
    body = json.dumps({"Bundles": [{"Products": [{"Stockcode": 1, "Name": "a"}, {"Stockcode": 1, "Name": "a"}]}]})
    pages = landed(spark, [("W", 1, 0, "fruit-veg", 1, 1, 200, body), ("W", 1, 1, "Fruit-Veg", 1, 1, 200, body),
                           ("W", 2, 0, "fruit-veg", 1, 1, 200, body)])
    root = tables_folder(spark, pages)
    rows = jobs.load_overwrite(spark, root).collect()
    assert [(r.run_id, r.table_name, r.record_pos) for r in sorted(rows)] == [(2, "raw_FruitVegProducts", 0), (2, "raw_FruitVegProducts", 1)]
    with pytest.raises(ValueError):
        jobs.load_overwrite(spark, root, load_method="append")


def test_every_category_table_has_its_own_columns_and_a_second_load_replaces_them(spark):
    def page(position, slug, *products):
        return "W", 7, position, slug, 1, 1, 200, json.dumps({"Bundles": [{"Products": list(products)}]})

    first = landed(spark, [
        page(0, "fruit-veg", {"Stockcode": 1, "Name": "a", "page": 9, "Rating": {"Average": 4.5}, "id": 1, "ID": "x"}),
        page(1, "café", {"Stockcode": 2, "Name": "b", "Unit": "Each"}, {"Stockcode": 2, "Name": "b"})])
    root = f"{fresh()}/tables"
    rows = sorted(tuple(r) for r in load_category_tables(first, root).collect())
    assert rows == [(7, "raw_CaféProducts", "café", 1, 1, 0, 0, 2, "b"), (7, "raw_CaféProducts", "café", 1, 1, 0, 1, 2, "b"),
                    (7, "raw_FruitVegProducts", "fruit-veg", 0, 1, 0, 0, 1, "a")]
    fruit = spark.table("shop_w_run7.raw_FruitVegProducts")
    assert {c for c in fruit.columns if c[0] != "_"} == {"Stockcode", "Name", "page", "RatingAverage", "ID", "id2"}
    assert fruit.select("Stockcode", "page", "RatingAverage").collect() == [(1, 9, 4.5)]
    assert spark.table("shop_w_run7.raw_Cafu00e9Products").where("Unit = 'Each'").count() == 1
    load_category_tables(landed(spark, [page(0, "fruit-veg", {"Stockcode": 3, "Brand": "c"})]), root)
    again = spark.table("shop_w_run7.raw_FruitVegProducts")
    assert {c for c in again.columns if c[0] != "_"} == {"Stockcode", "Brand"} and [r.Brand for r in again.collect()] == ["c"]


def test_product_fields_named_like_landed_columns_load(spark):
    tile = {"_type": "PRODUCT", "ID": "x", "id": 5, "name": "a", "page": 3, "slug": "own", "_slug": "odd", "a.b": 1, "a": {"b": 2}, "pricing": {"now": 2.5}}
    body = json.dumps({"pageProps": {"searchResults": {"noOfResults": 1, "results": [tile]}}})
    root = tables_folder(spark, landed(spark, [("C", 1, 0, "bakery", 1, 1, 200, body)]))
    listing = json.dumps({"catalogGroupView": [{"seoToken": "bakery"}]})
    spark.createDataFrame([(1, 1, "C", 1, "", T0, 200, listing, None)], (
        "listing_id bigint, run_id bigint, feed string, attempt int, request string, fetched_at timestamp, status int, body string, error string"
    )).write.parquet(f"{root}/listing_responses.parquet")
    assert [tuple(r) for r in jobs.ingest_catalog_c(spark, root).collect()] == [("raw_BakeryProducts", 1, "bakery", 0, 1, 0, 5, "a", 2.5)]


def test_a_target_keeps_the_last_run_that_has_it(spark):
    def body(code):
        return json.dumps({"Bundles": [{"Products": [{"Stockcode": code}] if code else []}]})

    pages = landed(spark, [("W", 1, 0, "a", 1, 1, 200, body(1)), ("W", 1, 1, "b", 1, 1, 200, body(2)),
                           ("W", 2, 0, "a", 1, 1, 200, body(3)), ("W", 2, 1, "b", 1, 1, 200, body(None))])
    rows = jobs.load_per_category(spark, tables_folder(spark, pages)).collect()
    assert sorted((r.slug, r.source_run_id, r.product_id) for r in rows) == [("a", 2, 3), ("b", 1, 2)]


def test_appending_leaves_earlier_log_rows_as_they_are(spark):
    config = '{"api_key": "made up for the test"}'
    root = tables_folder(spark, landed(spark, []), [(T0, "shop_w", 4, "Started", config, "")])
    rows = sorted(jobs.run_log_append(spark, root).collect(), key=lambda r: r.run_id)
    assert [(r.run_id, r.run_config == config) for r in rows] == [(4, True), (5, False)]


def test_quarantine_holds_the_rejected_responses(spark):
    pages = landed(spark, [("W", 1, 0, "a", 1, 1, 500, None), ("W", 1, 0, "a", 1, 2, 200, '{"Bundles": []}'),
                           ("W", 1, 0, "a", 2, 1, 200, '{"Bundles": []} x')])
    rows = jobs.quarantine_rejected_responses(spark, tables_folder(spark, pages)).collect()
    assert sorted((r.page, r.reason, r.recovered) for r in rows) == [(1, "http", True), (2, "bad_body", False)]


def test_manifests_name_the_categories_to_export(spark):
    from aisle.plans.exports import export_by_manifest

    def page(run, position, slug, number=1):
        bundles = [{"Name": f"{slug}-{number}", "Products": None, "Extra": {"x": [1, None]}}, None, {"Products": []}]
        return "W", run, position, slug, number, 1, 200, json.dumps({"Bundles": bundles})

    pages = landed(spark, [page(1, 0, "bakery"), page(1, 0, "bakery", 2), page(1, 1, "specials"), page(1, 2, "Bakery"), page(2, 0, "bakery"), page(2, 3, "pet")])
    entries = [json.dumps([{"url": f"/shop/browse/{slug}"} for slug in slugs]) for slugs in (["bakery", "specials", "bakery"], ["bakery", "gone"], ["pet"])]
    manifests = spark.createDataFrame(
        [(k, f"m{k}", text) for k, text in enumerate([*entries[:2], entries[2] + " not JSON", None])], "manifest_id bigint, path string, content string")
    rows = export_by_manifest(manifests, pages, f"{fresh()}/all").collect()
    want = [(run, slug, number, k) for run, slug, number in [(1, "bakery", 1), (1, "bakery", 2), (1, "specials", 1), (2, "bakery", 1)] for k in (0, 2)]
    assert sorted((r.run_id, r.slug, r.page, r.bundle_pos) for r in rows) == want
    assert {json.dumps(json.loads(r.bundle_json), sort_keys=True) for r in rows if r.slug == "specials"} == {
        '{"Extra": {"x": [1, null]}, "Name": "specials-1", "Products": null}', '{"Products": []}'}
    first = export_by_manifest(manifests, pages, f"{fresh()}/first", n=1).select("slug").distinct().collect()
    assert [r.slug for r in first] == ["bakery"]


def test_a_resumed_run_asks_for_missing_pages_and_starts_again(spark):
    body = json.dumps({"TotalRecordCount": 70, "Bundles": []})
    pages = landed(spark, [("W", 1, 0, "a", 1, 1, 200, body), ("W", 1, 0, "a", 3, 1, 200, body), ("W", 2, 0, "a", 1, 1, 200, body)])
    later = T0 + dt.timedelta(hours=1)
    root = tables_folder(spark, pages, [
        (T0, "shop_w", 1, "Started", "{}", ""), (later, "shop_w", 1, "Error", "{}", "lost"),
        (T0, "shop_w", 2, "Started", "{}", ""), (later, "shop_w", 2, "Completed", "{}", "")])
    listing = json.dumps({"ListTopLevelPiesCategories": {"Categories": [{"UrlFriendlyName": "a"}, {"UrlFriendlyName": "b"}]}})
    spark.createDataFrame([(run, run, "W", 1, "", T0, 200, listing, None) for run in (1, 2)], (
        "listing_id bigint, run_id bigint, feed string, attempt int, request string, fetched_at timestamp, status int, body string, error string"
    )).write.parquet(f"{root}/listing_responses.parquet")
    work = fresh()
    assert sorted(map(tuple, jobs.resume_stopped_run(spark, root, work).collect())) == [("W", 1, 0, "a", 2), ("W", 1, 1, "b", 1)]
    log = read_run_log(spark, f"{work}/run_log").collect()
    assert len(log) == 5 and sorted(r.run_timestamp > later for r in log if (r.run_id, r.run_status) == (1, "Started")) == [False, True]


@pytest.fixture
def small_partitions(spark):
    """Keeps all shuffle partitions apart, as they are when they are large."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def _many_pages(spark):
    body = json.dumps({"Bundles": [{"Products": [{"Stockcode": 1, "Name": "a"}]}]})
    return landed(spark, [("W", 1, 0, "bakery", page, 1, 200, body) for page in range(1, 41)])


def test_an_export_of_few_pages_is_one_file(spark, small_partitions):
    out = export_runs(_many_pages(spark), f"{fresh()}/export")
    assert out.count() == 40 and len(out.inputFiles()) == 1


def test_a_table_of_few_pages_is_one_file(spark, small_partitions):
    out = load_category_tables(_many_pages(spark), f"{fresh()}/tables")
    assert out.count() == 40 and len(out.inputFiles()) == 1


def test_a_batch_keeps_no_bodies_while_it_is_written(spark, monkeypatch):
    rows, kept = landed(spark, [("W", 1, 0, "bakery", 1, 1, 200, _page(1, 2))]), []
    persist = type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *level: kept.append(df.schema.simpleString()) or persist(df, *level))
    add_batch(rows, out := fresh())
    assert product_table(spark, out).count() == 2
    assert kept and not any("body" in schema or "variant" in schema for schema in kept)
