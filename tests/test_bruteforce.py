"""JSON-heavy queries against plain-Python versions over the odd tables."""

import json
import math

import pandas as pd
import pytest

from aisle import jobs

W_DENY = {"specials", "front-of-store", "mother-s-day"}
C_DENY = {"dropped-locked", "back-to-school"}


def _numbers_as_floats(value):
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, list):
        return [_numbers_as_floats(v) for v in value]
    return {k: _numbers_as_floats(v) for k, v in value.items()}


def canon(value) -> str:
    """JSON text that compares equal for equal JSON values (2 and 2.0 alike)."""
    return json.dumps(_numbers_as_floats(value), sort_keys=True)


@pytest.fixture(scope="module")
def landed(data_dir):
    pr = pd.read_parquet(f"{data_dir}/odd/page_responses.parquet").drop_duplicates("response_id")

    def parse(row):
        if row.status != 200 or row.body is None:
            return None
        try:
            doc = json.loads(row.body)
        except ValueError:
            return None
        if not isinstance(doc, dict):
            return None
        if row.feed == "W":
            recs = doc.get("Bundles")
        else:
            recs = ((doc.get("pageProps") or {}).get("searchResults") or {})
            recs = recs.get("results") if isinstance(recs, dict) else None
        return recs if isinstance(recs, list) else None

    pr["recs"] = [parse(r) for r in pr.itertuples()]
    return pr


@pytest.fixture(scope="module")
def counted(landed):
    acc = landed[landed.recs.notna()].sort_values(["attempt", "fetched_at", "response_id"])
    return acc.groupby(["feed", "run_id", "category_pos", "page"]).tail(1)


def w_products(counted):
    for r in counted[counted.feed == "W"].itertuples():
        for b, bundle in enumerate(r.recs):
            if not isinstance(bundle, dict):
                continue
            for i, p in enumerate(bundle.get("Products") or []):
                if p is not None:
                    yield r, b, i, p


def leaves(obj, prefix="", empty_leaf=False):
    for k, v in obj.items():
        path = f"{prefix}{k}"
        if isinstance(v, dict) and (v or not empty_leaf):
            yield from leaves(v, path + ".", empty_leaf)
        else:
            yield path, v


def test_products_bundled(spark, data_dir, counted):
    got = sorted((r.run_id, r.category_pos, r.page, r.bundle_pos, r.record_pos, r.stockcode, r.name, r.brand,
                  canon(json.loads(r.barcode_json)), canon(json.loads(r.product_json)))
                 for r in jobs.products_bundled(spark, f"{data_dir}/odd").collect())
    want = sorted((r.run_id, r.category_pos, r.page, b, i, p.get("Stockcode"), p.get("Name"), p.get("Brand"),
                   canon(p.get("Barcode")), canon(p)) for r, b, i, p in w_products(counted))
    assert got == want


def test_flatten_records(spark, data_dir, counted):
    got = sorted((r.run_id, r.category_pos, r.page, r.bundle_pos, r.record_pos, r.path, canon(json.loads(r.value_json)))
                 for r in jobs.flatten_records(spark, f"{data_dir}/odd").collect())
    want = sorted((r.run_id, r.category_pos, r.page, b, i, path, canon(v))
                  for r, b, i, p in w_products(counted) for path, v in leaves(p))
    assert got == want


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_product_schema_by_category(spark, data_dir, counted):
    acc = {}
    for r in counted.itertuples():
        if r.feed == "W":
            recs = [p for _, _, _, p in w_products(counted[counted.response_id == r.response_id])]
        else:
            recs = [t for t in r.recs if t is not None and t.get("_type") == "PRODUCT"]
        for rec in recs:
            for path, v in leaves(rec, empty_leaf=True):
                k = (r.feed, r.slug, path)
                kinds, n, first = acc.get(k, (set(), 0, None))
                first = r.fetched_at if first is None else min(first, r.fetched_at)
                acc[k] = (kinds | {kind(v)}, n + 1, first)
    want = sorted((f, s, p, tuple(sorted(k)), n) for (f, s, p), (k, n, _) in acc.items())
    got = sorted((r.feed, r.slug, r.path, tuple(r.kinds), r.records_with_path)
                 for r in jobs.product_schema_by_category(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_bundles_raw(spark, data_dir, counted):
    got = sorted((r.run_id, r.category_pos, r.page, r.bundle_pos, r.product_count, canon(json.loads(r.bundle_json)))
                 for r in jobs.bundles_raw(spark, f"{data_dir}/odd").collect())
    want = sorted((r.run_id, r.category_pos, r.page, b, sum(p is not None for p in (bundle.get("Products") or [])),
                   canon(bundle))
                  for r in counted[counted.feed == "W"].itertuples()
                  for b, bundle in enumerate(r.recs) if bundle is not None)
    assert got == want


def test_final_page_responses(spark, data_dir, landed):
    landed = landed.assign(ok=landed.recs.notna())
    ordered = landed.sort_values(["ok", "attempt", "fetched_at", "response_id"])
    last = ordered.groupby(["feed", "run_id", "category_pos", "page"]).tail(1)
    counts = landed.groupby(["feed", "run_id", "category_pos", "page"]).response_id.nunique()
    want = sorted((r.feed, r.run_id, r.category_pos, r.page, r.response_id, bool(r.ok),
                   int(counts[(r.feed, r.run_id, r.category_pos, r.page)])) for r in last.itertuples())
    got = sorted((r.feed, r.run_id, r.category_pos, r.page, r.response_id, r.accepted, r.attempts)
                 for r in jobs.final_page_responses(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_top_discounts(spark, data_dir, counted):
    best = {}
    for r, _, _, p in w_products(counted):
        price, was = p.get("InstorePrice"), p.get("InstoreWasPrice")
        if not all(isinstance(x, (int, float)) and not isinstance(x, bool) and not math.isnan(x) for x in (price, was)):
            continue
        if not (was > 0 and price < was):
            continue
        key = (r.run_id, r.slug, p.get("Stockcode"))
        d = 1 - price / was
        if key not in best or d > best[key]:
            best[key] = d
    groups = {}
    for (run, slug, stock), d in best.items():
        groups.setdefault((run, slug), []).append((-d, stock))
    want = sorted((run, slug, i + 1, stock, round(-nd, 9)) for (run, slug), items in groups.items()
                  for i, (nd, stock) in enumerate(sorted(items)[:10]))
    got = sorted((r.run_id, r.slug, r.rank, r.stockcode, round(r.discount, 9))
                 for r in jobs.top_discounts_per_category(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_catalog_current_state(spark, data_dir, counted):
    log = pd.read_parquet(f"{data_dir}/odd/run_log.parquet")
    done = {("W" if ns == "shop_w" else "C", rid) for ns, rid in
            log[log.run_status == "Completed"][["namespace", "run_id"]].itertuples(index=False)}
    landed_all = pd.read_parquet(f"{data_dir}/odd/page_responses.parquet")
    times = landed_all.groupby(["feed", "run_id"]).fetched_at.min().to_dict()
    recs = []
    for r in counted.itertuples():
        deny = W_DENY if r.feed == "W" else C_DENY
        if r.slug in deny or (r.feed, r.run_id) not in done:
            continue
        if r.feed == "W":
            for rr, b, i, p in w_products(counted[counted.response_id == r.response_id]):
                recs.append((r.feed, r.slug, r.run_id, r.page, b, i, p.get("Stockcode")))
        else:
            for i, t in enumerate(r.recs):
                if t is not None and t.get("_type") == "PRODUCT":
                    recs.append((r.feed, r.slug, r.run_id, r.page, None, i, t.get("id")))
    holder = {}
    for f, s, run, *_ in recs:
        if (f, s) not in holder or (times[(f, run)], run) > (times[(f, holder[(f, s)])], holder[(f, s)]):
            holder[(f, s)] = run
    want = sorted(x for x in recs if holder[(x[0], x[1])] == x[2])
    got = sorted((r.feed, r.slug, r.source_run_id, r.page, r.bundle_pos, r.record_pos, r.product_id)
                 for r in jobs.catalog_current_state(spark, f"{data_dir}/odd").collect())
    assert got == want


def shorten(path):
    from aisle.functions.names import SHORTEN_RULES

    for old, new in SHORTEN_RULES:
        path = path.replace(old, new)
    return path


def test_union_pages(spark, data_dir, counted):
    keys, totals = {}, {}
    for r, _, _, p in w_products(counted):
        totals[(r.run_id, r.slug)] = totals.get((r.run_id, r.slug), 0) + 1
        for k in p:
            keys[(r.run_id, r.slug, k)] = keys.get((r.run_id, r.slug, k), 0) + 1
    want = sorted((run, slug, k, n, totals[(run, slug)]) for (run, slug, k), n in keys.items())
    got = sorted(tuple(r) for r in jobs.union_pages(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_shorten_columns(spark, data_dir, counted):
    want = sorted({(r.run_id, r.slug, path, shorten(path)) for r, _, _, p in w_products(counted) for path, _ in leaves(p)})
    got = sorted(tuple(r) for r in jobs.shorten_columns(spark, f"{data_dir}/odd").collect())
    assert got == want


def test_brand_directory(spark, data_dir, counted):
    agg = {}
    for r in counted.itertuples():
        if r.feed == "W":
            items = [(p.get("Stockcode"), p.get("Brand")) for _, _, _, p in w_products(counted[counted.response_id == r.response_id])]
        else:
            items = [(t.get("id"), t.get("brand")) for t in r.recs if t is not None and t.get("_type") == "PRODUCT"]
        for pid, brand in items:
            name = "" if brand is None else " ".join(w.capitalize() for w in brand.split())
            ids, n = agg.get((r.feed, name), (set(), 0))
            agg[(r.feed, name)] = (ids | ({pid} if pid is not None else set()), n + 1)
    want = sorted((f, b, len(ids), n) for (f, b), (ids, n) in agg.items())
    got = sorted(tuple(r) for r in jobs.brand_directory(spark, f"{data_dir}/odd").collect())
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_distinct_products_within_bound(spark, data_dir, scale):
    from pyspark.sql import functions as F

    from aisle.operators.history import catalog_records

    folder = f"{data_dir}/{scale}"
    exact = {(r.feed, r.slug): (r.records, r.n) for r in catalog_records(spark.read.parquet(
        f"{folder}/page_responses.parquet")).groupBy("feed", "slug").agg(
        F.count("*").alias("records"), F.count_distinct("product_id").alias("n")).collect()}
    got = {(r.feed, r.slug): (r.records, r.approx_products) for r in jobs.approx_distinct_products(spark, folder).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, (records, approx) in got.items():
        assert records == exact[key][0] and approx >= 1
        close += abs(approx - exact[key][1]) <= 0.05 * exact[key][1]
    assert close >= 0.95 * len(got)


def _run_prices(data_dir, counted):
    log = pd.read_parquet(f"{data_dir}/odd/run_log.parquet")
    done = {("W" if ns == "shop_w" else "C", rid) for ns, rid in
            log[log.run_status == "Completed"][["namespace", "run_id"]].itertuples(index=False)}
    landed_all = pd.read_parquet(f"{data_dir}/odd/page_responses.parquet")
    times = landed_all.groupby(["feed", "run_id"]).fetched_at.min().to_dict()
    prices = {}
    for r in counted.itertuples():
        if (r.feed, r.run_id) not in done:
            continue
        if r.feed == "W":
            items = [(p.get("Stockcode"), p.get("InstorePrice"))
                     for _, _, _, p in w_products(counted[counted.response_id == r.response_id])]
        else:
            items = [(t.get("id"), (t.get("pricing") or {}).get("now") if isinstance(t.get("pricing"), dict) else None)
                     for t in r.recs if t is not None and t.get("_type") == "PRODUCT"]
        for pid, price in items:
            if pid is None:
                continue
            key = (r.feed, pid, r.run_id)
            real = price if isinstance(price, (int, float)) and not isinstance(price, bool) and not math.isnan(price) else None
            old = prices.get(key, "missing")
            prices[key] = real if old == "missing" else (old if real is None else (real if old is None else min(old, real)))
    return prices, times


def test_price_changes(spark, data_dir, counted):
    prices, times = _run_prices(data_dir, counted)
    series = {}
    for (feed, pid, run), price in prices.items():
        if price is not None:
            series.setdefault((feed, pid), []).append((times[(feed, run)], run, float(price)))
    want = []
    for (feed, pid), items in series.items():
        items.sort()
        for (t0, r0, p0), (t1, r1, p1) in zip(items, items[1:]):
            if p0 != p1:
                want.append((feed, pid, r0, r1, round(p0, 9), round(p1, 9)))
    got = sorted((r.feed, r.product_id, r.prev_run_id, r.run_id, round(r.prev_price, 9), round(r.price, 9))
                 for r in jobs.price_changes_between_runs(spark, f"{data_dir}/odd").collect())
    assert got == sorted(want)


def test_product_price_history(spark, data_dir, counted):
    prices, times = _run_prices(data_dir, counted)
    hist = {}
    for (feed, pid, run), price in prices.items():
        hist.setdefault((feed, pid), []).append((times[(feed, run)], run, price))
    want = []
    for (feed, pid), items in hist.items():
        items.sort(key=lambda x: (x[0], x[1]))
        real = [p for _, _, p in items if p is not None]
        last = items[-1]
        want.append((feed, pid, last[1], None if last[2] is None else round(float(last[2]), 9),
                     round(float(min(real)), 9) if real else None, len({r for _, r, _ in items})))
    got = [(r.feed, r.product_id, r.last_run_id, None if r.last_price is None else round(r.last_price, 9),
            None if r.min_price is None else round(r.min_price, 9), r.runs_seen)
           for r in jobs.product_price_history(spark, f"{data_dir}/odd").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
