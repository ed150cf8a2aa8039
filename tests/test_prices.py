"""Price and name jobs against plain loops over the odd tables and over small made-up products."""

import datetime as dt
import json
import math
import random
import re
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_rules import landed
from test_sinks import tables_folder

from aisle import jobs
from aisle.operators import matching
from aisle.operators.history import catalog_records
from aisle.plans.versions import add_month_summaries, product_versions
from aisle.sources.tables import page_responses, run_log


def real(value):
    return None if value is None or math.isnan(value) else value


RUN_TIME = dt.datetime(2026, 1, 1)


def made_up(spark):
    """Made-up runs of both stores in which a few products come, go and change their prices."""
    rng, pages, log = random.Random(8), [], []
    for run in range(1, 13):
        for feed in "WC":
            found = []
            for pid in range(12):
                if rng.random() < 0.7:
                    price, was = rng.choice([1.0, 1.5, 2.0, float("nan"), None]), rng.choice([None, 1.0, 2.5])
                    name, special = f"Item {pid % 5}", rng.random() < 0.6
                    size = rng.choice(["1kg", "2kg"])
                    if feed == "W":
                        found.append({"Products": [None, {"Stockcode": pid, "Name": name, "Brand": size, "PackageSize": size, "InstorePrice": price,
                                                          "InstoreWasPrice": was, "IsOnSpecial": special}]})
                    else:
                        found.append({"_type": "PRODUCT", "id": pid, "name": name.upper(), "brand": size, "size": size,
                                      "pricing": {"now": price, "was": was, "onlineSpecial": special}})
            half = len(found) // 2
            for place, part in enumerate([found[:half], found[half:]]):
                body = {"Bundles": part} if feed == "W" else {"pageProps": {"searchResults": {"results": part}}}
                pages.append((feed, run, place, f"s{(run + place) % 3}", 1, 1, 200, json.dumps(body)))
            if run % 5:
                log.append((RUN_TIME, f"shop_{feed.lower()}", run, "Completed", "{}", ""))
    late = F.timestamp_seconds(F.unix_seconds("fetched_at") + F.col("run_id") % 4 * 3600)  # runs out of order, some at one time
    return tables_folder(spark, landed(spark, pages).withColumn("fetched_at", late), log)


@pytest.fixture(scope="module", params=["odd", "made up"])
def folder(request, spark, data_dir):
    return f"{data_dir}/odd" if request.param == "odd" else made_up(spark)


@pytest.fixture(scope="module")
def records(folder):
    """All product records as plain dictionaries."""
    best = {}
    for r in pd.read_parquet(f"{folder}/page_responses.parquet").itertuples():
        try:
            doc = json.loads(r.body) if r.status == 200 else {}
            found = doc["Bundles"] if r.feed == "W" else doc["pageProps"]["searchResults"]["results"]
        except (ValueError, KeyError, TypeError):
            continue
        rank = r.attempt, r.fetched_at, r.response_id
        page = r.feed, r.run_id, r.category_pos, r.page
        if isinstance(found, list) and (page not in best or best[page][0] < rank):
            best[page] = rank, r.slug, found
    out = []
    for (feed, run, pos, page), (_, slug, found) in best.items():
        if feed == "W":
            for b, bundle in enumerate(found):
                for i, p in enumerate((bundle or {}).get("Products") or []):
                    if p:
                        out.append(dict(
                            feed="W", id=p.get("Stockcode"), name=p.get("Name"), brand=p.get("Brand"), price=real(p.get("InstorePrice")),
                            was=real(p.get("InstoreWasPrice")), special=p.get("IsOnSpecial") is True, size=p.get("PackageSize"),
                            unit=p.get("InstoreCupString") if p.get("InstoreHasCupPrice") is True else None,
                            place=(pos, page, b, i), run=run, slug=slug))
        else:
            for i, t in enumerate(found):
                if t and t.get("_type") == "PRODUCT":
                    price = t.get("pricing") or {}
                    out.append(dict(
                        feed="C", id=t.get("id"), name=t.get("name"), brand=t.get("brand"), price=real(price.get("now")),
                        was=real(price.get("was")), special=price.get("onlineSpecial") is True, size=t.get("size"),
                        unit=price.get("comparable"), place=(pos, page, 0, i), run=run, slug=slug))
    return out


@pytest.fixture(scope="module")
def times(folder):
    """Time of every completed run."""
    log = pd.read_parquet(f"{folder}/run_log.parquet")
    done = {("W" if n == "shop_w" else "C", r) for n, r, s in zip(log.namespace, log.run_id, log.run_status) if s == "Completed"}
    pages = pd.read_parquet(f"{folder}/page_responses.parquet", columns=["feed", "run_id", "fetched_at"])
    first = pages.groupby(["feed", "run_id"]).fetched_at.min()
    return {k: t.tz_localize(None).to_pydatetime() for k, t in first.items() if k in done}


def by_product(records, times):
    """(feed, id) -> [((time, run), records there)] in order, for completed runs."""
    seen = defaultdict(lambda: defaultdict(list))
    for r in records:
        if r["id"] is not None and (r["feed"], r["run"]) in times:
            seen[r["feed"], r["id"]][times[r["feed"], r["run"]], r["run"]].append(r)
    return {k: sorted(v.items(), key=lambda x: x[0]) for k, v in seen.items()}


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def low(values):
    return min((v for v in values if v is not None), default=None)


def test_special_offer_periods(spark, folder, records, times):
    want = []
    for (feed, pid), runs in by_product(records, times).items():
        period = []
        for at, found in [*runs, (None, [])]:
            if any(r["special"] for r in found):
                period.append((at, found))
            elif period:
                price = low(r["price"] for _, f in period for r in f)
                (t1, first), (t2, last) = period[0][0], period[-1][0]
                want.append((feed, pid, first, last, t1, t2, len(period), price, at is None))
                period = []
    assert want and rows(jobs.special_offer_periods(spark, folder)) == sorted(want, key=str)


def test_was_price_audit(spark, folder, records, times):
    want = []
    for (feed, pid), runs in by_product(records, times).items():
        before = None
        for (_, run), found in runs:
            was = [r["was"] for r in found if None not in (r["was"], r["price"]) and r["was"] > r["price"]]
            if was:
                verdict = "unknown" if before is None else "charged" if before >= max(was) else "never charged"
                want.append((feed, run, pid, low(r["price"] for r in found), max(was), before, verdict))
            before = max([r["price"] for r in found if r["price"] is not None] + [before] * (before is not None), default=None)
    assert want and rows(jobs.was_price_audit(spark, folder)) == sorted(want, key=str)


def test_category_price_index(spark, folder, records, times):
    priced = defaultdict(dict)
    for r in records:
        if r["id"] is not None and r["price"] and (r["feed"], r["run"]) in times:
            here = priced[r["feed"], r["slug"], times[r["feed"], r["run"]], r["run"]]
            here[r["id"]] = min(here.get(r["id"], math.inf), r["price"])
    want, last = {}, {}
    for (feed, slug, _, run), now in sorted(priced.items()):
        before, index = last.get((feed, slug), ({}, 100.0))
        both = now.keys() & before.keys()
        if both:
            index *= math.exp(sum(math.log(now[i] / before[i]) for i in both) / len(both))
        want[feed, slug, run] = len(both), index
        last[feed, slug] = now, index
    got = {(r.feed, r.slug, r.run_id): (r.matched_products, r.price_index) for r in jobs.category_price_index(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9) for k in want)


def unit_price(text):
    found = re.fullmatch(r"\$([\d.]+)(?:/|per)([\d.]+)(kg|g|ml|l|ea)", "".join((text or "").lower().split()))
    if not found or not float(found[2]):
        return None
    unit = {"kg": "g", "l": "ml"}.get(found[3], found[3])
    size = float(found[2]) * (1000 if found[3] in ("kg", "l") else 1)
    return unit, round(float(found[1]) * (1 if unit == "ea" else 100) / size, 4)


def test_unit_price_ranking(spark, folder, records):
    best = {}
    for r in records:
        parsed = unit_price(r["unit"])
        if parsed and r["id"] is not None:
            key = r["feed"], r["run"], r["slug"], parsed[0], r["id"]
            best[key] = min(best.get(key, math.inf), parsed[1])
    groups = defaultdict(list)
    for key, price in best.items():
        groups[key[:4]].append(price)
    want = [(*key, price, 1 + sum(p < price for p in groups[key[:4]])) for key, price in best.items()]
    assert rows(jobs.unit_price_ranking(spark, folder)) == sorted(want, key=str)


def test_store_prices_over_time(spark, folder, records, times):
    prices = {}
    for r in records:
        name = " ".join((r["name"] or "").lower().split())
        if name and r["price"] is not None and (r["feed"], r["run"]) in times:
            key = r["feed"], r["run"], name
            prices[key] = min(prices.get(key, math.inf), r["price"])
    named = defaultdict(list)
    for (feed, run, name), price in prices.items():
        named[feed, name].append((times[feed, run], run, price))
    want = []
    for (feed, run, name), price in prices.items():
        at = times[feed, run]
        known = [x for x in named["C" if feed == "W" else "W", name] if x[0] <= at]
        if known:
            want.append((feed, run, name, at, price, *max(known)[1:]))
    assert want and rows(jobs.store_prices_over_time(spark, folder)) == sorted(want, key=str)


def test_compare_store_prices(spark, folder, records, times):
    stores = {"W": {}, "C": {}}
    for (feed, pid), runs in by_product(records, times).items():
        for _, found in runs:
            offers = [(r["price"], r["name"]) for r in found if r["price"] is not None and r["name"] is not None]
            if offers:
                stores[feed][pid] = min(offers)
    cheapest = {}
    for pid, (price, name) in stores["C"].items():
        key = frozenset(name.lower().split())
        cheapest[key] = min(cheapest.get(key, (math.inf,)), (price, pid, name))
    want = []
    for pid, (price, name) in stores["W"].items():
        words = set(name.lower().split())
        close = [(-len(words & w) / len(words | w), *c) for w, c in cheapest.items() if 5 * len(words & w) >= 4 * len(words | w)]
        if close:
            distance, other, cid, cname = min(close)
            want.append((pid, cid, name, cname, -distance, price, other, "W" if price < other else "C" if price > other else "same"))
    assert want and rows(jobs.compare_store_prices(spark, folder)) == sorted(want, key=str)


def test_similar_word_sets_are_all_found(spark):
    rng = random.Random(2)
    sets = {tuple(sorted(rng.sample("abcdefghij", rng.randrange(1, 10)))) for _ in range(150)}
    frame = spark.createDataFrame([(list(s),) for s in sets], "words array<string>")
    got = {(tuple(r.words), tuple(r.other_words)) for r in matching.similar_word_sets(frame, frame).collect()}
    assert got == {(a, b) for a in sets for b in sets if 5 * len({*a} & {*b}) >= 4 * len({*a} | {*b})}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_spellings_are_all_found(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 13))) for _ in range(250)}
    texts |= {t[:3] + "x" + t[3:] for t in list(texts)[:60]} | {t[1:] for t in list(texts)[:60]} - {""}
    got = {(frozenset((r.text, r.other)), r.distance) for r in matching.similar_spellings(spark.createDataFrame([(t,) for t in texts], "t string")).collect()}
    want = {(frozenset((a, b)), edits(a, b)) for a in texts for b in texts if a < b and edits(a, b) <= min(2, max(len(a), len(b)) // 5)}
    assert got == want


def test_the_commoner_spelling_comes_first(spark):
    pages = []
    for place, brands in enumerate([("Golden  valley", "GOLDEN VALLEY", "Golden Valey", None, " "), ("Nestle", "Nestlé", "Aro", "Ara")]):
        products = [{"Stockcode": 100 * place + k, "Brand": b} for k, b in enumerate(brands)]
        pages.append(("W", 1, place, f"s{place}", 1, 1, 200, json.dumps({"Bundles": [{"Products": products}]})))
    got = rows(jobs.brand_spelling_variants(spark, tables_folder(spark, landed(spark, pages))))
    assert got == [("Golden Valley", "Golden Valey", 1, 2, 1), ("Nestle", "Nestlé", 1, 1, 1)]


def test_product_versions_in_any_order_of_merging(spark, folder, records, times):
    want = []
    for (feed, pid), runs in by_product(records, times).items():
        versions = []
        for (at, run), found in runs:
            first = min(found, key=lambda r: r["place"])
            values = tuple(first[c] for c in ("slug", "name", "brand", "size", "price"))
            if not versions or versions[-1][2] != values:
                versions.append((run, at, values))
        ends = [at for _, at, _ in versions[1:]] + [None]
        want += [(feed, pid, run, at, end, *values) for (run, at, values), end in zip(versions, ends, strict=True)]
    assert rows(jobs.product_versions(spark, folder)) == sorted(want, key=str)
    store, pages, log = tempfile.mkdtemp(prefix="run-", dir="/tmp"), page_responses(spark, folder), run_log(spark, folder)
    for late in ("run_id % 3 = 1", "run_id % 3 = 0", "run_id % 3 > 0"):  # the last one brings runs again
        merged = product_versions(pages.where(late), log, store)
    assert rows(merged) == sorted(want, key=str)


def test_months_are_estimated_from_stored_summaries(spark, folder):
    seen = defaultdict(set)
    for r in catalog_records(page_responses(spark, folder)).where("product_id is not null").collect():
        seen[r.feed, r.fetched_at.date().replace(day=1)].add(r.product_id)
    want = {(f, a, b): len(set().union(*(ids for (g, m), ids in seen.items() if g == f and a <= m <= b)))
            for f, a in seen for g, b in seen if f == g and a <= b}
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    add_month_summaries(page_responses(spark, folder).where("run_id % 2 = 0"), store)
    got = {(r.feed, r.first_month, r.last_month): r.products for r in jobs.products_seen_over_months(spark, folder, store).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= max(0.05 * n, 0.5) for k, n in want.items())
    rows_before = spark.read.parquet(f"{store}/summaries").count()
    jobs.products_seen_over_months(spark, folder, store)
    assert spark.read.parquet(f"{store}/summaries").count() == rows_before
