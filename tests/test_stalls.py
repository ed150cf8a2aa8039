"""Stalled runs against a plain loop over all signs of life."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pandas as pd
import pytest

from aisle import jobs
from aisle.streaming.stalls import SIGNS, stalls

LIMIT = dt.timedelta(minutes=30)


def plain(signs):
    runs, latest = defaultdict(lambda: defaultdict(list)), max(s[2] for s in signs)
    for feed, run, at, response, closing in signs:
        runs[feed, run][at].append((response, closing))
    out = []
    for (feed, run), found in runs.items():
        times = sorted(found)
        for at, after in zip(times, [*times[1:], None]):
            if (after or latest) - at > LIMIT and not any(closing for _, closing in found[at]):
                seen = {r for t in times if t <= at for r, _ in found[t] if r is not None}
                out.append((feed, run, at, after, len(seen)))
    return sorted(out, key=str)


def test_stalls_match_a_plain_loop(spark):
    rng, start = random.Random(6), dt.datetime(2026, 1, 1)
    signs = []
    for k in range(400):
        at = start + dt.timedelta(minutes=rng.choice([0, 30, 60, 90, rng.randrange(3000)]))
        signs.append((rng.choice("WC"), rng.randrange(6), at, None if k % 5 == 0 else k, k % 5 == 0 and rng.random() < 0.5))
    signs += signs[:40]
    assert sorted(map(tuple, stalls(spark.createDataFrame(signs, SIGNS)).collect()), key=str) == plain(signs)
    assert stalls(spark.createDataFrame([], SIGNS)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_a_restart_repeats_no_report(spark, data_dir, scale):
    folder, work = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages, log = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("page_responses", "run_log"))
    signs = [(f, r, t, i, False) for f, r, t, i in zip(pages.feed, pages.run_id, pages.fetched_at, pages.response_id)]
    signs += [("W" if n == "shop_w" else "C", r, t, None, s != "Started") for n, r, t, s in zip(log.namespace, log.run_id, log.run_timestamp, log.run_status)]
    want = plain([(f, r, t.tz_localize(None).to_pydatetime(), i, c) for f, r, t, i, c in signs])
    for _ in range(2):
        assert sorted(map(tuple, jobs.stalled_runs(spark, folder, work).collect()), key=str) == want
