"""The paginated source with a made-up server in place of the network."""

import json

from aisle.sources.paged import page_source


def test_every_page_is_read_once_in_ranges(spark):
    def server(method, url, headers, payload):
        """Made-up answers: page 3 is busy, page 5 can't be reached."""
        page = json.loads(payload)["pageNumber"] if payload else int(url.rsplit("=", 1)[1])
        if page == 3:
            return 429, "slow down", None
        if page == 5:
            return None, None, "ConnectionError: refused"
        return 200, json.dumps({"page": page, "method": method, "key": headers.get("x-key")}), None

    spark.dataSource.register(page_source(server))
    source = spark.read.format("catalog_pages").option("header.x-key", "k").option("pages_per_partition", 3)
    pages = source.options(url="http://h/bakery.json?page={page}", pages=7).load()
    assert pages.rdd.getNumPartitions() == 3
    got = {r.page: (r.status, r.body, r.error) for r in pages.collect()}
    assert sorted(got) == list(range(1, 8)) and got[3] == (429, "slow down", None) and got[5] == (None, None, "ConnectionError: refused")
    assert json.loads(got[7][1]) == {"page": 7, "method": "GET", "key": "k"}
    posted = source.options(url="http://h/browse", payload='{"pageNumber": {page}}', first=2, pages=2).load().collect()
    assert [(r.url, json.loads(r.body)) for r in posted] == [("http://h/browse", {"page": 2, "method": "POST", "key": "k"})]
    assert source.options(url="http://h/empty?page={page}", pages=0).load().count() == 0
