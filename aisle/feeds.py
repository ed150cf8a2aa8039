"""The two catalogue feeds, described as data so that one code path serves both.

Feed ``W`` answers POST requests with products nested in bundles, 24 per page.
Feed ``C`` answers GET requests with search-result tiles, 48 per page.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    code: str
    namespace: str
    store: str
    page_size: int
    records_path: str
    total_path: str
    listing_path: str
    slug_field: str
    deny: tuple[str, ...]


# Category slugs each feed never fetches (exact, case-sensitive).
W_DENY = ("specials", "front-of-store", "mother-s-day")
C_DENY = ("dropped-locked", "back-to-school")

W = Feed(
    code="W",
    namespace="shop_w",
    store="shop_w",
    page_size=24,
    records_path="$.Bundles",
    total_path="$.TotalRecordCount",
    listing_path="$.ListTopLevelPiesCategories.Categories",
    slug_field="UrlFriendlyName",
    deny=W_DENY,
)

C = Feed(
    code="C",
    namespace="shop_c",
    store="shop_c",
    page_size=48,
    records_path="$.pageProps.searchResults.results",
    total_path="$.pageProps.searchResults.noOfResults",
    listing_path="$.catalogGroupView",
    slug_field="seoToken",
    deny=C_DENY,
)

FEEDS = {"W": W, "C": C}
NAMESPACE_FEED = {W.namespace: W.code, C.namespace: C.code}
