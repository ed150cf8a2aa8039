"""Names derived from slugs, URLs and flattened column paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_name(slug: Column) -> Column:
    """PascalCase display name the way Python's ``str.title`` builds it.

    Hyphens become spaces; the text splits into maximal runs of letters and of
    non-letters; each letter run is capitalised with the rest lower-cased; the
    spaces are then removed.  ``3for2-deals`` gives ``3For2Deals`` because a
    word starts after any non-letter, which ``initcap`` would not do.
    """
    spaced = F.replace(slug, F.lit("-"), F.lit(" "))
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            F.regexp_like(r, F.lit(r"^\p{L}")),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.replace(F.array_join(cased, ""), F.lit(" "), F.lit(""))


def table_name(slug: Column) -> Column:
    """Target table of a category: ``raw_<Name>Products``."""
    return F.concat(F.lit("raw_"), category_name(slug), F.lit("Products"))


def slug_from_url(url: Column) -> Column:
    """Text after the last ``/``; the whole text without one; ``''`` after a trailing slash."""
    return F.substring_index(url, "/", -1)


# Column-name rewrites applied in this order, each to the previous result
# (case-sensitive, every occurrence).  They keep feed W's flattened product
# columns short enough for database identifiers.
SHORTEN_RULES = (
    (".", ""),
    ("_", ""),
    ("Attributes", "Attr"),
    ("Maximum", "Max"),
    ("Minimum", "Min"),
    ("ThirdPartyProductInfoThirdParty", "ThirdPartyProduct"),
    ("Additional", "Add"),
    ("Value", "Val"),
    ("Position", "Pos"),
    ("Option", "Opt"),
    ("Childrens", "Child"),
    ("Size", "Sz"),
    ("Clothing", "Cloth"),
    ("Display", "Disp"),
    ("Colour", "Col"),
)


def shorten_column(path: Column) -> Column:
    out = path
    for old, new in SHORTEN_RULES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def shorten_name(path: str) -> str:
    """The same rewrites on a Python string, for renaming DataFrame columns."""
    for old, new in SHORTEN_RULES:
        path = path.replace(old, new)
    return path
