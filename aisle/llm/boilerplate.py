"""Removal of lines that repeat across the pages of one site.

A line is boilerplate where it is frequent for its site: the site's pages that
contain it, divided by all pages of the site.  The same line may be a menu entry
on one site and a normal sentence on another.  A long passage is hardly ever repeated
by chance, so a much smaller share is enough for it, and one page keeps it.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import written

#: A line on more than this share of a site's pages is boilerplate.
MAX_SHARE = 0.05
#: A line of this many words is a long one, and boilerplate on more than this share of a site's pages.
LONG_WORDS, MAX_LONG_SHARE = 50, 0.001
#: A line needs this many pages of a site before its share means anything.
MIN_PAGES = 5


def _line_keys(text: Column) -> Column:
    """Hashes of the lines of a text, white space at the ends left out: odd for long lines, even for others, 0 for blank ones."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"[\t\r\x0B\f]", " ")))

    def key(line: Column) -> Column:
        long = (F.char_length(line) >= 2 * LONG_WORDS - 1) & (F.size(F.split(line, " +")) >= LONG_WORDS)
        return F.xxhash64(line).bitwiseAND(F.lit(-2).cast("long")).bitwiseOR(long.cast("long"))

    return F.transform(trimmed, lambda line: F.when(line == "", F.lit(0).cast("long")).otherwise(key(line)))


def _is_long(key: Column) -> Column:
    return key.bitwiseAND(F.lit(1).cast("long")) == 1


def frequent_lines(pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Boilerplate lines of each site: ``site``, ``lines`` (an array of line hashes) and ``keepers``.

    ``keepers`` has a hash of each long line with the page that keeps it.  Equal pages of a
    site count once, since copies say nothing about templates.  A site with pages of L
    lines on average has at most L / max_share such lines, and with M long lines on
    average at most M / MAX_LONG_SHARE long ones, so the arrays are bounded however large
    a site is.
    """
    keyed = pages.where(pages[text].isNotNull()).select(
        pages[site].alias("site"), F.xxhash64(pages[text]).alias("page"), F.array_distinct(_line_keys(pages[text])).alias("lines")
    )
    distinct = written(keyed.groupBy("site", "page").agg(F.first("lines").alias("lines")), "page-lines")
    totals = distinct.groupBy("site").agg(F.count("*").alias("pages"))
    counts = distinct.select("site", "page", F.explode("lines").alias("line")).where("line != 0").groupBy("site", "line").agg(
        F.count("*").alias("with_line"), F.min("page").alias("keeper")
    ).where(F.col("with_line") >= min_pages)
    share = F.when(_is_long(F.col("line")), min(max_share, MAX_LONG_SHARE)).otherwise(max_share)
    frequent = counts.join(totals, counts["site"].eqNullSafe(totals["site"])).where(F.col("with_line") > F.col("pages") * share)
    keeper = F.when(_is_long(F.col("line")), F.xxhash64("line", "keeper"))
    return frequent.groupBy(counts["site"]).agg(F.collect_list("line").alias("lines"), F.collect_list(keeper).alias("keepers"))


def drop_frequent_lines(
    pages: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove boilerplate lines from every page.

    Returns ``row`` (a struct of the input's columns, so no name can clash),
    ``clean_text`` and ``lines_dropped``.  A null text stays null, a page of nothing but
    boilerplate becomes an empty text, and rows without a site form a site of their
    own.  Blank lines always stay, and a long line stays on one page of its site and on
    exact copies of that page.
    """
    found = written(frequent_lines(pages, site, text, max_share, min_pages), "frequent-lines")
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"))
    known = found.select(F.col("site").alias("known_site"), F.col("lines").alias("known_lines"), "keepers")
    joined = rows.join(known, F.col(f"row.`{site}`").eqNullSafe(F.col("known_site")), "left")
    own = F.col(f"row.`{text}`")
    lines = F.arrays_zip(F.split(own, "\n").alias("line"), _line_keys(own).alias("key"))

    def kept(key: Column) -> Column:
        return _is_long(key) & F.array_contains("keepers", F.xxhash64(key, F.xxhash64(own)))

    stays = F.filter(lines, lambda x: ~F.array_contains("known_lines", x["key"]) | kept(x["key"]))
    cleaned = joined.withColumn("stays", F.when(F.col("known_lines").isNotNull(), stays))
    return cleaned.select(
        "row",
        F.when(F.col("stays").isNull(), own).otherwise(F.array_join(F.col("stays.line"), "\n")).alias("clean_text"),
        F.when(F.col("stays").isNull(), F.lit(0)).otherwise(F.size(F.split(own, "\n")) - F.size("stays")).alias("lines_dropped"),
    )
