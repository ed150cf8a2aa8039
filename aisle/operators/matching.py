"""Exact similarity joins of names: the same product in both stores, one brand spelled in two ways.

No pair is ever built just to be compared.  Two texts meet only under a key that every
similar pair must share, and the pairs that meet are then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.functions import json as J
from aisle.functions.product import capitalize_brand
from aisle.operators.history import catalog_records, materialize
from aisle.operators.prices import completed_records, product_name

#: Least share of common words, as a fraction.
SIMILARITY = (4, 5)
#: Most frequent words that are told apart by their counts; this table is broadcast.
FREQUENT_WORDS = 10_000
#: A brand may differ from another in one character of this many.
CHARACTERS_PER_EDIT = 5
MOST_EDITS = 2


def compare_store_prices(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Every feed W product with its most similar feed C product, and who is cheaper.

    A product enters with its lowest price in the latest completed run that has one.
    """
    records = completed_records(pages, log).where("product_id is not null and name is not null and price is not null")
    latest = records.groupBy("feed", "product_id", "run_id", "run_time").agg(
        F.min(F.struct("price", "name")).alias("offer")).groupBy("feed", "product_id").agg(
        F.max_by("offer", F.struct("run_time", "run_id")).alias("offer"))
    words = F.array_sort(F.array_distinct(F.split(product_name(F.col("offer.name")), " ")))
    offers = materialize(latest.select("feed", "product_id", "offer.*", words.alias("words")).where("words is not null"))

    # Similarity depends on the words alone, so of all C products with the same words only the cheapest can win.
    w_words = offers.where("feed = 'W'").select("words").distinct()
    c_best = offers.where("feed = 'C'").groupBy("words").agg(F.min(F.struct("price", "product_id", "name")).alias("c"))
    pairs = similar_word_sets(w_words, c_best.select("words"))
    best = pairs.join(c_best.withColumnRenamed("words", "other_words"), "other_words").groupBy("words").agg(
        F.min(F.struct((-F.col("similarity")).alias("distance"), "c.price", "c.product_id", "c.name")).alias("c"))
    cheaper = F.when(F.col("price") < F.col("c.price"), "W").when(F.col("price") > F.col("c.price"), "C").otherwise("same")
    return offers.where("feed = 'W'").join(best, "words").select(
        F.col("product_id").alias("product_id_w"), F.col("c.product_id").alias("product_id_c"), F.col("name").alias("name_w"),
        F.col("c.name").alias("name_c"), (-F.col("c.distance")).alias("similarity"), F.col("price").alias("price_w"),
        F.col("c.price").alias("price_c"), cheaper.alias("cheaper"))


def similar_word_sets(left: DataFrame, right: DataFrame, least: tuple[int, int] = SIMILARITY) -> DataFrame:
    """All pairs of word sets (column ``words``, sorted arrays) that share enough of their words.

    With all words in one fixed order, rare ones first, two similar sets share a word among the
    first few of each.  Sets meet under that word and the size of the right one, so frequent words
    hardly ever bring sets together and sizes that can't match never meet.
    Returns ``words``, ``other_words`` and ``similarity``.
    """
    part, whole = least
    counts = left.select("words").union(right.select("words")).select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("sets"))
    frequent = F.broadcast(counts.orderBy(F.desc("sets"), "word").limit(FREQUENT_WORDS))

    def first_words(frame: DataFrame) -> DataFrame:
        """The words of which a similar set must have at least one, and the set's size."""
        ranked = frame.select("words", F.explode("words").alias("word")).join(frequent, "word", "left").groupBy("words").agg(
            F.array_sort(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "word"))).alias("ranked"))
        size = F.size("words")
        needed = F.ceil(size * part / F.lit(whole)).cast("int")
        return ranked.select("words", size.alias("size"), F.explode(F.slice("ranked.word", 1, size - needed + 1)).alias("word"))

    sizes = F.sequence(F.ceil(F.col("size") * part / F.lit(whole)).cast("int"), F.floor(F.col("size") * whole / F.lit(part)).cast("int"))
    probes = first_words(left).select("words", "word", F.explode(sizes).alias("size"))
    met = probes.join(first_words(right).withColumnRenamed("words", "other_words"), ["word", "size"]).select("words", "other_words").distinct()
    shared = F.size(F.array_intersect("words", "other_words"))
    either = F.size("words") + F.size("other_words") - shared
    return met.where(shared * whole >= either * part).select("words", "other_words", (shared / either).alias("similarity"))


def brand_spelling_variants(pages: DataFrame) -> DataFrame:
    """Pairs of brands that differ in one or two characters, with the commoner one first."""
    records = catalog_records(pages, extra=lambda rec, is_w: [
        capitalize_brand(F.when(is_w, J.string_at(rec, "$.Brand")).otherwise(J.string_at(rec, "$.brand"))).alias("brand")])
    brands = materialize(records.where("brand != ''").groupBy("brand").agg(
        F.count_distinct(F.when(F.col("product_id").isNotNull(), F.struct("feed", "product_id"))).alias("products")))
    pairs = similar_spellings(brands.select("brand"))
    sides = [brands.select(F.col("brand").alias(name), F.struct((-F.col("products")).alias("order"), "brand", "products").alias(side))
             for name, side in (("text", "one"), ("other", "two"))]
    both = pairs.join(sides[0], "text").join(sides[1], "other").select("distance", F.array_sort(F.array("one", "two")).alias("b"))
    return both.select(
        F.col("b")[0]["brand"].alias("brand"), F.col("b")[1]["brand"].alias("variant"), "distance",
        F.col("b")[0]["products"].alias("products"), F.col("b")[1]["products"].alias("variant_products"))


def _edits(length: Column) -> Column:
    return F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def _segment(length: Column, edits: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 1) and size of one of the ``edits + 1`` nearly equal segments of a text."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start + 1, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def similar_spellings(texts: DataFrame) -> DataFrame:
    """All pairs of distinct texts within the edit distance that the longer one's length allows.

    The longer text is cut into one segment more than it may have edits, so at least one segment
    stands unchanged in the other text, at most that many places away.  Texts meet under such a
    segment; the keys of a text grow with its length and not with the length's square.
    Returns ``text``, ``other`` and ``distance``.
    """
    own = texts.select(F.col(texts.columns[0]).alias("text")).where("text is not null").distinct().withColumn("length", F.char_length("text"))
    longer = own.withColumn("edits", _edits(F.col("length"))).where("edits > 0").withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    start, size = _segment(F.col("length"), F.col("edits"), F.col("number"))
    segments = longer.select(F.col("text").alias("other"), F.col("length").alias("other_length"), "edits", "number", F.substr("text", start, size).alias("segment"))

    probes = own.withColumn("other_length", F.explode(F.sequence(F.col("length"), F.col("length") + MOST_EDITS))).withColumn(
        "edits", _edits(F.col("other_length"))).where("edits > 0 and other_length - length <= edits")
    probes = probes.withColumn("number", F.explode(F.sequence(F.lit(0), F.col("edits")))).withColumn(
        "shift", F.explode(F.sequence(-F.col("edits"), F.col("edits"))))
    start, size = _segment(F.col("other_length"), F.col("edits"), F.col("number"))
    place = start + F.col("shift")
    keys = probes.where((place > 0) & (place + size - 1 <= F.col("length"))).select(
        "text", "other_length", "number", F.substr("text", place, size).alias("segment")).distinct()
    # Of two texts of one length each finds the other; one of the two pairs stays.
    met = keys.join(segments, ["other_length", "number", "segment"]).where(
        (F.char_length("text") < F.col("other_length")) | (F.col("text") < F.col("other")))
    pairs = met.select("text", "other", "edits").distinct().withColumn("distance", F.levenshtein("text", "other"))
    return pairs.where("distance <= edits").select("text", "other", "distance")
