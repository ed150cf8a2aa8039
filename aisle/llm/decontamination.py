"""Finds documents that hold passages of a benchmark, by winnowing.

A passage counts when ten words in a row are the same.  Every text gets the hashes of its runs
of six words, and of each ten words only the smallest hash is kept as a fingerprint.  Ten equal
words have the same smallest hash wherever they stand, so no shared passage is ever missed.
The benchmark's fingerprints lie in a bit table of bounded size.  Documents are checked against
it while they are scanned; only windows whose fingerprint is found there leave the scan, and
they are joined with the benchmark on their very words.

All of this is built-in DataFrame functions.  Texts are never exchanged, and a passage that a
third of all documents share is spread over many tasks.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import membership, membership_place, written

#: Words in a row that make a match; shorter items match as a whole.
WINDOW = 10
#: Parts into which the windows of one passage are split for the join.
SALTS = 32
#: log2 of the most bits in the fingerprint table, which then has 2**20 rows.  A fuller table lets more windows pass to the join and loses none.
TABLE_BITS = 26

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` needs it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def text_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NO_WORD), "")


def _runs(array: Column, length: int, hashes: Column) -> Column:
    """The hashes that belong to runs of ``length`` whole elements of ``array``."""
    return F.slice(hashes, 1, F.greatest(F.size(array) - length + 1, F.lit(0)))


def fingerprints(words: Column, window: int = WINDOW) -> Column:
    """Smallest hash of a long run of words in each run of ``window`` words, in order of the windows.

    Hashes of 2, 4, 8 words and so on are made of two hashes of half as many.  The longest that
    fit into a window more than twice are compared.  There are no fingerprints below ``window`` words.
    """
    def widen(hashes: Column, size: int) -> Column:
        if 2 * size > window - 2:
            return F.transform(hashes, lambda h, k: F.least(h, *[F.get(hashes, k + step) for step in range(1, window - size + 1)]))
        return _with(F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + size))), lambda wider: widen(wider, 2 * size))

    return _runs(words, window, widen(words, 1))


def _short_hashes(words: Column, length: int) -> Column:
    """Hash of each run of ``length`` words, for passages that are shorter than a window."""
    whole = F.transform(words, lambda word, k: F.xxhash64(F.lit(length), word, *[F.get(words, k + step) for step in range(1, length)]))
    return _runs(words, length, whole)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``item_id``, ``length``, ``passage`` (its words) and ``fingerprint``.

    An item with fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select(benchmark["item_id"].alias("item_id"), text_words(benchmark["text"]).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    marks = F.when(F.size("words") >= window, fingerprints(F.col("words"), window))
    for n in range(1, window):
        marks = marks.when(F.size("words") == n, _short_hashes(F.col("words"), n))
    placed = items.select("item_id", "words", length.alias("length"), F.posexplode(marks).alias("start", "fingerprint"))
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return placed.select("item_id", "length", passage.alias("passage"), "fingerprint").distinct()


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of every document that stand in a passage of ``benchmark`` (``item_id``, ``text``).

    Returns one row for each row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words in any
    matching window), ``item_ids`` (ascending as text) of the items found, and ``contaminated``.
    Null and empty texts have no words.  Items without an id count as hits and have no id to show.
    Repeated rows each get their result; an empty benchmark finds nothing.
    """
    windows = written(benchmark_windows(benchmark, window), "benchmark-windows")
    marks = windows.select("fingerprint").distinct()
    # At most one of 32 windows passes by chance until the table has reached its full size.
    bits = min(TABLE_BITS, max(12, (32 * marks.count()).bit_length()))
    short = sorted(r["length"] for r in windows.where(F.col("length") < window).select("length").distinct().collect())
    scanned = written(_possible_matches(documents, membership(marks, bits), bits, short, window), "scanned-documents")
    salt = F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")
    possible = scanned.where("start is not null").select("row", "start", "length", "passage", salt.alias("salt"))
    passages = windows.select("item_id", "length", "passage", F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt"))
    matches = possible.join(passages, ["passage", "length", "salt"])
    per_document = matches.groupBy("row").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    ).select("row", _covered(F.col("spans")).alias("n_hit"), "item_ids")
    return scanned.where("start is null").select("row", "n_words").join(per_document, "row", "left").select(
        "row.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _possible_matches(documents: DataFrame, table: DataFrame, bits: int, short: list[int], window: int) -> DataFrame:
    """Windows of the documents whose fingerprint may be in a bit table, and one row without a window for each document.

    The bit table has a bounded number of rows and is broadcast, so texts are split once and never leave the scan.
    """
    def hashes(words: Column) -> Column:
        of_document = F.array(F.lit(None).cast("long"))
        return F.struct(words.alias("words"), F.array(of_document, fingerprints(words, window), *[_short_hashes(words, n) for n in short]).alias("hashes"))

    split = documents.select(
        F.struct(documents["doc_id"].alias("doc_id"), F.xxhash64(documents["text"]).alias("text")).alias("row"),
        _with(text_words(documents["text"]), hashes).alias("split"),
    ).select("row", "split.*")
    # An outer explode, since a plain one first computes its array in a filter of its own.
    kinds = split.select("row", "words", F.posexplode_outer("hashes").alias("kind", "hashes"))
    placed = kinds.select("row", "words", "kind", F.posexplode_outer("hashes").alias("start", "fingerprint"))
    word, bit = membership_place(F.col("fingerprint"), bits)
    found = placed.join(F.broadcast(table), word == F.col("member_word"), "left")
    length = F.element_at(F.array(*[F.lit(n) for n in (0, window, *short)]), F.col("kind") + 1)
    return found.where((F.col("kind") == 0) | (F.col("member_bits").bitwiseAND(bit) != 0)).select(
        "row", F.size("words").cast("long").alias("n_words"), F.when(F.col("kind") > 0, F.col("start")).alias("start"), length.alias("length"),
        F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("passage"),
    )


def _covered(spans: Column) -> Column:
    """Positions that lie in any of the spans."""
    nothing = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("covered"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(so_far["reach"], span["start"]))
        return F.struct(F.greatest(so_far["reach"], span["end"]).alias("reach"), (so_far["covered"] + new).alias("covered"))

    return F.aggregate(F.sort_array(spans), nothing, add, lambda done: done["covered"])
