"""Field rules of the canonical product record, as Column expressions on a raw
feed W product held as VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aisle.functions import json as J

# Regions every canonical product is offered in, in this order.
LOCATIONS = ("vic", "nsw", "qld", "wa", "sa", "tas", "nt", "act")

_PY_WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"


def capitalize_brand(brand: Column) -> Column:
    """Split on white space, capitalise each word (rest lower-cased), join with
    single spaces; null gives ``''``.  Hyphens do not start words."""
    words = F.regexp_replace(F.coalesce(brand, F.lit("")), F.lit(_PY_WHITESPACE), F.lit(" "))
    return F.initcap(F.trim(words))


def _python_text(v: Column) -> Column:
    """How Python's ``str()`` prints a JSON scalar or list of strings."""
    k = J.kind(v)
    as_text = F.try_variant_get(v, "$", "string")
    items = J.array_at(v)
    listed = F.concat(
        F.lit("["),
        F.array_join(
            F.transform(
                items,
                lambda e: F.when(J.is_null(e), F.lit("None")).otherwise(
                    F.concat(F.lit("'"), F.try_variant_get(e, "$", "string"), F.lit("'"))
                ),
            ),
            ", ",
        ),
        F.lit("]"),
    )
    return (
        F.when(v.isNull() | (k == "null"), F.lit("None"))
        .when(k == "array", listed)
        .when(k == "boolean", F.when(as_text == "true", F.lit("True")).otherwise(F.lit("False")))
        .otherwise(as_text)
    )


def product_id(rec: Column) -> Column:
    """``w<Stockcode>-<Barcode>`` with ASCII spaces removed; null parts print as None."""
    stock = _python_text(J.get(rec, "$.Stockcode"))
    barcode = _python_text(J.get(rec, "$.Barcode"))
    return F.concat(
        F.lit("w"),
        F.replace(stock, F.lit(" "), F.lit("")),
        F.lit("-"),
        F.replace(barcode, F.lit(" "), F.lit("")),
    )


def barcode_array(rec: Column) -> Column:
    """A string is wrapped in a list, a list passes through, null gives ``[null]``."""
    v = J.get(rec, "$.Barcode")
    k = J.kind(v)
    return (
        F.when(k == "array", F.try_variant_get(v, "$", "array<string>"))
        .when(v.isNull() | (k == "null"), F.array(F.lit(None).cast("string")))
        .otherwise(F.array(F.try_variant_get(v, "$", "string")))
    )


def cup_price(rec: Column) -> Column:
    """Lower-cased ``InstoreCupString`` when ``InstoreHasCupPrice`` is true, else null."""
    return F.when(
        J.bool_at(rec, "$.InstoreHasCupPrice") == F.lit(True),
        F.lower(J.string_at(rec, "$.InstoreCupString")),
    )


def remap_category(slug: Column) -> Column:
    """Canonical category list: ``lunch-box`` merges into ``household``."""
    return F.array(F.when(slug == "lunch-box", F.lit("household")).otherwise(slug))


def first_image(rec: Column) -> Column:
    """First entry of ``DetailsImagePaths``; null when the list is empty or missing."""
    return F.try_variant_get(rec, "$.DetailsImagePaths[0]", "string")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)
