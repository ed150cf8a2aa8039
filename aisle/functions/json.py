"""NaN-aware JSON handling on Spark's VARIANT type.

Catalogue servers send bare ``NaN`` (and occasionally ``Infinity``) as numbers,
which Python's ``json`` accepts but Spark's ``parse_json`` rejects.  Before
parsing, every such token *outside string literals* is rewritten into a marker
string (NUL followed by the token).  The rewrite is string-aware: the text is
split on unescaped quotes, so only the even segments (outside strings) are
touched, and a product literally named ``"NaN"`` keeps its text.

Everything here is a built-in Column expression, so parsing stays inside the
JVM and is evaluated per row inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string value with this prefix stands for a non-finite number.
NUMBER_MARK = "\u0000"

_ESCAPED_BACKSLASH = "\u0001"
_ESCAPED_QUOTE = "\u0002"


def _mark_non_finite(body: Column) -> Column:
    hidden = F.replace(
        F.replace(body, F.lit("\\\\"), F.lit(_ESCAPED_BACKSLASH)),
        F.lit('\\"'),
        F.lit(_ESCAPED_QUOTE),
    )
    parts = F.split(hidden, '"')
    marked = F.transform(
        parts,
        lambda seg, i: F.when(
            i % 2 == 0,
            F.regexp_replace(seg, r"(-?Infinity|NaN)", '"\\\\u0000$1"'),
        ).otherwise(seg),
    )
    joined = F.array_join(marked, '"')
    return F.replace(
        F.replace(joined, F.lit(_ESCAPED_QUOTE), F.lit('\\"')),
        F.lit(_ESCAPED_BACKSLASH),
        F.lit("\\\\"),
    )


#: Key that closes the object in which a body is parsed.
_END = "end of the body"

# Strict JSON, as Python's json module reads it (bare NaN/Infinity are
# rewritten before parsing, so non-numeric numbers need not be allowed here).
_STRICT = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def parse_json(body: Column) -> Column:
    """Parse JSON text to VARIANT; null when it is not valid JSON.

    Bare NaN / Infinity / -Infinity are accepted as numbers.  The rewrite runs
    only on bodies where such a token follows ``:``, ``[`` or ``,`` (a cheap
    substring test comes first).  Raw control characters are never valid
    JSON, so bodies holding the placeholder characters are parsed as they are.

    The parser stops after the first complete value, so the text is parsed as
    the value of one key with a closing key behind it: anything left over in the
    text either hides the closing key or adds keys of its own.
    """
    maybe = F.contains(body, F.lit("NaN")) | F.contains(body, F.lit("Infinity"))
    needs_mark = (
        maybe
        & F.regexp_like(body, F.lit(r"[:\[,]\s*-?(?:NaN|Infinity)"))
        & ~F.regexp_like(body, F.lit("[\u0001\u0002]"))
    )
    text = F.when(needs_mark, _mark_non_finite(body)).otherwise(body)
    wrapped = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{_END}":1}}')), "variant", _STRICT)
    whole = F.try_variant_get(wrapped, "$", "map<string,variant>")

    def value(parsed: Column) -> Column:
        closed = (F.size(parsed) == 2) & F.map_contains_key(parsed, F.lit(_END))
        return F.when(closed, F.try_element_at(parsed, F.lit("value")))

    # A lambda's argument is computed once, so every body is parsed once.
    return F.get(F.transform(F.array(whole), value), 0)


def is_json_object_text(body: Column) -> Column:
    return F.regexp_like(body, F.lit(r"^\s*\{"))


def get(v: Column, path: str) -> Column:
    """Variant at a JSON path (``$.a.b``); null when absent."""
    return F.try_variant_get(v, path, "variant")


def array_at(v: Column, path: str = "$") -> Column:
    """``array<variant>`` at a path, or null when the value is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def object_at(v: Column, path: str = "$") -> Column:
    """``map<string, variant>`` at a path, or null when not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def is_null(v: Column) -> Column:
    """True for SQL NULL and for JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_non_finite(v: Column) -> Column:
    """True for a bare NaN or Infinity."""
    return F.coalesce(F.startswith(F.try_variant_get(v, "$", "string"), F.lit(NUMBER_MARK)), F.lit(False))


def _marked_text(v: Column, path: str) -> Column:
    s = F.try_variant_get(v, path, "string")
    return F.when(F.startswith(s, F.lit(NUMBER_MARK)), F.substr(s, F.lit(2)))


def kind(v: Column) -> Column:
    """JSON kind of a value: array, boolean, null, number, object or string."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(schema == "VOID", F.lit("null"))
        .when(F.startswith(schema, F.lit("OBJECT")), F.lit("object"))
        .when(F.startswith(schema, F.lit("ARRAY")), F.lit("array"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(
            schema == "STRING",
            F.when(
                F.startswith(F.try_variant_get(v, "$", "string"), F.lit(NUMBER_MARK)),
                F.lit("number"),
            ).otherwise(F.lit("string")),
        )
        .otherwise(F.lit("number"))
    )


def double_at(v: Column, path: str) -> Column:
    """A number as DOUBLE; bare NaN stays NaN."""
    marked = _marked_text(v, path)
    return F.when(marked.isNotNull(), marked.try_cast("double")).otherwise(
        F.try_variant_get(v, path, "double")
    )


def long_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")


def int_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "int")


def string_at(v: Column, path: str) -> Column:
    """Text at a path; null for JSON null, absent keys and a bare NaN or Infinity."""
    text = F.try_variant_get(v, path, "string")
    return F.when(~F.startswith(text, F.lit(NUMBER_MARK)), text)


def bool_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "boolean")


def to_json(v: Column) -> Column:
    """Compact JSON text; marked non-finite numbers come back as bare tokens.

    JSON null becomes the text ``null``; SQL NULL stays NULL.
    """
    text = F.to_json(v)
    return F.when(
        F.contains(text, F.lit("\\u0000")),
        F.regexp_replace(text, r'"\\u0000(-?Infinity|NaN)"', "$1"),
    ).otherwise(text)
