"""JSON expressions over Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` (null on malformed text and on
repeated member names) and then inspected with variant accessors.  The variant
keeps the distinction that validation needs: an integer literal is ``BIGINT``, a
literal with a fraction (even ``3.0``) is ``DECIMAL``, an exponent gives
``DOUBLE``, JSON null is ``VOID`` and an absent member is SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.text import has_text
from formlake.schemas import INT32_MAX, INT32_MIN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_end_mark(text: Column | str) -> Column:
    """The text as the first element of a JSON list whose second is the text's hash.

    Spark's parsers stop after the first value.  Anything that follows it, even a
    bracket that closes the list early, displaces the hash, so a list that still has
    it in second place proves that the text is one JSON value and nothing more."""
    return F.concat(F.lit("["), _c(text), F.lit(","), F.xxhash64(_c(text)).cast("string"), F.lit("]"))


def before_end_mark(parsed: Column | str, text: Column | str) -> Column:
    """The value of ``text`` from the parsed list of ``with_end_mark``; null if more
    than one value stood there."""
    whole = F.try_variant_get(_c(parsed), "$[1]", "bigint") == F.xxhash64(_c(text))
    return F.when(whole, F.try_variant_get(_c(parsed), "$[0]", "variant"))


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``: the text parsed to VARIANT, null for malformed JSON,
    repeated member names and text after the value.  The text is parsed once."""
    marked = df.select("*", F.try_parse_json(with_end_mark(text)).alias("_marked"))
    return marked.withColumn(name, before_end_mark("_marked", text)).drop("_marked")


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a variant object as a variant; NULL when absent or
    when ``v`` is not an object.  A JSON null member is a variant null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE,
    BOOLEAN or VOID (JSON null); NULL for SQL NULL."""
    schema = F.schema_of_variant(v)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("OBJECT"))
        .when(schema.startswith("ARRAY"), F.lit("ARRAY"))
        .when(schema.startswith("DECIMAL"), F.lit("DECIMAL"))
        .otherwise(schema)
    )


def lax_integer(v: Column, low: int = INT32_MIN, high: int = INT32_MAX) -> Column:
    """An integer read leniently, as request validation does: a JSON integer, a
    number with zero fraction, or a string of digits with an optional sign, inside
    [low, high].  NULL when the value is none of these."""
    kind = json_kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    value = (
        F.when(kind.isin("BIGINT", "DECIMAL") & text.rlike(r"^-?[0-9]+([.]0*)?$"), F.substring_index(text, ".", 1).try_cast("long"))
        .when((kind == "DOUBLE") & (as_double == F.floor(as_double)), as_double.try_cast("long"))
        .when((kind == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))
    )
    return F.when(value.between(low, high), value.cast("int"))


def compact_json(v: Column) -> Column:
    """A variant as compact JSON text; NULL for SQL NULL and for JSON null."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


# Answer JSON that carries no answer: null, an empty object or list, and the
# wrapped forms of null and the empty list.
BLANK_ANSWER_JSON = ("null", "{}", "[]", '{"value":null}', '{"value":[]}')


def is_blank_json(text: Column | str) -> Column:
    """True when JSON text is absent or one of the forms that carry no answer."""
    t = _c(text)
    v = F.try_parse_json(t)
    canonical = F.when(F.is_variant_null(v), F.lit("null")).otherwise(F.to_json(v))
    return t.isNull() | F.coalesce(canonical.isin(*BLANK_ANSWER_JSON), F.lit(False))


def answered(answer_text: Column | str, answer_numeric: Column | str, answer_json_text: Column | str) -> Column:
    """An answer is given when it has a number, text with a non-blank character, or
    JSON other than null, {}, [], {"value": null} or {"value": []}.  ``false`` and
    ``0`` are answers."""
    return _c(answer_numeric).isNotNull() | has_text(answer_text) | ~is_blank_json(answer_json_text)
