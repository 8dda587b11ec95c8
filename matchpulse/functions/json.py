"""JSON helpers built on Spark's variant type.

Posts arrive as JSON text.  Parsing once into a variant and reading typed paths keeps
the work in whole-stage code generation and lets us check JSON types exactly (a
quoted number is a string, not a number) where a record schema would coerce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(col: Column | str) -> Column:
    """Variant of a text that holds one JSON value and nothing else, or null.

    The parser ignores what follows the first value, so the text is read inside an object and inside an array:
    nothing but white space can follow the value and keep both valid.  Repeated keys are accepted (the last
    counts) in sessions with the settings of :func:`matchpulse.session.configure`.
    """
    c = F.col(col) if isinstance(col, str) else col
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.when(alone, F.try_variant_get(wrapped, "$.v", "variant"))


def is_object_text(col: Column | str) -> Column:
    """True when the text's first non-blank character opens a JSON object."""
    c = F.col(col) if isinstance(col, str) else col
    return F.ltrim(F.regexp_replace(c, r"^\s+", "")).startswith("{")


def parsed_object(text: Column | str) -> Column:
    """Variant of a JSON object text; null for invalid JSON or any other JSON value."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(is_object_text(c), parse(c))


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``VOID`` ...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists in the object, even if its value is JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def any_at(v: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; null when absent or not castable."""
    return F.try_variant_get(v, path, type_name)


def number_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else null."""
    return F.when(json_type(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def number_or_digits_at(v: Column, path: str) -> Column:
    """A JSON integer, or a JSON string made only of digits read as a number; else null."""
    s = F.try_variant_get(v, path, "string")
    t = json_type(v, path)
    return (F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))
            .when((t == "STRING") & s.rlike(r"^[0-9]+$"), s.try_cast("bigint")))


def decoded_json(text: Column | str) -> Column:
    """Re-serialised JSON with escapes such as ``\\u00e9`` decoded to characters.

    Falls back to the text itself when it is not valid JSON, so matching can still look
    at whatever arrived.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.to_json(F.try_parse_json(c)), c)
