"""Typed access to JSON text through Spark's VARIANT type.

Bodies and envelopes arrive as JSON text.  Each is parsed once with
``try_parse_json`` (malformed text becomes NULL instead of failing the job),
and fields are then read from the variant without re-parsing.  All helpers
return Column expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON integer, or a string holding only decimal digits with an optional sign.
_INTEGER_TEXT = r"^-?[0-9]+$"


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def _path(key: str) -> str:
    # Field names in the feeds are plain identifiers; quote them anyway so a
    # name with a dot would still address one field.
    return "$['" + key.replace("'", "\\'") + "']"


def child(v: Column, key: str) -> Column:
    """The variant value under ``key`` of an object; NULL when absent."""
    return F.try_variant_get(v, _path(key), "variant")


def text_field(v: Column, key: str) -> Column:
    """A field as text: strings keep their exact text, numbers their decimal text."""
    return F.try_variant_get(v, _path(key), "string")


def integer_text(text: Column) -> Column:
    """INT from text that is an optional sign and decimal digits only, else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def int_field(v: Column, key: str) -> Column:
    """A field as INT: a JSON integer or a string of decimal digits, else NULL.

    ``try_variant_get(..., 'int')`` alone would truncate 12.5 to 12 and accept
    padded text such as ``" 12"``; both are rejected here.
    """
    return integer_text(text_field(v, key))


def double_field(v: Column, key: str) -> Column:
    """A numeric field as DOUBLE; NULL when absent or not a number."""
    return F.try_variant_get(v, _path(key), "double")


def array_field(v: Column, key: str) -> Column:
    """An array field as ``array<variant>``; NULL when absent, null or not an array."""
    return F.try_variant_get(v, _path(key), "array<variant>")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def canonical_text(v: Column) -> Column:
    """Compact JSON text of a variant, with object keys sorted at every depth."""
    return F.to_json(v)


def content_hash(text: Column | str) -> Column:
    """SHA-256 hex of a JSON body in canonical form.

    Bodies equal as JSON values (key order, spacing) hash equally.  For ASCII
    bodies with integer numbers the canonical text is exactly the sorted,
    separator-compact serialisation, so the hash is portable.  NULL when the
    text is not valid JSON.
    """
    return F.sha2(canonical_text(parse(text)), 256)
