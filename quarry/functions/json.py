"""JSON message helpers built on Spark's variant type.

Messages arrive as bytes.  ``parse_object`` turns them into a variant when they
are valid UTF-8 JSON; typed accessors then read fields while telling apart an
absent field, a JSON null, a string and a number, which plain ``from_json``
cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import utf8_text

END_MARK = "end of value"
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_json_bytes(c) -> Column:
    """Variant of UTF-8 JSON bytes; null for null, non-UTF-8 or malformed input."""
    return parse_json_text(utf8_text(c))


def parse_json_text(text: Column) -> Column:
    """Variant of a text that is one JSON value and nothing else.

    The parser stops after the first value and ignores what follows.  So the
    text is parsed as the first element of an array with an end mark, which
    comes second only if the text holds exactly one value.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    return F.when(F.try_variant_get(marked, "$[1]", "string") == END_MARK, F.variant_get(marked, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (false, not null, otherwise)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The variant at a JSON path; SQL null when the path is absent."""
    return F.variant_get(v, path, "variant")


def is_present(v: Column, path: str) -> Column:
    """The field exists (a JSON null counts as present)."""
    return field(v, path).isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(field(v, path)), F.lit(False))


def is_integral(v: Column, path: str) -> Column:
    """The field is a JSON number with a whole value (2 or 2.0, never the text '2')."""
    kind = F.schema_of_variant(field(v, path))
    whole_decimal = kind.startswith("DECIMAL") & (
        F.try_variant_get(v, path, "decimal(38,18)")
        == F.floor(F.try_variant_get(v, path, "decimal(38,18)")))
    return F.coalesce(kind.isin(*_INTEGRAL_TYPES) | whole_decimal, F.lit(False))


def int_field(v: Column, path: str) -> Column:
    """Integer value of a field that is an integral JSON number within int range, else null."""
    return F.when(is_integral(v, path), F.try_variant_get(v, path, "int"))


def long_field(v: Column, path: str) -> Column:
    return F.when(is_integral(v, path), F.try_variant_get(v, path, "bigint"))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(field(v, path)) == "STRING", F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """Exact text of a JSON string field; null when absent, JSON null or not a string."""
    return F.when(is_string(v, path), F.variant_get(v, path, "string"))


def is_number(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(field(v, path))
    return F.coalesce(kind.isin(*_INTEGRAL_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
                      F.lit(False))


def double_field(v: Column, path: str) -> Column:
    """A JSON number as a double; null when absent, null or not a number."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, "double"))


# Field-at-a-time helpers: look a field up once (``field_of``), keep it as a
# column, and derive presence, kind and value from that column.

def field_of(obj: Column, name: str) -> Column:
    """The variant of one field of a JSON object; SQL null when absent."""
    return F.variant_get(obj, f"$.{name}", "variant")


def present_variant(fv: Column) -> Column:
    return fv.isNotNull()


def integral_variant(fv: Column) -> Column:
    """A JSON number with a whole value (its JSON text is an optional sign and digits)."""
    return F.coalesce(F.to_json(fv).rlike(r"^-?[0-9]+$"), F.lit(False))


def string_variant(fv: Column) -> Column:
    return F.coalesce(F.to_json(fv).startswith('"'), F.lit(False))


def null_variant(fv: Column) -> Column:
    return F.coalesce(F.is_variant_null(fv), F.lit(False))


def int_of(fv: Column) -> Column:
    """The field as an int when it is an integral JSON number within int range, else null."""
    return F.when(integral_variant(fv), F.try_variant_get(fv, "$", "int"))


def string_of(fv: Column) -> Column:
    """The exact text of a JSON string field, else null."""
    return F.when(string_variant(fv), F.variant_get(fv, "$", "string"))
