"""Typed access to JSON records held as Spark VARIANT values.

A snapshot line is parsed once into a VARIANT object (see
`cratedig.sources.snapshot_lines`). These helpers read one top-level field
with JSON typing intact: a string is only a string when JSON says so, numbers
are told apart from text, and absent keys are told apart from JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _get(rec: Column | dict[str, Column], key: str, to: str) -> Column:
    """The field as the type `to`. `rec` is a VARIANT object, or a VARIANT
    value for each top-level key when only some keys were parsed."""
    if isinstance(rec, dict):
        name, *inner = key.split(".")
        return F.try_variant_get(rec[name], ".".join(["$", *inner]), to)
    return F.try_variant_get(rec, f"$.{key}", to)


def field(rec: Column, key: str) -> Column:
    """The field as a VARIANT; SQL NULL when the key is absent."""
    return _get(rec, key, "variant")


def field_type(rec: Column, key: str) -> Column:
    """Spark's type name of the value (STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID for JSON null, ARRAY<...>, OBJECT<...>); NULL when absent."""
    return F.schema_of_variant(field(rec, key))


def json_kind(type_name: Column) -> Column:
    """JSON type of a value from its Spark type name: null, boolean, integer,
    number, string, array or object. `1.0` and `1e2` are numbers; integers
    too wide for 64 bits come back as DECIMAL(p,0) with p above 18 and are
    still integers."""
    return (
        F.when(type_name.isNull(), F.lit(None))
        .when(type_name == "VOID", "null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.isin(*INTEGER_TYPES), "integer")
        .when(type_name.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), "integer")
        .when(type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT"), "number")
        .when(type_name == "STRING", "string")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .otherwise("string")
    )


def kind(rec: Column, key: str) -> Column:
    """JSON type name of a top-level field, NULL when absent."""
    return json_kind(field_type(rec, key))


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def str_field(rec: Column, key: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(field_type(rec, key) == "STRING", _get(rec, key, "string"))


def nonempty_str(rec: Column, key: str) -> Column:
    """The value when it is a non-empty JSON string, else NULL."""
    s = str_field(rec, key)
    return F.when(s != "", s)


def int_field(rec: Column, key: str) -> Column:
    """The value when it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(
        field_type(rec, key).isin(*INTEGER_TYPES), _get(rec, key, "bigint")
    )


def num_field(rec: Column, key: str) -> Column:
    """The value as a double when it is a JSON number, else NULL."""
    return F.when(is_number_type(field_type(rec, key)), _get(rec, key, "double"))


def bool_field(rec: Column, key: str) -> Column:
    """The value when it is a JSON boolean, else NULL."""
    return F.when(field_type(rec, key) == "BOOLEAN", _get(rec, key, "boolean"))


def json_text(rec: Column, key: str) -> Column:
    """The value rendered as text: strings as themselves, other values as
    their JSON text; NULL when absent or JSON null."""
    return _get(rec, key, "string")


def holds_null(items: Column) -> Column:
    """Whether a VARIANT list holds a JSON null. A cast to plain texts would tell
    it too, but converts item by item at many times the cost."""
    return F.exists(items.cast("array<variant>"), F.is_variant_null)


def loose_text(rec: Column, key: str) -> Column:
    """Text of a field read loosely: absent, null, '', 0 and false give NULL;
    strings stay; other values, empty lists too, become their JSON text.

    One cast of the field to string covers every case; only values whose text
    looks falsy ('false', '0', ...) also need the type, to keep the strings
    "false" and "0".
    """
    s = _get(rec, key, "string")
    looks_falsy = s.rlike(r"^(?:false|-?0(?:\.0+)?(?:E-?0+)?)$")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(looks_falsy & (field_type(rec, key) != "STRING"), F.lit(None).cast("string"))
        .otherwise(s)
    )


def first_loose_text(rec: Column, *keys: str) -> Column:
    """The first of the fields that is not missing, as loose text."""
    return F.coalesce(*[loose_text(rec, k) for k in keys])


def record_keys(rec: Column) -> Column:
    """Top-level keys of the record object, in Spark's (sorted) order."""
    return F.map_keys(rec.cast("map<string,variant>"))
