"""Typed access to open JSON documents held as VARIANT.

A field is returned only when its JSON type matches: a string ``"5"`` is not an
integer and the number ``5`` is not a string. A missing key, a JSON null or a
value of another type gives NULL. Integers are numbers written without fraction
or exponent; ``5.0`` is a number, not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def json_type(doc: Column, key: str) -> Column:
    """Variant type name of ``doc[key]`` (BIGINT, DECIMAL(p,s), DOUBLE, STRING, ...)."""
    return F.schema_of_variant(F.try_variant_get(doc, _path(key), "variant"))


def _is_integer(t: Column) -> Column:
    return t == F.lit("BIGINT")


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def json_string(doc: Column, key: str) -> Column:
    return F.when(json_type(doc, key) == "STRING", F.try_variant_get(doc, _path(key), "string"))


def json_int(doc: Column, key: str) -> Column:
    return F.when(_is_integer(json_type(doc, key)), F.try_variant_get(doc, _path(key), "int"))


def json_long(doc: Column, key: str) -> Column:
    return F.when(_is_integer(json_type(doc, key)), F.try_variant_get(doc, _path(key), "bigint"))


def json_double(doc: Column, key: str) -> Column:
    return F.when(_is_number(json_type(doc, key)), F.try_variant_get(doc, _path(key), "double"))


def json_bool(doc: Column, key: str) -> Column:
    return F.when(json_type(doc, key) == "BOOLEAN", F.try_variant_get(doc, _path(key), "boolean"))
