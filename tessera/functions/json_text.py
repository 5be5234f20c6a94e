"""Strict tests of JSON text: the whole text must be one JSON value, in double quotes throughout.

A field name may be repeated within an object, as JSON allows; its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark's parsers stop after the first value; a second one put behind the text is only
# reached if nothing else follows.
_END = "end of text"
# For ``from_json``: quotes and numbers as the JSON standard has them.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def json_elements(array_text: str) -> Column:
    """The elements of a JSON array, each on its own: one of another type spoils no other."""
    _take_last_of_repeated_fields()
    return F.from_json(array_text, "array<variant>", STRICT)


def _take_last_of_repeated_fields() -> None:
    """Spark refuses them in variants unless the session says otherwise."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json(text: Column) -> Column:
    """Whether the text is one JSON value; false for null."""
    _take_last_of_repeated_fields()
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.coalesce(F.try_variant_get(both, "$[1]", "string") == _END, F.lit(False))


def is_json_array(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^\s*\["), F.lit(False)) & is_json(text)


def is_json_object(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_json(text)


def only_text(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for numbers and other types."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
