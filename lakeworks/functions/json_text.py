"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of input"


def object_fields(text: Column) -> Column:
    """Parse ``text`` into a ``map<string,string>``, returning null unless it is exactly one JSON object.

    Strings are decoded; numbers, arrays and objects are returned as JSON text. ``from_json`` stops after the first
    value and would accept ``{"a": 1} rest``, so the input is wrapped in an array with a sentinel as its second
    element. The parser reaches the sentinel only if the object is complete and has no trailing content.
    """
    wrapped = concat(lit("["), text, lit(f', {{"{_END_SENTINEL}": ""}}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # Bind the parsed array to a lambda variable so repeated references do not reparse the JSON.
    return transform(array(parsed), _get_object_before_sentinel)[0]


def _get_object_before_sentinel(items: Column) -> Column:
    return when(
        (size(items) == 2) & get(items, 1)[_END_SENTINEL].isNotNull(), get(items, 0)
    )


def array_items(text: Column) -> Column:
    """Parse ``text`` into an ``array<string>``, returning null if it is not a JSON array."""
    return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def explode_non_null(value: Column) -> Column:
    """Return a generator expression that emits one row if ``value`` is non-null and none otherwise.

    Unlike a filter on a computed column, this evaluates an expensive expression such as a JSON parse only once.
    """
    return explode(array_compact(array(value)))
