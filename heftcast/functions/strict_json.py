r"""Strict JSON parsing: the input must be one RFC 8259 value, with optional surrounding whitespace.

This module wraps Spark's JSON parser and works around two of its limitations:

* It parses `39` and `"39"` to the same string. To distinguish them, a space is inserted after
  every delimiting quote. After a closing quote it is insignificant whitespace; after an opening
  quote it marks the value as a string. The parsing functions return these marked values as
  *tokens*, which `string_of` and `parse_number` decode. JSON `null` becomes a null token.
* It ignores trailing content after the first value. To detect this, the input is wrapped in an
  envelope object that must be parsed through to a final sentinel key. The input cannot spoof the
  sentinel, because all of its own keys start with the marker space.

All parsing functions return null if the input is not strict JSON of the expected type. For
duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    concat,
    element_at,
    from_json,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

_STRING_MARKER = " "
_WHITESPACE = " \t\r\n"
# Convert escaped backslashes and quotes to Unicode escapes first, leaving only delimiting quotes.
_ESCAPE_REPLACEMENTS = (
    ("\\\\", "\\u005c"),
    ('\\"', "\\u0022"),
    ('"', '"' + _STRING_MARKER),
)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating an expensive `value` at every reference."""
    return transform(array(value), lambda x: func(x))[0]


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first non-whitespace character, which identifies the JSON value type."""
    return substring(btrim(text, lit(_WHITESPACE)), 1, 1)


def parse_scalar(text: Column) -> Column:
    """Parse the entire JSON value as a single token."""
    return _parse(text, "string")


def items(text: Column) -> Column:
    """Parse a JSON array into an array of tokens."""
    return _parse(text, "array<string>")


def parse_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON object into a struct with one token field for each of the given keys."""
    marked_fields = ", ".join(f"`{_STRING_MARKER}{key}`: string" for key in keys)
    output_fields = ", ".join(f"`{key}`: string" for key in keys)
    return _parse(text, f"struct<{marked_fields}>").cast(f"struct<{output_fields}>")


def parse_map(text: Column) -> Column:
    """Parse a JSON object into a map from key to token, preserving key order."""

    def deduplicate_keys(raw_map: Column) -> Column:
        keys = map_keys(raw_map)
        tokens = map_values(raw_map)
        distinct_keys = array_distinct(keys)

        def get_last_token(key: Column) -> Column:
            return element_at(tokens, -array_position(reverse(keys), key).cast("int"))

        return map_from_arrays(
            transform(distinct_keys, string_of),
            transform(distinct_keys, get_last_token),
        )

    return evaluate_once(_parse(text, "map<string, string>"), deduplicate_keys)


def string_of(token: Column) -> Column:
    """Return the value of a string token, or null for any other token type."""
    return when(
        token.startswith(_STRING_MARKER), substr(token, lit(len(_STRING_MARKER) + 1))
    )


def parse_number(token: Column) -> Column:
    """Return the value of a number token as a double, or null for any other token type."""
    # The parser renders numbers that overflow a double as "Infinity", including the quotes.
    return when(
        ~token.startswith(_STRING_MARKER), btrim(token, lit('"')).try_cast("double")
    )


def _parse(text: Column, value_type: str) -> Column:
    for old, new in _ESCAPE_REPLACEMENTS:
        text = replace(text, lit(old), lit(new))
    envelope = concat(lit('{"frame":{"value":'), text, lit(',"end":null}}'))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_fully_parsed = map_keys(parsed["frame"]) == lit(["value", "end"])
        return when(
            parsed["broken"].isNull() & is_fully_parsed, parsed["frame"]["value"]
        )

    schema = f"frame map<string, {value_type}>, broken string"
    return evaluate_once(from_json(envelope, schema, _PARSER_OPTIONS), unwrap_if_valid)
