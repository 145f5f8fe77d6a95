"""Strict parsers for string fields in raw feeds. Each returns null for malformed input.

Spark's casts are more lenient than the feed formats (they accept ``1e3``, ``2025-1-5`` and
``yes``), so the format is validated first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from hearthbook.functions.binding import let

# Accepted string formats for each column type.
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BOOLEAN_PATTERN = r"(?i)t|f|true|false"

_PATTERNS_BY_TYPE = {
    LongType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
    DateType: _DATE_PATTERN,
    BooleanType: _BOOLEAN_PATTERN,
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"
_JSON_NUMBER_MEMBER_PATTERN = r'"\s*:\s*-?[0-9]'
# Group 1 captures everything up to the next number outside a string; group 2 captures the number.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'
)


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check whether the string matches the format of ``data_type``, without a range check."""
    return text.rlike(rf"\A *(?:{_PATTERNS_BY_TYPE[type(data_type)]}) *\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. Decimals are rounded to its scale and null on overflow."""
    if isinstance(data_type, StringType):
        return text
    return when(matches_type_format(text, data_type), trim(text).try_cast(data_type))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a string map; null unless the input is exactly one valid object.

    JSON nulls stay null and other values are kept as their JSON text. For duplicate keys, the
    last value is kept.
    """
    raw_entries = _parse_json_entries(text)
    # The JSON parser converts numbers to doubles, so quote them first to preserve precision.
    lossless_entries = zip_with(
        raw_entries,
        _parse_json_entries(regexp_replace(text, _NEXT_JSON_NUMBER_PATTERN, '$1"$2"')),
        lambda raw, quoted: when(raw["value"].rlike(r"\A[\[{]"), raw).otherwise(quoted),
    )
    entries = when(text.rlike(_JSON_NUMBER_MEMBER_PATTERN), lossless_entries).otherwise(
        raw_entries
    )
    return when(text.rlike(_JSON_OBJECT_PATTERN), let(entries, _to_map_keep_last))


def _parse_json_entries(text: Column) -> Column:
    """Parse a JSON object into key-value entries, preserving order and duplicate keys."""
    # The parser ignores anything after a complete value. Wrapping the input in an array that must
    # end in null turns trailing text into a parse error.
    wrapped = concat(lit("["), text, lit(",null]"))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap_entries(items: Column) -> Column:
        return when((size(items) == 2) & get(items, 1).isNull(), map_entries(items[0]))

    return let(parsed, unwrap_entries)


def _to_map_keep_last(entries: Column) -> Column:
    keys = reverse(entries["key"])
    deduped = F.filter(
        reverse(entries), lambda e, i: array_position(keys, e["key"]) == i + 1
    )
    has_duplicates = size(array_distinct(keys)) < size(entries)
    return map_from_entries(when(has_duplicates, deduped).otherwise(entries))
