"""Strict JSON parsing, one nesting level at a time, so documents are limited only by Spark's maximum string size.

`from_json` can return any value as text, but then the string "1" is indistinguishable from the number 1.
To preserve the type, every string in a document is prefixed before parsing. An *encoded value* is the
resulting text: a prefixed, unescaped string, the JSON text of any other value, or null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from priceloom.functions.binding import bind

_STRING_PREFIX = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_PREFIXED_DECIMAL = rf"\A{_STRING_PREFIX}[+-]?[0-9]+(\.[0-9]+)?\z"

# Maps the first character of an encoded value to its JSON type. Anything else is a number.
_JSON_TYPES = {
    _STRING_PREFIX: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def _split_array(text: Column) -> Column:
    """Return the array elements as strings, or null unless `text` is exactly one JSON array.

    Spark's parser ignores trailing content after the first value. To detect it, append a hash of the text
    as a sentinel, which is parsed as the second value only if the text contains exactly one value.
    """

    def parse(json_text: Column) -> Column:
        sentinel = xxhash64(json_text).cast("string")
        wrapped_json = concat(lit("["), json_text, lit(",["), sentinel, lit("]]"))
        return bind(
            from_json(wrapped_json, "array<array<string>>", _JSON_PARSER_OPTIONS),
            lambda values: when(get(values, 1) == array(sentinel), get(values, 0)),
        )

    return bind(text, parse)


def array_length(text: Column) -> Column:
    """Return the number of elements, or null unless `text` is exactly one JSON array."""
    return array_size(_split_array(text)).cast("long")


def array_values(text: Column) -> Column:
    """Return the elements as encoded values, or null unless `text` is exactly one JSON array."""
    return _split_array(regexp_replace(text, _JSON_STRING, f'"{_STRING_PREFIX}$1'))


def object_fields(value: Column) -> Column:
    """Parse a JSON object into a map of encoded keys and values. Return null for other types.

    Spark's parser retains duplicate keys, so they are deduplicated here, keeping the last occurrence.
    """

    def deduplicate_keys(fields: Column) -> Column:
        keys = reverse(map_keys(fields))
        entries = reverse(map_entries(fields))
        unique_entries = F.filter(
            entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
        has_duplicates = size(array_distinct(map_keys(fields))) < size(fields)
        return when(has_duplicates, map_from_entries(unique_entries)).otherwise(fields)

    parsed = from_json(value, "map<string,string>", _JSON_PARSER_OPTIONS)
    return when(value.startswith("{"), bind(parsed, deduplicate_keys))


def get_field(fields: Column, name: str) -> Column:
    """Look up a field's encoded value by exact name. Return null if it is absent."""
    return try_element_at(fields, lit(_STRING_PREFIX + name))


def json_type(value: Column) -> Column:
    """Return the JSON type of an encoded value: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    inferred_type = coalesce(
        try_element_at(type_map, substring(value, 1, 1)), lit("number")
    )
    return when(value.isNull(), "null").otherwise(inferred_type)


def as_text(value: Column) -> Column:
    """Return the unescaped content of a JSON string, or null for other types."""
    return when(value.startswith(_STRING_PREFIX), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """Cast a JSON number or a plain decimal string to double. Return null for any other value."""
    is_numeric_string = value.startswith(_STRING_PREFIX) & value.rlike(
        _PREFIXED_DECIMAL
    )
    return when(is_numeric_string, as_text(value)).otherwise(value).try_cast("double")
