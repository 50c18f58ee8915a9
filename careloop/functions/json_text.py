"""Workarounds for Spark's JSON functions, which accept malformed input and reformat numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from careloop.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Scans the text token by token: group 1 is everything up to the next number outside a string,
# group 2 is that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Parsing reformats numbers such as 7.50, 1e3 and -0. Most inputs have none and can skip the token scan.
_LOSSY_NUMBER_PATTERN = r"\s*(?:-0|-?\d+[.eE]|-?\d{19})"
_LOSSY_VALUE_FIELD_PATTERN = r'"value"\s*:' + _LOSSY_NUMBER_PATTERN
_ANY_LOSSY_NUMBER_PATTERN = r"[:,\[](?<!\d:)" + _LOSSY_NUMBER_PATTERN
# Sentinel prefix for quoted numbers. The tracker cannot store NUL, so it never collides with real data.
_NUMBER_MARKER = r"\\u0000#"


def json_type(text: ColumnOrName) -> Column:
    """Return ``object``, ``array`` or ``scalar`` if the text is exactly one JSON value, otherwise null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which must parse as the second and last element.
    """
    sentinel = xxhash64(text).cast("string")
    items = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    first_char = regexp_extract(text, r"\S", 0)
    value_type = (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("scalar")
    )
    return when(F.slice(items, 2, 2) == array(sentinel), value_type)


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object with the given schema, returning null for any other input."""
    return when(
        json_type(text) == "object",
        from_json(quote_numeric_values(text), schema, _STRICT_JSON_OPTIONS),
    )


def parse_entries(entries: ColumnOrName, schema: str) -> Column:
    """Parse each JSON string in an array separately, so a schema mismatch in one does not affect the others."""
    return transform(entries, lambda entry: from_json(entry, schema))


def quote_numeric_values(text: ColumnOrName) -> Column:
    """Quote numbers where needed, so ``value`` fields keep their original formatting when read as strings."""
    return _quote_numbers(as_column(text), _LOSSY_VALUE_FIELD_PATTERN, mark="")


def protect_numbers(text: ColumnOrName) -> Column:
    """Encode numbers as sentinel-prefixed strings where needed, so a JSON round trip leaves them unchanged."""
    return _quote_numbers(as_column(text), _ANY_LOSSY_NUMBER_PATTERN, _NUMBER_MARKER)


def restore_numbers(text: ColumnOrName) -> Column:
    """Convert sentinel-prefixed strings back to JSON numbers. Inverse of :func:`protect_numbers`."""
    return regexp_replace(text, rf'"{_NUMBER_MARKER}([\d.eE+-]+)"', "$1")


def may_contain_string(text: ColumnOrName, target: str) -> Column:
    """Build a cheap prefilter that is false only if no string in the JSON can equal the alphanumeric ``target``."""
    text = as_column(text)
    return text.contains(target) | text.contains("\\u")


def _quote_numbers(text: Column, lossy_pattern: str, mark: str) -> Column:
    return when(
        text.rlike(lossy_pattern),
        regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{mark}$2"'),
    ).otherwise(text)
