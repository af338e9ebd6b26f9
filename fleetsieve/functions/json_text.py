"""Strict JSON parsing that preserves each value's JSON type.

With a string schema, `from_json` cannot distinguish `1` from `"1"`, or an object from a string
containing one. To preserve the type, every string, including keys, is tagged with a leading space
before parsing. A *tagged value* is then one of:

    " abc"    the string abc           "true", "false"    a boolean
    "1.5"     the number 1.5           "{...}", "[...]"   a container, as tagged JSON text
    null      JSON null, or absent
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    transform,
    when,
)

NUMBER_PATTERN = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"

_TAG = " "
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# These patterns match token by token (\G) without backtracking, so they run in linear time and
# constant stack space on input of any length. A token followed by a colon is an object key.
_STRING_BODY = r'(?:[^"\\]+|\\.)*+'
_NEXT_NUMBER = rf'\G((?:[^"\d-]+|"{_STRING_BODY}")*+)({NUMBER_PATTERN})(?!\s*:)'
_NEXT_SCALAR = (
    rf'\G((?:[^"\d-]+|"{_STRING_BODY}"\s*:)*+)(?:("){_STRING_BODY}"|{NUMBER_PATTERN})'
)
_STRING_OR_NUMBER = rf'("){_TAG}({_STRING_BODY})"|"({_STRING_BODY})"'


def tag(text: Column) -> Column:
    """Tag every string in JSON text, without changing whether the text is valid JSON."""
    # After a closing quote the tag is harmless whitespace. After an escaped quote it is removed.
    all_quotes_tagged = replace(text, lit('"'), lit(f'"{_TAG}'))
    return replace(all_quotes_tagged, lit(f'\\"{_TAG}'), lit('\\"'))


def tag_preserving_numbers(text: Column) -> Column:
    """Like `tag`, but also quote numbers so that the parser preserves their exact text."""
    return regexp_replace(tag(text), _NEXT_NUMBER, '$1"$2"')


def container_to_json(value: Column) -> Column:
    """Convert an object or array tagged by `tag_preserving_numbers` back to plain JSON."""
    return regexp_replace(value, _STRING_OR_NUMBER, "$1$2$1$3")


def mask_scalars(text: Column) -> Column:
    """Replace every string and number value in JSON text with a zero, preserving keys and types."""
    return regexp_replace(text, _NEXT_SCALAR, r"$1$2\0$2")


def parse_leading_array(tagged: Column) -> Column:
    """Parse the array at the start of tagged text into its tagged elements."""
    return from_json(tagged, "array<string>", _STRICT_JSON_OPTIONS)


def parse_leading_object(tagged: Column) -> Column:
    """Parse the object at the start of tagged text into a map; see `get_member`."""
    return from_json(tagged, "map<string, string>", _STRICT_JSON_OPTIONS)


def parse_leading_record(tagged: Column, names: Iterable[str]) -> Column:
    """Parse the leading object's named members into a struct; see `field`, `is_valid_record`."""
    return _parse_struct(tagged, _record_fields(names))


def is_valid_record(record: Column) -> Column:
    """Check whether `parse_leading_record` found a complete and strictly valid object."""
    return record.isNotNull() & record["broken"].isNull()


def parse_exact_value(tagged: Column) -> Column:
    """Parse tagged text into a tagged value, or null unless it is exactly one JSON value."""
    return _parse_exact(tagged, "string")


def parse_exact_object(tagged: Column) -> Column:
    """Parse tagged text into a map, or null unless it is exactly one object; see `get_member`."""
    return _parse_exact(tagged, "map<string, string>")


def parse_exact_record(tagged: Column, names: Iterable[str]) -> Column:
    """Like `parse_exact_object`, but cheaper because only named members are read; see `field`."""
    return _parse_exact(tagged, _struct_ddl([*_record_fields(names), "end: string"]))


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return parse_exact_record(tag(text), ()).isNotNull()


def field(record: Column, name: str) -> Column:
    """Return the tagged value of a record field, using the last value for duplicate keys."""
    return record[_TAG + name]


def get_member(members: Column, name: Column | str) -> Column:
    """Return the tagged value of an object member, using the last value for duplicate keys."""
    tagged_name = concat(lit(_TAG), lit(name))
    pos_from_end = array_position(reverse(map_keys(members)), tagged_name).cast("int")
    return get(map_values(members), size(members) - pos_from_end)


def member_names(members: Column) -> Column:
    """Return an object's distinct keys."""
    return transform(array_distinct(map_keys(members)), as_string)


def json_type_of(value: Column) -> Column:
    """Return the JSON type: `null`, `string`, `object`, `array`, `boolean` or `number`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return a string value without its tag, or null for any other type."""
    return when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1)))


def as_text(value: Column) -> Column:
    """Return a string, number or boolean as plain text, or null for an object or array."""
    return coalesce(as_string(value), when(~_starts_with_any(value, "{["), value))


def as_number_text(value: Column) -> Column:
    """Return a number as text, or null for any other type."""
    return when(~_starts_with_any(value, _TAG + "{[tf"), value)


def as_number(value: Column) -> Column:
    # The parser rewrites a number that overflows a double as "Infinity", including the quotes.
    return replace(as_number_text(value), lit('"')).cast("double")


def as_boolean(value: Column) -> Column:
    return when(value.isin("true", "false"), value == "true")


def as_typed_scalar(value: Column, json_type: str) -> Column:
    """Return a scalar as its SQL type if it matches `json_type`, else null (no type coercion)."""
    return {"string": as_string, "number": as_number, "boolean": as_boolean}[json_type](
        value
    )


def _starts_with_any(value: Column, characters: str) -> Column:
    return lit(characters).contains(value.substr(1, 1))


def _record_fields(names: Iterable[str]) -> list[str]:
    return [f"`{_TAG}{name}`: string" for name in names]


def _struct_ddl(fields: list[str]) -> str:
    return f"struct<{', '.join(fields)}>"


def _parse_struct(tagged: Column, fields: list[str]) -> Column:
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"}
    return from_json(tagged, _struct_ddl([*fields, "broken: string"]), options)


def _parse_exact(tagged: Column, sql_type: str) -> Column:
    # The parser ignores trailing text, so append a sentinel and check that it is reached.
    # The sentinel is untagged, so tagged input cannot spoof it.
    is_scalar = sql_type == "string"
    sentinel = '"end"' if is_scalar else '{"end":"end"}'
    wrapped = concat(lit('{"pair":['), tagged, lit(f",{sentinel}]}}"))
    parsed = _parse_struct(wrapped, [f"pair: array<{sql_type}>"])
    value = get(parsed["pair"], 0)
    next_value = get(parsed["pair"], 1)
    reached_end = (next_value if is_scalar else next_value["end"]) == "end"
    return when(is_valid_record(parsed) & reached_end, value)
