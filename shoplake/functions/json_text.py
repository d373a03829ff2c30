"""Split JSON text into objects and members with regular expressions, preserving the raw text of every value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    regexp_extract_all,
    struct,
    substring,
    to_json,
    try_element_at,
    when,
    zip_with,
)

MAX_DEPTH = 200
"""Maximum nesting depth of objects and arrays. More deeply nested text is not recognized as a value."""

_SPACE = r"[ \t\r]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Java regexes do not support recursion, so the bracket-matching pattern is unrolled once per nesting level.
_BRACKETED = (
    (r'[{\[](?:[^{}\[\]"]++|' + _STRING + "|") * MAX_DEPTH
    + "(?!)"
    + r")*+[}\]]" * MAX_DEPTH
)
_MEMBER = rf"\G{_SPACE}[{{,]{_SPACE}({_STRING}){_SPACE}:{_SPACE}({_STRING}|{_BRACKETED}|[^,}}\s]++)"

# Maps the first character of a JSON value to its type; any other character starts a number.
_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def leading_objects(line: Column) -> Column:
    """Extract the consecutive brace-balanced substrings at the start of a line, each with its leading whitespace."""
    return regexp_extract_all(line, lit(rf"\G{_SPACE}(?=\{{){_BRACKETED}"), 0)


def member_types(valid_object: Column) -> Column:
    """Return the ``name`` and JSON ``type`` of each top-level member."""
    type_map = create_map(*(lit(text) for pair in _TYPES.items() for text in pair))
    names = from_json(
        concat(lit("["), array_join(_extract_members(valid_object, 1), ","), lit("]")),
        "array<string>",
    )

    def infer_member_type(name: Column, value: Column) -> Column:
        json_type = coalesce(
            try_element_at(type_map, substring(value, 1, 1)), lit("number")
        )
        return struct(name.alias("name"), json_type.alias("type"))

    return zip_with(names, _extract_members(valid_object, 2), infer_member_type)


def has_unquoted_values(valid_object: Column) -> Column:
    """Check whether an object may contain a number, array or nested object, which a parser would reformat."""
    return valid_object.rlike(rf'"{_SPACE}:{_SPACE}[-\d\[{{]')


def quote_values(valid_object: Column) -> Column:
    """Replace each non-string, non-null value of an object with a JSON string containing its raw text."""

    def format_member(name: Column, value: Column) -> Column:
        quoted = btrim(to_json(array(value)), lit("[]"))
        return concat(
            name,
            lit(":"),
            when(value.startswith('"') | (value == "null"), value).otherwise(quoted),
        )

    members = zip_with(
        _extract_members(valid_object, 1),
        _extract_members(valid_object, 2),
        format_member,
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _extract_members(valid_object: Column, group: int) -> Column:
    return regexp_extract_all(valid_object, lit(_MEMBER), group)
