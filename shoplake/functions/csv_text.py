"""JVM-side CSV parsing with regular expressions, since ``from_csv`` can neither split records nor count fields.

Records end at a line feed outside quotes. Quotes in a quoted field are escaped by doubling; backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    when,
)

# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def records(content: Column) -> Column:
    """Split file content into records, preserving order and skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return the first record of a file, or null if it has none."""
    return regexp_substr(content, lit(_RECORD))


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
