"""Parse strings into typed values. Malformed input yields null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Spark's casts also accept a bare year, a bare time of day or an exponent, so the format is validated first.
_TIMESTAMP_PATTERN = (
    r"\A *\d{4}-\d\d-\d\d(?:[T ]\d\d?:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)? *\z"
)
_AMOUNT_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` with optional ``H:mm:ss``, fractional seconds and offset as a timestamp."""
    text = col(column)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_amount(column: str) -> Column:
    """A plain decimal number as ``decimal(10,2)``, halves going away from zero; null if it does not fit."""
    text = col(column)
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(10,2)"))
