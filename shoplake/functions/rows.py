"""Helpers for building rows and columns from values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, struct


def record(**values: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in values.items()))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression, selected as its own column, so Spark does not inline it into every filter on it."""
    return explode(array(expr))


def single_row(spark: SparkSession, /, **values: object) -> DataFrame:
    """Build a single-row DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
