"""Training corpus table schemas, and shared helpers for identifying and filtering rows."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shoplake.operators.joins import lookup
from shoplake.operators.ranking import top_n_per_key
from shoplake.scratch import scratch_path, scratch_scope
from shoplake.session import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
"""The standard schema of each table."""

KEY_TYPE = "struct<no_id: boolean, id: bigint, content: bigint>"
"""The data type of :func:`row_key`."""

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``base_path``. Caps Arrow batches at 8 MB unless the session sets its own limit."""
    if configure(spark).conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value strictly between 0 and 1, so results are stable across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def row_key(docs: DataFrame) -> Column:
    """Build a row key that tolerates null or duplicate ``doc_id`` values: only exact duplicate rows share a key.

    Keys are never null. They sort by ``doc_id``, nulls last, and then by a hash of the row.
    """
    columns = [col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    content_hash = xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )


def take_rows(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`row_key` is a ``key`` in ``selection``, each exactly ``copies`` times.

    Operators select rows using only a few columns; this joins the selection back to the full text in a single shuffle.
    Exact duplicates are shuffled as one row, which a single task then replicates.
    """
    key, copies, rank = (
        unique_column_name(docs, base_name) for base_name in ("key", "copies", "rank")
    )
    deduplicated = top_n_per_key(
        docs.withColumn(key, row_key(docs).cast(KEY_TYPE)), [key], [key], 1, rank
    )
    selection = selection.filter(col("copies") > 0).select(
        col("key").alias(key), col("copies").alias(copies)
    )
    replicated = deduplicated.join(selection, key).withColumn(
        copies, explode(sequence(lit(1), copies))
    )
    return replicated.drop(key, copies, rank)


def drop_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose :func:`row_key` is a ``key`` in ``exclusions``, without deduplicating the rest."""
    key = unique_column_name(docs, "key")
    # The key set grows with the corpus, so never broadcast it; a shuffle hash join avoids sorting the text rows.
    excluded_keys = (
        exclusions.select(col("key").alias(key)).distinct().hint("shuffle_hash")
    )
    return lookup(
        docs.withColumn(key, row_key(docs).cast(KEY_TYPE)),
        excluded_keys,
        key,
        "left_anti",
    ).drop(key)


def releases_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly, keep its result in scratch space and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession, "result")
        with scratch_scope():
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return df.sparkSession.read.schema(result.schema).parquet(path)

    return wrapper
