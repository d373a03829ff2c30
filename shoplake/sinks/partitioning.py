"""Partitioning and bucketing schemes for tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

KEY_BUCKETS = "spark.shoplake.keyBuckets"
"""Session config key for the number of buckets in a new table that is partitioned or bucketed by key."""

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Spark's placeholder for a null value in a partition path."""

_MAX_DEFAULT_BUCKETS = 1_024


@dataclass(frozen=True)
class Partitioning:
    columns: dict[str, str] = field(default_factory=dict)
    """Maps each partition column to the SQL expression that derives it."""
    keys: Sequence[str] = ()
    """The merge key columns."""
    follows_keys: bool = True
    """Whether the keys alone determine a row's partition, so that a merge can avoid a full table scan."""
    buckets: int = 0
    """If nonzero, files are bucketed and sorted by the keys, so joins on those keys do not shuffle the table."""

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", *(expr(sql).alias(name) for name, sql in self.columns.items())
        )


def partition_path_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression for a row's partition path, such as ``order_day=2026-03-01``."""
    segments = (
        f", concat('{name}=', coalesce(CAST({name} AS string), '{NULL_PARTITION}'))"
        for name in columns
    )
    return f"concat_ws('/'{''.join(segments)})"


def get_bucket_count(spark: SparkSession) -> int:
    default_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_DEFAULT_BUCKETS
    )
    return int(spark.conf.get(KEY_BUCKETS, str(default_buckets)))


def bucket_sql(spark: SparkSession, key: str) -> str:
    return f"pmod(xxhash64({key}), {get_bucket_count(spark)})"


def partition_by_day(
    date_col: str, timestamp_col: str, keys: Sequence[str] = (), *, hourly: bool = False
) -> Partitioning:
    """Partition by ``date_col``, the UTC date of ``timestamp_col``, and also by ``hour_of_day`` if ``hourly``."""
    hour_partition = {"hour_of_day": f"hour({timestamp_col})"} if hourly else {}
    return Partitioning(
        {date_col: f"to_date({timestamp_col})", **hour_partition},
        keys,
        follows_keys=timestamp_col in keys,
    )


def partition_by_key(spark: SparkSession, key: str) -> Partitioning:
    """Partition by ``key_bucket``, a hash of the key, so that a small merge reads and rewrites only a few buckets."""
    return Partitioning({"key_bucket": bucket_sql(spark, key)}, (key,))
