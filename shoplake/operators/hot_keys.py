"""Detection of hot (skewed) keys, which have too many rows for one task.

Keys are counted in a sample whose rate is just high enough to detect a hot key, so the threshold holds at any
table size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, least, lit, xxhash64

HOT_KEY_ROWS_CONF = "spark.shoplake.hotKeyRows"
"""Session config: the approximate limit on one key's rows per task. It affects performance, never results."""

SALT_BUCKETS_COLUMN = "_pieces"
"""The column holding the number of salt buckets for a hot key. It is null for all other keys."""

_DEFAULT_HOT_KEY_ROWS = 10_000
_SAMPLES_AT_THRESHOLD = 100
# Many small salt buckets distribute more evenly across tasks than a few large ones.
_SALT_BUCKETS_PER_TASK = 8
# Caps the broadcast size. Any hot key beyond the cap holds less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 1_000_000


class HotKeys:
    """The hot values of column ``key`` in ``census``, which should be cheap to scan. Falsy if there are none."""

    def __init__(self, census: DataFrame, key: str):
        spark = census.sparkSession
        self._hash = xxhash64(key)
        threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sample_rate = min(_SAMPLES_AT_THRESHOLD / threshold, 1.0)
        counts = (
            census.select(self._hash.alias("_hash"))
            .sample(sample_rate, seed=0)
            .groupBy("_hash")
            .count()
        )
        salt_buckets = (
            least(ceil(col("count") / (sample_rate * threshold)), lit(num_partitions))
            * _SALT_BUCKETS_PER_TASK
        )
        hot_keys = counts.filter(col("count") >= sample_rate * threshold).select(
            "_hash", salt_buckets.alias(SALT_BUCKETS_COLUMN), "count"
        )
        self._found = hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)

    def __bool__(self) -> bool:
        return bool(self._found)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_BUCKETS_COLUMN``, using a broadcast join to avoid a shuffle."""
        columns = {
            name: pa.array([row[name] for row in self._found], pa.int64())
            for name in ("_hash", SALT_BUCKETS_COLUMN)
        }
        hot_keys = df.sparkSession.createDataFrame(pa.table(columns))
        return df.join(broadcast(hot_keys), self._hash == col("_hash"), "left").drop(
            "_hash"
        )
