"""Spark session settings that the library relies on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_TUNING_DEFAULTS = {
    # Split a skewed join partition once it is twice the median size and large enough for two tasks, even if that
    # adds a shuffle for the next operator.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small incremental batch still touches many days; keep several tasks so that its files are written in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Daily sketches have one group per day. Above the default of 128 groups, tasks fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # State for hours of event ids does not fit on the heap. RocksDB keeps it on disk and checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across an executor's state stores, so that large batches do not fill a buffer in each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state store preallocates megabytes of local disk for its logs, however little state it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # With this format, a stream-stream join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Spark's defaults for these settings target clusters. Local mode performs best with one task per core.
_PARALLELISM_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply tuning defaults for any settings not already configured.

    The library treats days, weeks and timestamp strings without a zone as UTC, so the time zone is always overridden.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(_TUNING_DEFAULTS)
    if is_local(spark):
        defaults |= dict.fromkeys(
            _PARALLELISM_CONFIG_KEYS, str(spark.sparkContext.defaultParallelism)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings until the block exits. A streaming query started in the block keeps the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Above 2,000 partitions Spark would average shuffle block sizes, which hides skewed partitions.
            "spark.shuffle.accurateBlockSkewedFactor": "2",
            # Recording the Python call site of every column expression slows down plan construction.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Micro-batches and iterations repeat their plans; keep generated code cached, even across stream restarts.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
