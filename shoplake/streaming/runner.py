"""Helpers for streaming into tables, either live or by replaying previously landed data."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.functions.calendar import increment_filters
from shoplake.operators.joins import union_all
from shoplake.scratch import scratch_folder, scratch_scope
from shoplake.sinks.table import Commit, Table
from shoplake.storage import Storage

EVERY_MINUTE = timedelta(seconds=60)
CATCH_UP = None
"""Interval value that selects the ``availableNow`` trigger: process all available data, then stop."""

COMPACT_EVERY = "spark.shoplake.compactEvery"
"""Session config key: the number of batches between compactions of the partitions a stream has added small files to."""

REPLAY_BATCH_ROWS = "spark.shoplake.replayBatchRows"
"""Session config key: the approximate number of rows per micro-batch in :func:`replay_in_order`."""

_DEFAULT_COMPACT_EVERY = 360
_BATCHES_PER_DELIVERY = 4
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 100_000
_MIN_ROWS_PER_FILE = 25_000
_MAX_ROWS_PER_FILE = 1_000_000


def with_trigger(
    writer: DataStreamWriter, interval: timedelta | None
) -> DataStreamWriter:
    if interval is CATCH_UP:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval.total_seconds()} seconds")


def state_store_settings(interval: timedelta | None) -> dict[str, str]:
    """Return the config overrides for a stateful stream. Catch-up runs checkpoint snapshots instead of changelogs.

    Large catch-up batches replace nearly all state, and the next state load would have to replay each of those changes.
    Spark reads both formats, so a live stream can resume from the same checkpoint.
    """
    if interval is CATCH_UP:
        return {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
        }
    return {}


def checkpoint_path(table: Table) -> str:
    """Return the checkpoint location. It is inside the table directory, so both are kept, copied or dropped together."""
    return f"{table.path}/checkpoint"


def stream_into(
    table: Table,
    stream: DataFrame,
    apply_batch: Callable[[Commit, DataFrame], None],
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch exactly once, in its own commit, using ``apply_batch``.

    Spark retries the last batch after a crash. The batch ID is committed with the data, so retries can be detected.
    """
    compact_every = int(
        table.spark.conf.get(COMPACT_EVERY, str(_DEFAULT_COMPACT_EVERY))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), table.commit() as commit:
            last_id = commit.current.last_batch
            if batch_id < last_id:
                raise RuntimeError(
                    f"{table.path} is at batch {last_id}, but its checkpoint has gone back to {batch_id}."
                )
            if batch_id == last_id:
                # The batch is already committed, but stateful operators save their state only when it is computed.
                batch.write.format("noop").mode("append").save()
                return
            apply_batch(commit, batch)
            commit.current.last_batch = batch_id
            if (batch_id + 1) % compact_every == 0:
                commit.compact()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path(table)
    )
    return with_trigger(writer.foreachBatch(write_batch), interval).start()


def replay(
    start_queries: Callable[..., Sequence[StreamingQuery]],
    *inputs: tuple[DataFrame, str],
    cuts: Sequence[datetime],
) -> None:
    """Backfill through a stateless streaming job by replaying stored rows one increment at a time.

    Each input is a DataFrame and the name of its arrival time column. For each increment, ``start_queries`` receives
    one stream per input and must start its queries with ``CATCH_UP``. They resume from their checkpoints as on any
    restart.
    """
    spark = inputs[0][0].sparkSession
    staging_dirs = [scratch_folder(spark, "inbox") for _ in inputs]
    streams = [
        spark.readStream.schema(df.schema).parquet(path)
        for (df, _), path in zip(inputs, staging_dirs)
    ]
    for filters in zip(
        *(increment_filters(arrival_column, cuts) for _, arrival_column in inputs)
    ):
        for (df, _), path, in_increment in zip(inputs, staging_dirs, filters):
            df.filter(in_increment).write.mode("append").parquet(path)
        await_all(start_queries(*streams))


def replay_in_order(
    start_queries: Callable[..., Sequence[StreamingQuery]],
    *inputs: tuple[DataFrame, str],
    cuts: Sequence[datetime],
) -> None:
    """Backfill a stateful job like :func:`replay`, processing each increment in bounded micro-batches in arrival order.

    The watermark advances between batches, so state scales with the batch size rather than the total input size. All
    inputs are written to the same files, so that no stream runs ahead of another.
    """
    spark = inputs[0][0].sparkSession
    staging_dir = scratch_folder(spark, "inbox")
    names = [f"input_{index}" for index in range(len(inputs))]
    merged = union_all(
        df.select(col(arrival_column).alias("arrival"), struct("*").alias(name))
        for name, (df, arrival_column) in zip(names, inputs)
    )
    for index, in_increment in enumerate(increment_filters("arrival", cuts)):
        increment = merged.filter(in_increment)
        backlog_rows = increment.count()
        batch_rows = replay_batch_rows(spark, backlog_rows)
        batch_files = _files_per_batch(spark, batch_rows)
        num_files = max(ceil(backlog_rows * batch_files / batch_rows), 1)
        increment.repartitionByRange(num_files, "arrival").write.parquet(
            f"{staging_dir}/{index}"
        )
        # The file source processes files in order of modification time, oldest first.
        Storage(spark, staging_dir).date_in_order_of_name(f"{staging_dir}/{index}")
        stream = (
            spark.readStream.schema(merged.schema)
            .option("maxFilesPerTrigger", batch_files)
            .parquet(f"{staging_dir}/*")
        )
        await_all(
            start_queries(
                *(
                    stream.filter(col(name).isNotNull()).select(f"{name}.*")
                    for name in names
                )
            )
        )


def replay_batch_rows(spark: SparkSession, backlog_rows: int) -> int:
    """Return the number of rows per micro-batch for a backlog. ``REPLAY_BATCH_ROWS`` takes precedence if set.

    Every batch has the fixed overhead of loading, committing and reporting on each state store. A larger backlog
    therefore gets larger batches rather than more of them, up to a per-task row limit that bounds the state size.
    """
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_rows = ceil(backlog_rows / _BATCHES_PER_DELIVERY)
    default_rows = min(
        max(target_rows, _MIN_ROWS_PER_TASK * num_tasks), _MAX_ROWS_PER_TASK * num_tasks
    )
    return int(spark.conf.get(REPLAY_BATCH_ROWS, str(default_rows)))


def _files_per_batch(spark: SparkSession, batch_rows: int) -> int:
    """Return the number of files per micro-batch.

    Each file is read and parsed by a single task, so aim for one file per task within the per-file row limits.
    """
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(batch_rows // _MIN_ROWS_PER_FILE, num_tasks),
        ceil(batch_rows / _MAX_ROWS_PER_FILE),
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
