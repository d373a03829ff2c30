"""Check that streaming output is independent of micro-batch boundaries, restarts and reprocessed batches."""

import re
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from shoplake.defaults import utc
from shoplake.layouts import EVENT_FIELDS, ORDERS
from shoplake.plain_sql import load_plain_sql
from shoplake.session import configure
from shoplake.sinks.table import Table
from shoplake.sources.event_files import read_events
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming import alarms, changes, events, purchases, windows
from shoplake.streaming.runner import (
    CATCH_UP,
    COMPACT_EVERY,
    REPLAY_BATCH_ROWS,
    replay,
    replay_batch_rows,
    replay_in_order,
    with_trigger,
)
from shoplake.streaming.sources import event_stream
from tests.support import (
    assert_same_rows,
    data_files,
    format_event_line,
    rows_of,
    run_sql,
    select,
    write_files,
    capture_write_plans,
)

# Both split points fall within a high-traffic hour of the "awkward" zone.
SPLIT_TIMES = [utc("2026-03-01 00:00:30"), utc("2026-03-01 00:31:00")]


def replay_with_crashes(
    base_dir: Path, start_queries: Callable, *inputs: tuple[DataFrame, str]
) -> None:
    """Replay the inputs, deleting the latest checkpoint commit before each restart so Spark reprocesses that batch."""

    def restart(*streams: DataFrame) -> list[StreamingQuery]:
        for commits_dir in base_dir.rglob("commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            for path in commits_dir.glob(f"*{latest_commit.name}*"):
                path.unlink()
                deleted_files.append(path)
        return start_queries(*streams)

    deleted_files = []
    conf = inputs[0][0].sparkSession.conf
    conf.set("spark.sql.shuffle.partitions", 2)
    conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    conf.set(COMPACT_EVERY, 2)
    replay(restart, *inputs, cuts=SPLIT_TIMES)
    assert deleted_files


def run_reference_sql(query: Callable, raw: RawZone) -> list[tuple]:
    return run_sql(raw.folder, load_plain_sql(query))


def test_landing_recovers_from_crashes(spark, zones, tmp_path):
    df = RawZone(spark, zones["awkward"]).events()
    landing_dir = f"{tmp_path}/landed"
    replay_with_crashes(
        tmp_path,
        lambda stream: events.start_landing(stream, landing_dir, CATCH_UP),
        (df, "landed_at"),
    )
    assert_same_rows(read_events(spark, landing_dir), df)


def test_matching_recovers_from_crashes_and_finish_is_idempotent(
    spark, zones, tmp_path
):
    raw = RawZone(spark, zones["awkward"])
    table = Table(spark, f"{tmp_path}/matches")
    inputs = (raw.events(), "landed_at"), (raw.changes(ORDERS), "file_time")
    replay_with_crashes(
        tmp_path,
        lambda *streams: purchases.start_matching(*streams, table.path, CATCH_UP),
        *inputs,
    )
    for _ in range(2):
        purchases.finish_matching(spark, table.path)
    assert_same_rows(
        table.read(), run_reference_sql(purchases.stream_purchase_order_match, raw)
    )


def test_alarms_recover_from_crashes_and_alert_once_per_transition(
    spark, zones, tmp_path
):
    raw = RawZone(spark, zones["awkward"])
    table = Table(spark, f"{tmp_path}/hours")
    replay_with_crashes(
        tmp_path,
        lambda stream: alarms.start_alarms(stream, table.path, CATCH_UP),
        (raw.events(), "landed_at"),
    )
    for _ in range(2):
        alarms.finish_alarms(spark, table.path)
    assert_same_rows(table.read(), run_reference_sql(alarms.stream_quality_alarms, raw))
    transitions = rows_of(table.read().select("landing_hour", "transition").dropna())
    assert (
        transitions
        and rows_of(table.read(alarms.ALERTS).select("landing_hour", "transition"))
        == transitions
    )


def test_live_stream_emits_open_windows_quarantines_late_rows_and_evicts_state(
    spark, tmp_path
):
    def ingest_file(filename: str, hour: int, *records: tuple[str | None, str]) -> None:
        landed_at = f"2026-03-01T{hour}:30:00Z"
        text = "".join(
            format_event_line(event_id, event_time, landed_at=landed_at)
            for event_id, event_time in records
        )
        write_files(tmp_path, {filename: text})
        (tmp_path / filename).rename(tmp_path / "raw" / filename)
        for query in queries:
            query.processAllAvailable()

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    (tmp_path / "raw").mkdir()
    sessions = Table(spark, f"{tmp_path}/sessions")
    quarantine = Table(spark, f"{tmp_path}/aside")
    stream = event_stream(spark, f"{tmp_path}/raw")
    queries = windows.start_sessions(
        stream, sessions.path, quarantine.path, timedelta(seconds=0.2)
    )
    try:
        ingest_file(
            "a.json",
            10,
            ("e1", "2026-03-01T10:29:00"),
            ("ahead", "2031-01-01"),
            (None, "2026-03-01T10:29:00"),
        )
        assert rows_of(sessions.read().select("event_count")) == [(1,)]
        ingest_file(
            "b.json", 12, ("e2", "2026-03-01T10:30:00"), ("late", "2026-03-01T10:29:59")
        )
        ingest_file("c.json", 20, ("e3", "2026-03-01T20:29:00"))
        state_row_counts = [
            operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
        ]
    finally:
        for query in queries:
            query.stop()
    assert rows_of(sessions.read().select(F.hour("session_hour"), "event_count")) == [
        (10, 2),
        (20, 1),
    ]
    assert rows_of(quarantine.read().select("event_id")) == [
        (None,),
        ("ahead",),
        ("late",),
    ]
    assert state_row_counts == [1, 1]


def test_stream_compacts_small_files(spark, zones, tmp_path):
    spark.conf.set(COMPACT_EVERY, 2)
    raw = RawZone(spark, zones["awkward"])
    table = Table(spark, f"{tmp_path}/events")
    replay(
        lambda stream: events.start_deduplication(stream, table.path, CATCH_UP),
        (raw.events(), "landed_at"),
        cuts=[*SPLIT_TIMES, utc("2026-04-01")],
    )
    assert_same_rows(table.read(), run_reference_sql(events.stream_events_dedup, raw))
    assert len(data_files(table, "2026-03-01")) == 1


def test_state_size_does_not_grow_with_replay_length(spark, tmp_path):
    def measure_peak_state_rows(days: int) -> int:
        timestamp = timestamp_seconds(
            col("id") * 7 % (days * 240) * 360 + 1_772_323_200
        )
        fields = {name: col("id").cast("string") for name in EVENT_FIELDS} | {
            "event_timestamp": timestamp.cast("string")
        }
        df = (
            spark.range(days * 240)
            .withColumns({**fields, "landed_at": timestamp})
            .drop("id")
        )
        table = Table(spark, f"{tmp_path}/{days}")
        queries = []

        def start_queries(stream: DataFrame) -> list[StreamingQuery]:
            queries.extend(
                windows.start_funnel(stream, table.path, CATCH_UP, hourly=False)
            )
            return queries

        replay_in_order(start_queries, (df, "landed_at"), cuts=[])
        assert table.read().agg(F.sum("event_count")).first()[0] == 4 * days * 240
        return max(
            sum(op.numRowsTotal for op in progress.stateOperators)
            for progress in queries[0].recentProgress
        )

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    spark.conf.set(REPLAY_BATCH_ROWS, 240)
    assert measure_peak_state_rows(6) < 1.4 * measure_peak_state_rows(2)


def test_stream_fails_when_checkpoint_is_lost(spark, zones, tmp_path):
    df = RawZone(spark, zones["awkward"]).events()
    table = Table(spark, f"{tmp_path}/events")
    with table.commit() as commit:
        commit.current.last_batch = 7
    with pytest.raises(StreamingQueryException, match="checkpoint has gone back"):
        replay(
            lambda stream: events.start_deduplication(stream, table.path, CATCH_UP),
            (df, "landed_at"),
            cuts=[],
        )


def collect_batch_metrics(
    df: DataFrame, checkpoint_dir: Path, *metrics: Column
) -> list[tuple]:
    """Replay ``df`` in ``id`` order and return the ``metrics`` aggregates for each micro-batch."""

    def start_queries(stream: DataFrame) -> list[StreamingQuery]:
        stream = stream.withColumn("task", spark_partition_id())
        writer = stream.writeStream.foreachBatch(
            lambda batch, _: results.append(tuple(batch.agg(*metrics).first()))
        )
        return [
            with_trigger(
                writer.option("checkpointLocation", str(checkpoint_dir)), CATCH_UP
            ).start()
        ]

    results = []
    replay_in_order(start_queries, (df, "id"), cuts=[])
    return results


def test_batch_size_scales_with_backlog_up_to_limit(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    sizes = [
        size
        for (size,) in collect_batch_metrics(spark.range(120_000), tmp_path, count("*"))
    ]
    assert len(sizes) == 4 and sum(sizes) == 120_000
    assert (
        replay_batch_rows(spark, 10**7) == replay_batch_rows(spark, 10**12) == 200_000
    )
    spark.conf.set(REPLAY_BATCH_ROWS, 240)
    assert replay_batch_rows(spark, 10**7) == 240


def test_counts_are_merged_without_broadcasting_keys(spark, zones, tmp_path):
    sessions = Table(spark, f"{tmp_path}/sessions")
    funnel = Table(spark, f"{tmp_path}/funnel")

    def start_queries(stream: DataFrame) -> list[StreamingQuery]:
        return [
            *windows.start_sessions(
                stream, sessions.path, f"{tmp_path}/aside", CATCH_UP, hourly=False
            ),
            *windows.start_funnel(stream, funnel.path, CATCH_UP, hourly=False),
        ]

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    write_plans = [capture_write_plans(table) for table in (sessions, funnel)]
    replay(
        start_queries,
        (RawZone(spark, zones["awkward"]).events(), "landed_at"),
        cuts=SPLIT_TIMES[:1],
    )
    for plans in map("".join, write_plans):
        assert "LeftAnti" in plans and "Broadcast" not in plans


def test_sessions_catch_up_writes_state_snapshots_without_changelog(
    spark, zones, tmp_path
):
    def start_queries(stream: DataFrame) -> list[StreamingQuery]:
        return windows.start_sessions(
            stream, f"{tmp_path}/sessions", f"{tmp_path}/aside", CATCH_UP, hourly=False
        )

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    original_conf = spark.conf.getAll
    replay(
        start_queries, (RawZone(spark, zones["awkward"]).events(), "landed_at"), cuts=[]
    )
    assert any(tmp_path.rglob("*.zip")) and not any(tmp_path.rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_replay_reads_each_batch_in_parallel_and_preserves_batch_order(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    spark.conf.set("spark.sql.files.minPartitionNum", 4)
    spark.conf.set(REPLAY_BATCH_ROWS, 100_000)
    metrics = count_distinct("task"), count("*"), F.min("id"), F.max("id") + 1
    task_counts, sizes, starts, ends = zip(
        *collect_batch_metrics(spark.range(300_000), tmp_path, *metrics)
    )
    assert task_counts == (4, 4, 4) and sum(sizes) == 300_000
    assert (*starts, 300_000) == (0, *ends)


def test_deduplication_shuffles_unique_events_only_to_partition_by_day(spark, tmp_path):
    timestamp = timestamp_seconds(col("id") + 1_772_323_200)
    fields = dict.fromkeys(EVENT_FIELDS, col("id").cast("string")) | {
        "event_id": (col("id") % 990).cast("string")
    }
    df = (
        spark.range(1_000)
        .union(spark.range(5))
        .withColumns({**fields, "landed_at": timestamp})
        .drop("id")
    )
    table = Table(spark, f"{tmp_path}/events")
    plans = capture_write_plans(table)
    split_times = [utc("2026-03-01 00:10:00")]
    replay(
        lambda stream: events.start_deduplication(stream, table.path, CATCH_UP),
        (df, "landed_at"),
        cuts=split_times,
    )
    assert_same_rows(
        table.read().select("event_id", "user_id"),
        [(str(n), str(n)) for n in range(990)],
    )
    append_plans = [plan for plan in plans if "landing_day" in plan]
    assert len(append_plans) == 2
    for plan in append_plans:
        assert (
            "event_timestamp" in plan and plan.count("Exchange hashpartitioning") == 1
        )


def test_state_store_disk_preallocation_is_disabled_unless_configured(spark):
    fallocate_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    assert spark.conf.get(fallocate_key, None) == "false"
    spark.conf.set(fallocate_key, True)
    assert configure(spark).conf.get(fallocate_key) == "true"
