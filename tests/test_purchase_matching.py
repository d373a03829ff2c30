"""Test purchase-to-order matching: checkpoint files, output file layout and edge-case rows."""

from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import utc
from shoplake.layouts import ORDERS
from shoplake.operators.feed import change_rows
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import SCHEMAS
from shoplake.streaming.purchases import finish_matching, start_matching
from shoplake.streaming.runner import CATCH_UP, await_all, checkpoint_path
from tests.support import assert_same_rows, data_files, corrupt_files, write_raw_zone


def purchase(event_id: str | None, user_id: str | None, timestamp: str) -> tuple:
    return (
        event_id,
        user_id,
        "purchase",
        None,
        timestamp,
        None,
        None,
        None,
        utc(timestamp),
    )


def order(order_id: str | None, user_id: str | None, timestamp: str) -> tuple:
    return "I", order_id, user_id, timestamp, None, None, utc(timestamp), 1


def read_input_streams(spark: SparkSession, base_dir: Path) -> list[DataFrame]:
    """Return the event and order CDC streams for all raw zones under ``base_dir``."""
    events_df, orders_df = (
        spark.readStream.schema(SCHEMAS[name]).parquet(f"{base_dir}/*/{name}.parquet")
        for name in ("click_events", "orders_cdc")
    )
    return [events_df, change_rows(orders_df, ORDERS)]


def test_catch_up_writes_no_changelog_and_live_stream_resumes_from_checkpoint(
    spark, tmp_path
):
    def get_state_file_suffixes() -> set[str]:
        return {path.suffix for path in Path(checkpoint_path(table)).rglob("*")} & {
            ".zip",
            ".changelog",
        }

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    table = Table(spark, f"{tmp_path}/matches")
    first_ts = "2026-03-01T23:55:00"
    second_ts = "2026-03-02T00:05:00"
    purchases = [
        purchase(*ids, first_ts)
        for ids in [("e1", "u1"), ("e1", "u1"), ("e2", ""), (None, "u1"), ("e3", None)]
    ]
    write_raw_zone(
        tmp_path / "raw/1",
        click_events=purchases,
        orders_cdc=[order("o1", "u1", first_ts)] * 2,
    )
    await_all(
        start_matching(
            *read_input_streams(spark, tmp_path / "raw"), table.path, CATCH_UP
        )
    )
    assert get_state_file_suffixes() == {".zip"}

    orders = [
        order("o1", "u1", first_ts),
        order(None, "u1", second_ts),
        order("o3", None, second_ts),
    ]
    write_raw_zone(tmp_path / "raw/2", click_events=purchases, orders_cdc=orders)
    (live_query,) = start_matching(
        *read_input_streams(spark, tmp_path / "raw"), table.path, timedelta(seconds=0.2)
    )
    try:
        live_query.processAllAvailable()
    finally:
        live_query.stop()
    assert ".changelog" in get_state_file_suffixes()
    finish_matching(spark, table.path)
    assert_same_rows(
        table.read().select("event_id", "order_id"),
        [("e1", "o1"), ("e1", None), ("e2", None)],
    )


def test_batch_writes_one_file_per_day_and_finish_reads_only_pending_partitions(
    spark, tmp_path
):
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    table = Table(spark, f"{tmp_path}/matches")
    first_ts = "2026-03-01T10:00:00"
    last_ts = "2026-03-05T10:00:00"
    purchases = [purchase(f"e{i}", f"u{i}", first_ts) for i in range(30)]
    orders = [order(f"o{i}", f"u{i}", first_ts) for i in range(30)]
    purchases += [
        purchase("matched", "u1", last_ts),
        purchase("waiting", "u2", last_ts),
    ]
    write_raw_zone(
        tmp_path / "raw/1",
        click_events=purchases,
        orders_cdc=[*orders, order("last", "u1", last_ts)],
    )
    await_all(
        start_matching(
            *read_input_streams(spark, tmp_path / "raw"), table.path, CATCH_UP
        )
    )
    assert table.read().count() == 31 and len(data_files(table, "2026-03-01")) == 1

    corrupt_files(data_files(table, "2026-03-01"))
    finish_matching(spark, table.path)
    last_day_df = table.read(where="event_day = '2026-03-05'").select(
        "event_id", "order_id"
    )
    assert_same_rows(last_day_df, [("matched", "last"), ("waiting", None)])
