"""Source data monitoring: volumes, schema drift, sequence anomalies, referential integrity and arrival delays."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    to_date,
    transform,
    when,
)

from shoplake.functions import csv_text, json_text
from shoplake.functions.calendar import micros, micros_between
from shoplake.functions.measures import coalesce_zero, safe_divide
from shoplake.layouts import (
    DELETE,
    EVENT_JSON_FIELDS,
    INSERT,
    ORDERS,
    UPDATE,
    USERS,
    FeedLayout,
)
from shoplake.operators.events import (
    first_arrivals,
    drop_missing_event_ids,
    with_event_time,
)
from shoplake.operators.feed import FEED_ORDER, is_load, with_previous
from shoplake.operators.joins import union_all
from shoplake.operators.quality import count_orphans
from shoplake.scratch import materialize
from shoplake.sources.change_files import (
    expected_field_count,
    filter_feed_files,
    is_accepted,
    is_load_file,
)
from shoplake.sources.event_files import split_records
from shoplake.sources.raw_zone import RawZone

# Exclusive upper bound of each delay bucket.
_DELAY_BUCKETS = {
    "early": timedelta(0),
    "under_2m": timedelta(minutes=2),
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
}


def count_operations(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Count rows, distinct keys and files per day and operation. The initial load has a null day."""
    return feed.groupBy(
        lit(layout.name).alias("source_table"),
        to_date("file_time").alias("feed_day"),
        "op",
    ).agg(
        count("*").alias("row_count"),
        count_distinct(layout.key).alias("key_count"),
        count_distinct("source_file").alias("file_count"),
    )


def find_sequence_anomalies(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Find CDC records inconsistent with their key's previous state, which indicates lost or replayed files."""
    op = col("op")
    is_key_absent = col("previous").isNull()
    anomaly = (
        when((op == INSERT) & ~is_key_absent, "insert_of_live_key")
        .when((op == UPDATE) & is_key_absent, "update_of_absent_key")
        .when((op == DELETE) & is_key_absent, "delete_of_absent_key")
        .when(
            (op == UPDATE) & (col("previous") == struct(*layout.attributes)),
            "update_without_change",
        )
    )
    return (
        with_previous(feed, layout, layout.attributes)
        .select(
            lit(layout.name).alias("source_table"),
            *FEED_ORDER,
            col(layout.key).alias("record_key"),
            anomaly.alias("anomaly"),
        )
        .filter(~is_load() & col("anomaly").isNotNull())
    )


def audit_files(files: DataFrame, layout: FeedLayout) -> DataFrame:
    """Count total, short, long and multiline records per CSV file, and flag whether ingestion would accept it."""
    expected_count = col("expected")

    def count_matching(
        array_column: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return size(F.filter(array_column, predicate)).cast("bigint")

    return (
        files.withColumns(
            {
                "records": csv_text.records(col("content")),
                "expected": expected_field_count(layout),
            }
        )
        .withColumn(
            "widths", transform("records", lambda record: size(csv_text.fields(record)))
        )
        .select(
            "file_path",
            lit(layout.name).alias("source_table"),
            when(is_load_file(), "load").otherwise("change").alias("file_kind"),
            size("records").cast("bigint").alias("record_count"),
            count_matching(
                "widths", lambda field_count: field_count < expected_count
            ).alias("short_records"),
            count_matching(
                "widths", lambda field_count: field_count > expected_count
            ).alias("long_records"),
            count_matching("records", lambda record: record.contains("\n")).alias(
                "multiline_records"
            ),
            is_accepted(expected_count).alias("accepted"),
        )
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return each top-level field and JSON type in the event files, with its frequency and the first file it is in."""
    objects = split_records(files).filter(~col("is_corrupt"))
    object_schema = json_text.member_types(col("record"))
    # Each file has few distinct object schemas, so aggregate by schema before exploding the fields.
    schema_counts = materialize(
        objects.groupBy("file_path", object_schema.alias("shape")).count()
    )
    is_expected = col("field_name").isin(*EVENT_JSON_FIELDS) & col("json_type").isin(
        "string", "null"
    )
    return (
        schema_counts.select(
            "file_path",
            "count",
            inline(array_distinct("shape")).alias("field_name", "json_type"),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("object_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
        .select(
            "field_name",
            "json_type",
            "object_count",
            safe_divide(
                "object_count", schema_counts.agg(F.sum("count")).scalar()
            ).alias("share"),
            "file_count",
            "first_file",
            is_expected.alias("expected"),
        )
    )


def summarize_arrival_delays(raw_events: DataFrame) -> DataFrame:
    """Count first arrivals and duplicates per landing day and delay bucket."""
    delay = micros_between("event_time", "landed_at")
    bucket = when(delay.isNull(), "unknown")
    for name, upper_bound in _DELAY_BUCKETS.items():
        bucket = bucket.when(delay < micros(upper_bound), name)
    group_keys = [
        to_date("landed_at").alias("landing_day"),
        bucket.otherwise("longer").alias("delay_band"),
    ]

    events = drop_missing_event_ids(raw_events)
    totals = (
        with_event_time(events)
        .groupBy(*group_keys)
        .agg(count("*").alias("rows"), F.max(delay).alias("delay"))
    )
    first_arrival_counts = (
        first_arrivals(events, "event_time", "landed_at").groupBy(*group_keys).count()
    )
    return totals.join(
        first_arrival_counts, ["landing_day", "delay_band"], "left"
    ).select(
        "landing_day",
        "delay_band",
        coalesce_zero("count").alias("first_arrivals"),
        (col("rows") - coalesce_zero("count")).alias("copies"),
        (col("delay") / 1e6).alias("max_delay_seconds"),
    )


def feed_op_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the daily volume of the user and order CDC feeds.

    Every row is counted under its raw operation code, so invalid codes are visible. Each initial load is one file with
    a null day.
    """
    raw = RawZone(spark, raw_dir)
    return union_all(
        count_operations(raw.feed(layout), layout) for layout in (USERS, ORDERS)
    )


def feed_sequence_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the user and order CDC records that are inconsistent with their key's previous state.

    These are inserts of existing keys, updates and deletes of missing keys, and no-op updates. Each is still applied
    when evaluating later changes.
    """
    raw = RawZone(spark, raw_dir)
    return union_all(
        find_sequence_anomalies(raw.feed(layout), layout) for layout in (USERS, ORDERS)
    )


def cdc_file_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check every delivered CSV file against its layout to catch ragged records and added columns early.

    A file is ``accepted`` unless its first record has the wrong number of fields. Files without a ``.csv`` extension
    are ignored.
    """
    files = RawZone(spark, raw_dir).table("cdc_files")
    return union_all(
        audit_files(filter_feed_files(files, f"cdc/{layout.name}/"), layout)
        for layout in (USERS, ORDERS)
    )


def events_json_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile the event files for schema drift, showing which fields and types appeared and when.

    There is one row per top-level field and JSON type. A row is ``expected`` if it is a known event field whose type
    is string or null.
    """
    return profile_json_fields(RawZone(spark, raw_dir).table("event_files"))


def event_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the arrival delays of events and their duplicates, for sizing streaming watermarks and state retention.

    Rows are counted per landing day and delay bucket. ``early`` means the source clock runs ahead, and ``unknown``
    means the timestamp could not be parsed.
    """
    return summarize_arrival_delays(RawZone(spark, raw_dir).events())


def referential_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key between orders, order lines, events, users and products.

    Deleted users and orders do not count as parents. Null keys are not orphans and are counted separately.
    """
    raw = RawZone(spark, raw_dir)
    users, orders = raw.live(USERS), raw.live(ORDERS)
    items = raw.items()
    events = raw.events()
    products = raw.products()
    orphan_counts = {
        "order_user": count_orphans(orders, users, "user_id"),
        "line_order": count_orphans(items, orders, "order_id"),
        "line_product": count_orphans(items, products, "product_id"),
        "event_user": count_orphans(events, users, "user_id"),
        "event_product": count_orphans(events, products, "product_id"),
    }
    results = union_all(
        counts.select(lit(name).alias("relation"), "*")
        for name, counts in orphan_counts.items()
    )
    return results.withColumn("passed", col("orphan_rows") == 0)
