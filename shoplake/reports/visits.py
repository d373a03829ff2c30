"""Clickstream reports: sessionization, funnels, session paths and cart abandonment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    floor,
    lag,
    length,
    lit,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from shoplake.functions.calendar import time_bucket
from shoplake.functions.measures import is_event, safe_divide
from shoplake.layouts import EVENT_TYPES
from shoplake.operators.events import EVENT_ORDER, event_timeline, timed_events
from shoplake.operators.joins import lookup, salted_lookup, union_all
from shoplake.operators.ranking import top_n
from shoplake.scratch import materialize
from shoplake.sources.raw_zone import RawZone

EVENTS_PER_CHUNK = 4_096


def visits(raw_events: DataFrame, idle: timedelta) -> DataFrame:
    """Sessionize each user's events, starting a new visit after an inactivity gap longer than ``idle``.

    Such a gap cannot fit inside a time bucket of width ``idle``. The window that numbers visits therefore runs over a
    user's buckets rather than their events, which bounds its size by the time range.
    """
    events = timed_events(raw_events, "user_id", "event_type", "product_id", "referrer")
    events = events.filter(col("user_id").isNotNull()).withColumn(
        "slot", time_bucket("event_time", idle)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    buckets = (
        events.groupBy("user_id", "slot")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("after_pause", col("first") > lag("last").over(user_window) + idle)
        .select(
            "user_id",
            "slot",
            (count_if("after_pause").over(user_window) + 1).alias("visit_no"),
        )
    )
    return (
        events.join(buckets, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("event_count"),
            count_if(is_event("purchase")).alias("purchases"),
            count_distinct("product_id").alias("product_count"),
            min_by("referrer", struct(*EVENT_ORDER)).alias("entry_referrer"),
        )
    )


def compute_ordered_funnel(raw_events: DataFrame) -> DataFrame:
    """Count the sessions that reach view, click, add-to-cart and purchase in order, per entry referrer and device.

    A session completes all four steps if and only if its first click after a view precedes its last add-to-cart before
    a purchase. One lookback and lookahead is therefore enough, whereas sequential matching would need a pass per step.
    """
    events = timed_events(raw_events, "session_id", "event_type", "referrer", "device")
    flagged_events = event_timeline("session_id").annotate(
        events.filter(col("session_id").isNotNull()),
        before={"after_view": when(is_event("view"), True)},
        after={"before_purchase": when(is_event("purchase"), True)},
        census=raw_events,
    )
    sort_key = struct(*EVENT_ORDER)
    sessions = flagged_events.groupBy("session_id").agg(
        min_by(struct("referrer", "device"), sort_key).alias("entry"),
        bool_or(is_event("view")).alias("viewed"),
        F.min(when(is_event("click") & col("after_view"), sort_key)).alias("click"),
        F.max(when(is_event("add_to_cart"), sort_key)).alias("cart"),
        F.max(when(is_event("add_to_cart") & col("before_purchase"), sort_key)).alias(
            "bought_cart"
        ),
    )
    return sessions.groupBy("entry.referrer", "entry.device").agg(
        count("*").alias("sessions"),
        count_if("viewed").alias("viewed"),
        count("click").alias("clicked"),
        count_if(col("click") < col("cart")).alias("carted"),
        count_if(col("click") < col("bought_cart")).alias("purchased"),
    )


def find_abandoned_carts(
    raw_events: DataFrame, products: DataFrame, grace: timedelta
) -> DataFrame:
    """Return the add-to-cart events not followed within ``grace`` by the same user's purchase of that product.

    With time buckets of width ``grace``, only two purchases matter: the last in the cart event's own bucket and the
    first in the next. Each cart event therefore joins to at most one aggregated row, however many purchases there are.
    """
    join_keys = ["user_id", "product_id", "slot"]
    events = timed_events(raw_events, "user_id", "product_id", "event_type").dropna(
        subset=["user_id", "product_id"]
    )
    bucket = time_bucket("event_time", grace)
    event_time = col("event_time")
    purchases = (
        events.filter(is_event("purchase"))
        .select("*", posexplode(array(bucket, bucket - 1)).alias("slots_ahead", "slot"))
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("slots_ahead") == 0, event_time)).alias("last_in_slot"),
            F.min(when(col("slots_ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    is_purchased = (col("last_in_slot") >= event_time) | (
        col("first_in_next") <= event_time + grace
    )
    abandoned = (
        lookup(
            events.filter(is_event("add_to_cart")).withColumn("slot", bucket),
            purchases,
            join_keys,
        )
        .filter(~is_purchased.eqNullSafe(True))
        .select("event_id", "user_id", "product_id", event_time.alias("cart_time"))
    )
    prices = products.select("product_id", "category", "price")
    return salted_lookup(
        abandoned, prices, "product_id", census=raw_events, spread_by="event_id"
    )


def find_common_paths(
    raw_events: DataFrame, size: int, events_per_piece: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Return the top ``size`` event type sequences by session count, with consecutive repeats collapsed."""
    chunks = materialize(_build_path_chunks(raw_events, events_per_piece))
    is_short = (col("piece") == 0) & (col("event_count") < events_per_piece)
    short_paths = _count_paths(
        chunks.filter(is_short).withColumn("session_count", lit(1))
    )
    paths = _count_paths(
        short_paths.unionByName(
            _assemble_long_path_candidates(chunks.filter(~is_short), short_paths, size)
        )
    )

    type_names = create_map(
        *(lit(text) for name in EVENT_TYPES for text in (name[0], name))
    )
    total_sessions = chunks.agg(count_if(col("piece") == 0)).scalar()
    return top_n(paths, [desc("session_count"), "letters"], size, "path_rank").select(
        array_join(
            transform(split("letters", ""), lambda initial: type_names[initial]), ">"
        ).alias("path"),
        "path_rank",
        "session_count",
        "event_count",
        safe_divide("session_count", total_sessions).alias("share"),
    )


def _concat_ordered(order_col: str, text: Column) -> Column:
    """Return an aggregate that concatenates a group's non-null ``text`` values, ordered by ``order_col``."""
    return array_join(
        sort_array(collect_list(struct(order_col, text.alias("text"))))["text"], ""
    )


def _build_path_chunks(raw_events: DataFrame, events_per_piece: int) -> DataFrame:
    """Split each session's path into bounded chunks, encoded as event type initials, which sort like the full names."""
    events = timed_events(raw_events, "session_id", "event_type")
    events = events.filter(
        col("session_id").isNotNull() & col("event_type").isin(*EVENT_TYPES)
    )
    numbered = event_timeline("session_id").annotate(
        events,
        before={"previous_type": col("event_type")},
        totals={"event_no": lit(1)},
        census=raw_events,
    )
    initial = when(
        ~col("event_type").eqNullSafe(col("previous_type")),
        substring("event_type", 1, 1),
    )
    return numbered.groupBy(
        "session_id", floor((col("event_no") - 1) / events_per_piece).alias("piece")
    ).agg(
        _concat_ordered("event_no", initial).alias("letters"),
        count("*").alias("event_count"),
    )


def _count_paths(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("letters").agg(
        *(F.sum(name).alias(name) for name in ("session_count", "event_count"))
    )


def _assemble_long_path_candidates(
    chunks: DataFrame, short_paths: DataFrame, size: int
) -> DataFrame:
    """Assemble full paths only for the long sessions that could rank in the top ``size``.

    Identical paths have the same length. If a length has fewer sessions than the lowest-ranked of the top short paths,
    no path of that length can qualify. Pruning those lengths avoids collecting an outlier session into a single value.
    """
    path_length = length("letters").cast("bigint")
    sessions = chunks.groupBy("session_id").agg(
        F.sum(path_length).alias("length"), lit(1).alias("session_count")
    )
    top_short_paths = short_paths.orderBy(desc("session_count")).limit(size)
    min_sessions = top_short_paths.agg(
        when(count("*") == size, F.min("session_count")).otherwise(0)
    ).scalar()
    candidate_lengths = (
        union_all([short_paths.withColumn("length", path_length), sessions])
        .groupBy("length")
        .agg(F.sum("session_count").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
    )
    return (
        lookup(
            chunks,
            sessions.join(candidate_lengths, "length", "left_semi"),
            "session_id",
            "left_semi",
        )
        .groupBy("session_id")
        .agg(
            _concat_ordered("piece", col("letters")).alias("letters"),
            F.sum("event_count").alias("event_count"),
        )
        .select("letters", lit(1).alias("session_count"), "event_count")
    )


def sessions_by_inactivity(
    spark: SparkSession, raw_dir: str, idle: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize events into visits by event time, because the producers' session ids are unreliable.

    A gap longer than ``idle`` ends a visit, and ``visit_no`` numbers each user's visits from 1. Events without a user
    are excluded.
    """
    return visits(RawZone(spark, raw_dir).events(), idle)


def ordered_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a funnel that counts a step only if all preceding steps occurred before it in the same session.

    Sessions are grouped by the referrer and device of their first event. Other events may occur between the steps.
    """
    return compute_ordered_funnel(RawZone(spark, raw_dir).events())


def cart_abandonment(
    spark: SparkSession, raw_dir: str, grace: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Report abandoned add-to-cart events with the product's category and price.

    A cart event is not abandoned if the same user purchases the same product within ``grace``, in any session. Unknown
    products have a null category and price.
    """
    raw = RawZone(spark, raw_dir)
    return find_abandoned_carts(raw.events(), raw.products(), grace)


def top_session_paths(spark: SparkSession, raw_dir: str, size: int = 100) -> DataFrame:
    """Report the most common session paths.

    A path is a session's known event types in order, with consecutive repeats collapsed, such as ``view>click>view``.
    ``share`` is relative to all sessions that have a path.
    """
    return find_common_paths(RawZone(spark, raw_dir).events(), size)
