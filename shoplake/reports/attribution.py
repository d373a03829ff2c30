"""First-touch, last-touch and Markov chain attribution of purchases to referrers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    inline,
    lit,
    struct,
    substr,
    when,
)

from shoplake.functions.measures import is_event
from shoplake.functions.rows import record
from shoplake.layouts import ORDERS
from shoplake.operators.events import event_timeline, timed_events
from shoplake.operators.joins import union_all
from shoplake.operators.markov import removal_effects
from shoplake.operators.orders import is_completed
from shoplake.operators.timeline import Timeline
from shoplake.scratch import materialize
from shoplake.sources.raw_zone import RawZone

# Row types on a user's timeline. Their order breaks timestamp ties so that both look-back bounds are inclusive.
_LOOK_BACK_START, _TOUCH, _ORDER = range(3)

# Journey states. Referrer states are prefixed to avoid collisions with the reserved state names.
_START = "START"
_BUY = "BUY"
_LOST = "LOST"
_VIA = "via "


def first_and_last_touch(
    orders: DataFrame, raw_events: DataFrame, look_back: timedelta
) -> DataFrame:
    """Return the touch count and the first and last touch in the ``look_back`` window before each order.

    A touch is an event by the buyer that has a referrer. To avoid joining orders to touches, each order adds two
    boundary markers to its buyer's timeline, and the running touch count and nearest touch are read at each marker.
    """
    columns = ["order_id", "user_id", "order_date", "total_amount"]
    orders = materialize(orders.select(*columns))
    bounds = {
        _LOOK_BACK_START: col("order_date") - look_back,
        _ORDER: col("order_date"),
    }
    markers = array(
        *(record(kind=kind, event_time=time) for kind, time in bounds.items())
    )
    touches = timed_events(raw_events, "user_id", "referrer").dropna(
        subset=["user_id", "referrer"]
    )

    kind = col("kind")
    annotated = Timeline("user_id", ("event_time", "kind", "event_id")).annotate(
        union_all(
            [
                touches.withColumn("kind", lit(_TOUCH)),
                orders.select(*columns, inline(markers)),
            ]
        ),
        before={"last": when(kind == _TOUCH, struct("referrer", "event_time"))},
        after={"next_referrer": col("referrer")},
        totals={"touches": (kind == _TOUCH).cast("int")},
        census=union_all(df.select("user_id") for df in (raw_events, orders)),
    )
    touch_count = F.max("touches") - F.min("touches")

    def get_marker_value(marker_kind: int, column: str) -> Column:
        return when(touch_count > 0, F.max(when(kind == marker_kind, col(column))))

    return (
        annotated.filter(kind != _TOUCH)
        .groupBy(*columns)
        .agg(
            touch_count.alias("touch_count"),
            get_marker_value(_LOOK_BACK_START, "next_referrer").alias("first_referrer"),
            get_marker_value(_ORDER, "last.referrer").alias("last_referrer"),
            get_marker_value(_ORDER, "last.event_time").alias("last_touch_time"),
        )
    )


def journey_steps(raw_events: DataFrame) -> DataFrame:
    """Return the ``source`` to ``target`` transitions of each journey, identified by ``user_id`` and ``journey``.

    A user's events are split into journeys after each purchase. A journey goes from START through its referrers, with
    consecutive duplicates collapsed, to BUY, or to LOST if the events end without a purchase.
    """
    events = timed_events(raw_events, "user_id", "event_type", "referrer").filter(
        col("user_id").isNotNull()
    )
    is_purchase = is_event("purchase")
    referrer_state = concat(lit(_VIA), "referrer")
    annotated = event_timeline("user_id").annotate(
        events,
        before={"state": when(is_purchase, _START).otherwise(referrer_state)},
        after={"goes_on": lit(True)},
        totals={"purchases": is_purchase.cast("int")},
        census=raw_events,
    )
    previous_state = coalesce("state", lit(_START))
    terminal_state = when(is_purchase, _BUY).when(col("goes_on").isNull(), _LOST)
    transitions = [
        (previous_state, referrer_state),
        (coalesce(referrer_state, previous_state), terminal_state),
    ]
    return annotated.select(
        "user_id",
        (col("purchases") - is_purchase.cast("int")).alias("journey"),
        inline(
            array(
                *(
                    record(source=source, target=target)
                    for source, target in transitions
                )
            )
        ),
    ).filter(col("source") != col("target"))


def removal_effect(raw_events: DataFrame) -> DataFrame:
    """Compute the baseline conversion probability of a journey and the probability with each referrer removed."""
    transitions = materialize(journey_steps(raw_events))
    journey_counts = transitions.groupBy(col("source").alias("state")).agg(
        count_distinct("user_id", "journey").alias("journeys")
    )
    effects = removal_effects(
        transitions.groupBy("source", "target").count(), _START, _BUY
    )
    referrer = substr("state", lit(len(_VIA) + 1)).alias("referrer")
    return effects.join(journey_counts, "state").select(
        referrer, "journeys", "base_probability", "probability_without"
    )


def order_attribution(
    spark: SparkSession, raw_dir: str, look_back: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each completed order with its buyer's first and last referrer in the look-back window.

    A touch is any event by the buyer that has a referrer, from ``look_back`` before the order to the order time,
    inclusive. Orders without touches have a ``touch_count`` of 0.
    """
    raw = RawZone(spark, raw_dir)
    return first_and_last_touch(
        raw.live(ORDERS).filter(is_completed()), raw.events(), look_back
    )


def referrer_removal_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute multi-touch attribution using a Markov chain over the referrers in user journeys.

    For each referrer, ``probability_without`` is the probability of reaching a purchase without passing through it.
    The larger the drop from ``base_probability``, the more conversions depend on that referrer.
    """
    return removal_effect(RawZone(spark, raw_dir).events())
