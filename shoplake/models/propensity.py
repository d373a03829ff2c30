"""Purchase propensity of a session, predicted from its first event."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, min_by, struct, when

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.measures import is_event
from shoplake.models.classifier import Classifier
from shoplake.operators.events import EVENT_ORDER, timed_events
from shoplake.scratch import materialize, scratch_path
from shoplake.sources.raw_zone import RawZone

PURCHASE_CLASSIFIER = Classifier(
    "purchased", "purchase_score", categories=("event_type", "device", "referrer")
)


def predict_purchases(raw: RawZone, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on session events that landed before ``cutoff``, save the model, and score the sessions started since.

    Sessions whose first event is a purchase need no prediction and are excluded from training and scoring.
    """
    events = timed_events(
        raw.events(), "session_id", "landed_at", *PURCHASE_CLASSIFIER.categories
    )
    event_fields = struct("event_time", *PURCHASE_CLASSIFIER.categories)
    sort_key = struct(*EVENT_ORDER)
    landed_before_cutoff = col("landed_at") < cutoff
    sessions = materialize(
        events.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            min_by(event_fields, sort_key).alias("entry"),
            bool_or(is_event("purchase")).alias("purchased"),
            min_by(event_fields, when(landed_before_cutoff, sort_key)).alias(
                "known_entry"
            ),
            bool_or(is_event("purchase") & landed_before_cutoff).alias(
                "known_purchased"
            ),
        )
    )
    train_df = sessions.filter(col("known_entry").isNotNull()).select(
        "known_entry.*", col("known_purchased").alias("purchased")
    )
    test_df = sessions.select("session_id", "entry.*", "purchased").filter(
        col("event_time") >= cutoff
    )
    not_purchase = ~is_event("purchase")
    return PURCHASE_CLASSIFIER.backtest(
        train_df.filter(not_purchase),
        test_df.filter(not_purchase),
        "session_id",
        model_path,
    )


def purchase_propensity(
    spark: SparkSession, raw_dir: str, cutoff: datetime = LAST_MONTH_END
) -> DataFrame:
    """Return the purchase score and purchase label of each session starting at or after the cutoff.

    Scores use only the type, device and referrer of the session's first event.
    """
    return predict_purchases(
        RawZone(spark, raw_dir), cutoff, scratch_path(spark, "purchase_model")
    )
