"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, greatest, lit, log1p

from shoplake.defaults import RUN_TIME
from shoplake.functions.measures import money_sum
from shoplake.layouts import ORDERS
from shoplake.operators.orders import is_completed
from shoplake.scratch import materialize, scratch_path
from shoplake.sources.raw_zone import RawZone

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def compute_rfm(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend from completed orders."""
    return (
        orders.filter(is_completed())
        .dropna(subset=["user_id", "order_date"])
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("spend"),
        )
    )


def with_log_features(buyers: DataFrame) -> DataFrame:
    """Add the feature vector ``point``. The RFM metrics are long-tailed, so they are log-transformed."""
    log_features = (
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    )
    return buyers.withColumn("point", array_to_vector(array(*log_features)))


def segment_buyers(
    buyers: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a ``segment`` with k-means, and save the fitted Spark ML pipeline to ``model_path``.

    If ``buyers`` is empty, no model is trained or saved.
    """
    buyers = materialize(buyers)
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=0, maxIter=60, tol=0.005),
    ]
    model = Pipeline(stages=stages).fit(with_log_features(buyers))
    model.save(model_path)
    return model.transform(with_log_features(buyers)).drop("point", "features")


def customer_segments(
    spark: SparkSession, raw_dir: str, as_of_date: date = RUN_TIME.date()
) -> DataFrame:
    """Return each buyer's RFM metrics and their assignment to one of five segments.

    Only completed orders with an order date are included. Segment numbers are arbitrary cluster labels.
    """
    buyers = compute_rfm(RawZone(spark, raw_dir).live(ORDERS), as_of_date)
    return segment_buyers(buyers, scratch_path(spark, "segment_model"))
