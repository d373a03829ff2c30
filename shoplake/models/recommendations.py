"""Item-to-item product recommendations based on co-purchases, with best-sellers as a fallback."""

from datetime import datetime
from math import ceil, log, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.measures import coalesce_zero
from shoplake.joblog import Metrics, collect_metrics, log_metrics
from shoplake.layouts import ORDERS
from shoplake.operators.baskets import directed_pairs
from shoplake.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys
from shoplake.operators.joins import lookup, salted_lookup, union_all
from shoplake.operators.orders import to_basket_items, is_completed, join_order_lines
from shoplake.operators.ranking import add_cumulative_counts, top_n_per_key
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

_RANKS_PER_ROW = 1_000
_CANDIDATES_PER_TASK = 400_000
_PURCHASE_KEY = ["user_id", "product_id"]


def recommend(raw: RawZone, cutoff: datetime, table: Table, top_n: int = 10) -> Metrics:
    """Overwrite the table with ``top_n`` unpurchased products per buyer, using only purchases before ``cutoff``.

    Logs and returns how many buyers later bought a recommended product, and the same count for a best-seller baseline.
    """
    order_lines = join_order_lines(raw.live(ORDERS).filter(is_completed()), raw.items())
    purchases = materialize(
        order_lines.select("order_id", "order_date", *_PURCHASE_KEY).dropna()
    )
    candidates = materialize(
        _generate_candidates(purchases.filter(col("order_date") < cutoff), top_n)
    )

    personalised, best_sellers = (
        top_n_per_key(
            candidates.filter(col(rank_col) <= top_n),
            ["user_id"],
            order_by,
            top_n,
            "rec_rank",
        )
        for rank_col, order_by in _ranking_orders().items()
    )
    table.replace(personalised.select("user_id", "rec_rank", "product_id"))

    recs_by_metric = {"hits": table.read(), "best_seller_hits": best_sellers}
    all_recs = union_all(
        df.select(*_PURCHASE_KEY, lit(name).alias("list"))
        for name, df in recs_by_metric.items()
    )
    purchased_recs = all_recs.join(
        purchases.filter(col("order_date") >= cutoff).select(*_PURCHASE_KEY).distinct(),
        _PURCHASE_KEY,
    )
    converted_users = purchased_recs.select("list", "user_id").distinct()
    hits = collect_metrics(
        converted_users,
        **{name: count_if(col("list") == name) for name in recs_by_metric},
    )
    return log_metrics("recommendations", **hits)


def _ranking_orders() -> dict[str, list[Column | str]]:
    """Return the sort orders of the personalised and best-seller rankings, keyed by rank column name."""
    return {"by_score": [desc("score"), "sales_rank"], "by_sales": ["sales_rank"]}


def _generate_candidates(
    purchases: DataFrame, top_n: int, offers_per_task: int = _CANDIDATES_PER_TASK
) -> DataFrame:
    """Return unpurchased products that may rank in each buyer's ``top_n``, with ``score`` and ``sales_rank``.

    A candidate's score sums its affinities with the buyer's purchased products. Its share of all purchases is added to
    rank products with no affinity. Affinity rows far outnumber purchases, so they are counted first to choose the
    partition count for the aggregation. Very active buyers are salted, and each salt bucket is ranked separately.
    """
    user_items = materialize(purchases.select(*_PURCHASE_KEY).distinct())
    sales_ranks = materialize(_rank_best_sellers(user_items))
    neighbours = materialize(
        lookup(
            affinities(to_basket_items(purchases), sales_ranks.count()),
            sales_ranks,
            "product_id",
            "inner",
        )
    )
    seed_items = user_items.toDF("user_id", "item")
    related_items = salted_lookup(
        seed_items, neighbours, "item", "inner", census=seed_items, spread_by="user_id"
    )
    fallback_items = lookup(
        _candidate_sales_ranks(user_items, top_n), sales_ranks, "sales_rank", "inner"
    )
    candidates = HotKeys(user_items, "user_id").mark(
        union_all(
            [related_items, fallback_items, user_items.withColumn("owned", lit(True))]
        )
    )
    candidates = candidates.withColumn(
        "piece", pmod(xxhash64("product_id"), coalesce(SALT_BUCKETS_COLUMN, lit(1)))
    )
    shuffle_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        ceil(
            _estimate_candidate_count(user_items, neighbours, top_n) / offers_per_task
        ),
        shuffle_partitions,
    )

    # Round off floating-point noise from summation order so that ties break deterministically across runs.
    score = F.round(coalesce_zero(F.sum("affinity")) + F.max("share"), 12)
    bucket_window = Window.partitionBy("user_id", "piece")
    ranks = {
        rank_col: row_number().over(bucket_window.orderBy(*order_by))
        for rank_col, order_by in _ranking_orders().items()
    }
    return (
        candidates.repartition(n_partitions, "user_id", "piece")
        .groupBy("piece", *_PURCHASE_KEY)
        .agg(
            score.alias("score"),
            F.max("sales_rank").alias("sales_rank"),
            F.max("owned").alias("owned"),
        )
        .filter(isnull("owned"))
        .withColumns(ranks)
        .filter(least(*ranks) <= top_n)
        .drop("piece", "owned")
    )


def _estimate_candidate_count(
    user_items: DataFrame, neighbours: DataFrame, top_n: int
) -> int:
    """Return an upper bound on the affinity, best-seller and purchased rows to aggregate, without generating them."""
    buyer_counts = user_items.groupBy(col("product_id").alias("item")).agg(
        count("*").alias("buyers")
    )
    affinity_counts = (
        neighbours.groupBy("item")
        .count()
        .join(buyer_counts, "item")
        .select(col("count") * col("buyers"))
    )
    other_counts = (
        user_items.groupBy("user_id").count().select(2 * col("count") + top_n)
    )
    return collect_metrics(
        affinity_counts.union(other_counts).toDF("offers"),
        offers=coalesce_zero(F.sum("offers")),
    )["offers"]


def affinities(baskets: DataFrame, n_products: int) -> DataFrame:
    """Return the above-chance share of orders for each ``item`` that also contain ``product_id``, where positive.

    The chance threshold is one order, plus the expected co-occurrence count under independence, plus the largest
    deviation likely among ``n_products`` products. This stops a best-seller from being associated with the whole
    catalogue, while a product with many real associations keeps them all.
    """
    expected = col("own.count") * (col("partner.count") / col("baskets"))
    chance_threshold = 1 + expected + sqrt(2 * log(n_products + 1)) * F.sqrt(expected)
    return (
        directed_pairs(baskets, 2)
        .filter(col("count") > chance_threshold)
        .select(
            col("own.id").alias("item"),
            col("partner.id").alias("product_id"),
            ((col("count") - chance_threshold) / col("own.count")).alias("affinity"),
        )
    )


def _rank_best_sellers(user_items: DataFrame) -> DataFrame:
    """Rank products by distinct buyer count and add each product's share of all purchases."""
    products = user_items.groupBy("product_id").agg(
        count("*").alias("buyers"), lit(1).alias("count")
    )
    return add_cumulative_counts(products, [], [desc("buyers"), "product_id"]).select(
        "product_id",
        (col("below") + 1).alias("sales_rank"),
        (col("buyers") / user_items.agg(count("*")).scalar()).alias("share"),
    )


def _candidate_sales_ranks(user_items: DataFrame, top_n: int) -> DataFrame:
    """Generate sales ranks 1 to ``n + top_n`` for a buyer of n products, enough to cover ``top_n`` unpurchased ones.

    Long ranges are split into chunks and rebalanced across tasks.
    """
    max_rank = col("count") + top_n
    return (
        user_items.groupBy("user_id")
        .count()
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .hint("rebalance")
        .select(
            "user_id",
            explode(
                sequence("first", least(col("first") + _RANKS_PER_ROW - 1, max_rank))
            ).alias("sales_rank"),
        )
    )


def product_recommendations(
    spark: SparkSession, raw_dir: str, cutoff: datetime = LAST_MONTH_END
) -> DataFrame:
    """Return the top ten products that each buyer had not purchased by the cutoff, ranked best first.

    Only products sold before the cutoff are recommended, so a buyer who has purchased nearly all of them gets fewer.
    """
    table = Table(spark, scratch_path(spark, "recommendations"))
    recommend(RawZone(spark, raw_dir), cutoff, table)
    return table.read()
