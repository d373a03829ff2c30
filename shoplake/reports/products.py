"""Product reports: sales velocity, view-to-order conversion, market basket analysis and navigation PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    sort_array,
    when,
)

from shoplake.functions.calendar import period_start
from shoplake.functions.measures import is_event, safe_divide
from shoplake.layouts import ORDERS
from shoplake.operators.baskets import top_cooccurring_items, frequent_sets
from shoplake.operators.events import event_timeline, timed_events
from shoplake.operators.graph import page_rank
from shoplake.operators.joins import union_all
from shoplake.operators.orders import to_basket_items, is_completed, join_order_lines
from shoplake.operators.ranking import top_n_per_key
from shoplake.sources.raw_zone import RawZone


def rank_fastest_moving_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` products by units sold per category and week, with their days of stock."""
    completed_orders = orders.filter(is_completed() & col("order_date").isNotNull())
    weekly_sales = (
        join_order_lines(completed_orders, items.filter(col("quantity") > 0))
        .groupBy(period_start("order_date", "week").alias("week_start"), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products, "product_id")
    )
    ranked = top_n_per_key(
        weekly_sales,
        ["week_start", "category"],
        [desc("units"), "product_id"],
        n,
        "sales_rank",
    )
    days_of_stock = safe_divide(col("stock").cast("double") * 7, "units").alias(
        "days_of_stock"
    )
    return ranked.select(
        "week_start",
        "product_id",
        "category",
        "name",
        "sales_rank",
        "units",
        "stock",
        days_of_stock,
    )


def conversion(
    raw_events: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate traffic and sales per product. A viewer converts by ordering it at or after their first view."""
    traffic = timed_events(raw_events, "product_id", "user_id", "event_type")
    traffic = traffic.filter(is_event("view") | is_event("add_to_cart"))
    sales = join_order_lines(orders.filter(is_completed()), items).select(
        "product_id", "user_id", "order_date", "quantity"
    )
    per_user = (
        union_all([traffic, sales])
        .groupBy("product_id", "user_id")
        .agg(
            count_if(is_event("view")).alias("views"),
            count_if(is_event("add_to_cart")).alias("add_to_carts"),
            F.sum("quantity").alias("units"),
            F.min(
                when(is_event("view") & col("user_id").isNotNull(), col("event_time"))
            ).alias("first_view"),
            F.max("order_date").alias("last_order"),
        )
    )
    per_product = per_user.groupBy("product_id").agg(
        F.sum("views").alias("views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        count("first_view").alias("viewers"),
        F.sum("units").alias("units_sold"),
        count_if(col("last_order") >= col("first_view")).alias("converted_viewers"),
    )
    return (
        products.select("product_id", "category")
        .join(per_product, "product_id", "left")
        .fillna(0)
        .withColumn("conversion", safe_divide("converted_viewers", "viewers"))
    )


def build_navigation_edges(raw_events: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` product edges, weighted by the number of direct transitions within sessions."""
    events = timed_events(raw_events, "session_id", "product_id").dropna(
        subset=["session_id", "product_id"]
    )
    return (
        event_timeline("session_id")
        .annotate(events, before={"source": col("product_id")}, census=raw_events)
        .filter(col("source") != col("product_id"))
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def fastest_moving_products(
    spark: SparkSession, raw_dir: str, size: int = 10
) -> DataFrame:
    """Report the fastest-selling products per category and week.

    Units come from the line items of completed orders, excluding returns and unknown products. ``days_of_stock`` is
    how long the stock would last at that week's sales rate.
    """
    raw = RawZone(spark, raw_dir)
    return rank_fastest_moving_products(
        raw.live(ORDERS), raw.items(), raw.products(), size
    )


def product_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare traffic with completed sales to find products with many views but low conversion.

    Returns one row per catalogue product. ``conversion`` is the share of its identified viewers who went on to
    complete an order for it.
    """
    raw = RawZone(spark, raw_dir)
    return conversion(raw.events(), raw.live(ORDERS), raw.items(), raw.products())


def product_navigation_rank(
    spark: SparkSession, raw_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the product-to-product navigation graph.

    An edge comes from two consecutive events of a session on different products. Products without edges are omitted,
    and the scores sum to 1.
    """
    edges = build_navigation_edges(RawZone(spark, raw_dir).events())
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "product_id")


def products_bought_together(
    spark: SparkSession, raw_dir: str, size: int = 5, min_orders: int = 2
) -> DataFrame:
    """For each product, return the products that co-occur with it most often in completed orders.

    A pair must appear in at least ``min_orders`` orders. ``confidence`` is the share of the product's orders that also
    contain the other product, and ``lift`` is that confidence divided by the other product's share of all orders.
    """
    raw = RawZone(spark, raw_dir)
    baskets = to_basket_items(
        join_order_lines(raw.live(ORDERS).filter(is_completed()), raw.items())
    )
    pairs = top_cooccurring_items(baskets, size, min_orders)
    return pairs.toDF(
        "product_id",
        "other_product_id",
        "pair_rank",
        "pair_orders",
        "confidence",
        "lift",
    )


def frequent_product_sets(
    spark: SparkSession, raw_dir: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Mine frequent product itemsets as candidates for bundles.

    An itemset has two to ``max_size`` products and appears in at least ``min_orders`` live orders of any status.
    ``support`` is its share of all orders that contain at least one product.
    """
    raw = RawZone(spark, raw_dir)
    return frequent_sets(
        to_basket_items(join_order_lines(raw.live(ORDERS), raw.items())),
        min_orders,
        max_size,
    ).select(
        array_join(sort_array("items.id"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        col("count").alias("basket_count"),
        safe_divide("count", "baskets").alias("support"),
    )
