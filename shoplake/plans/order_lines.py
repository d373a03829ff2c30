"""The ``fact_order_lines`` table: line items of live orders, with product details and allocated order amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from shoplake.joblog import Metrics, collect_metrics, log_metrics
from shoplake.layouts import ORDERS
from shoplake.operators.joins import lookup, salted_lookup
from shoplake.operators.timeline import Timeline
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

_COLUMNS = (
    *("item_id", "order_id", "user_id", "order_date", "order_status"),
    *(
        "product_id",
        "product_name",
        "category",
        "quantity",
        "price_at_time",
        "allocated_amount",
    ),
)


def rebuild_order_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame, target: str
) -> Metrics:
    """Overwrite ``target`` with the lines of the live ``orders``. Return the counts of unmatched lines and orders."""
    is_priced = (col("quantity") > 0) & (col("price_at_time") > 0)
    weight = (
        when(is_priced, col("quantity") * col("price_at_time") * 100)
        .otherwise(0)
        .cast("decimal(20,0)")
    )
    items = items.withColumn("weight", weight)
    item_totals = items.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"), count("*").alias("lines")
    )
    joined = materialize(
        orders.withColumn("is_live", lit(True)).join(
            item_totals, "order_id", "full_outer"
        )
    )

    lines = _with_allocated_amount(
        lookup(items, joined.filter("is_live"), "order_id", "inner")
    )
    product_details = products.select(
        "product_id", col("name").alias("product_name"), "category"
    )
    lines = salted_lookup(
        lines, product_details, "product_id", census=items, spread_by="item_id"
    )
    Table(
        orders.sparkSession,
        target,
        partition_by_day("order_day", "order_date", ["item_id"]),
    ).replace(lines.select(*_COLUMNS))
    unmatched_counts = collect_metrics(
        joined,
        lines_without_order=coalesce(
            F.sum(when(isnull("is_live"), col("lines"))), lit(0)
        ),
        orders_without_lines=count_if(isnull("lines")),
    )
    return log_metrics("order lines", **unmatched_counts)


def _with_allocated_amount(lines: DataFrame) -> DataFrame:
    """Allocate each order's total by the largest remainder method, using integer cents to avoid rounding errors."""
    has_zero_weight = col("order_weight") == 0
    total_cents = F.abs(col("total_amount") * 100).cast("decimal(10,0)")
    numerator = total_cents * when(has_zero_weight, 1).otherwise(col("weight"))
    denominator = when(has_zero_weight, col("lines")).otherwise(col("order_weight"))
    base_shares = materialize(
        lines.withColumns(
            {
                "share": call_function("div", numerator, denominator),
                "lost": -(numerator % denominator),
            }
        )
    )

    ranked = Timeline("order_id", ["lost", "item_id"]).annotate(
        base_shares, totals={"place": lit(1)}
    )
    base_totals = base_shares.groupBy("order_id").agg(
        F.sum("share").alias("shared_out")
    )
    gets_extra_cent = col("place") <= total_cents - col("shared_out")
    abs_amount = (col("share") + gets_extra_cent.cast("int")).cast(
        "decimal(10,0)"
    ) / 100
    signed_amount = (
        when(col("total_amount") < 0, -abs_amount)
        .otherwise(abs_amount)
        .cast("decimal(10,2)")
    )
    return lookup(ranked, base_totals, "order_id", "inner").withColumn(
        "allocated_amount", signed_amount
    )


def fact_order_lines_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the line-level sales table, where each order's allocated amounts sum exactly to its total.

    Allocation is proportional to quantity times price, or equal if no line in the order has a positive value.
    Cents left over after truncation go to the lines with the largest remainders, with ties broken by lowest item ID.
    """
    raw = RawZone(spark, raw_dir)
    target = scratch_path(spark, "fact_order_lines")
    rebuild_order_lines(raw.live(ORDERS), raw.items(), raw.products(), target)
    return Table(spark, target).read()
