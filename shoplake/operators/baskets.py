"""Frequent itemset mining with a level-wise, Apriori-style search.

Only frequent itemsets are extended, and candidates are generated from small baskets. Large baskets are instead
checked for each candidate with a join, which avoids a cost quadratic in basket size. An itemset that occurs in no
small basket can be frequent only if each of its items occurs in enough large baskets. Large baskets generate
candidates from just those items, split into blocks so that block pairs run in different tasks. All counts are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoplake.functions.rows import record
from shoplake.joblog import collect_metrics
from shoplake.operators.joins import lookup, salted_lookup, union_all
from shoplake.operators.ranking import top_n_per_key
from shoplake.scratch import materialize

SMALL_BASKET = 100


def frequent_sets(
    basket_items: DataFrame,
    min_count: int,
    max_size: int,
    small_basket_limit: int = SMALL_BASKET,
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` items that occur in at least ``min_count`` baskets.

    ``basket_items`` must have ``basket`` and ``item`` columns. Returns ``items`` (an array of each item's ``count``
    and ``id``), the itemset's support ``count``, and ``baskets`` (the total number of baskets).
    """
    if max_size < 2:
        raise ValueError("A set has at least two items.")
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    is_large = col("size") > small_basket_limit
    basket_counts = collect_metrics(
        basket_sizes, all=count("*"), large=count_if(is_large)
    )

    # Represent each item as a (count, id) struct so that itemsets are ordered rarest item first.
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    seeds = salted_lookup(
        basket_items,
        frequent_items,
        "item",
        "inner",
        census=basket_items,
        spread_by="basket",
    ).select("basket", struct("count", col("item").alias("id")).alias("item_1"))
    large_basket_items = None
    if basket_counts["large"]:
        large_baskets = basket_sizes.filter(is_large).select(
            "basket", ceil(col("size") / max(small_basket_limit, 2)).alias("blocks")
        )
        seeds, large_basket_items = _split_large_baskets(
            seeds, large_baskets, min_count
        )
    else:
        seeds = seeds.withColumns({"counts": lit(True), "blocks": lit(1)})

    levels = []
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        candidates = _extend_itemsets(materialize(seeds), item_cols)
        support_counts = candidates.groupBy(*item_cols).agg(
            count_if("counts").alias("count")
        )
        if large_basket_items is not None:
            support_counts = _add_large_basket_counts(
                materialize(support_counts), large_basket_items, item_cols
            )
        frequent = support_counts.filter(col("count") >= min_count)
        if size < max_size:
            frequent = materialize(frequent)
            seeds = lookup(
                candidates, frequent.select(*item_cols), item_cols, "left_semi"
            )
        levels.append(frequent.select(array(*item_cols).alias("items"), "count"))
    return union_all(levels).withColumn("baskets", lit(basket_counts["all"]))


def directed_pairs(
    basket_items: DataFrame, min_count: int, small_basket_limit: int = SMALL_BASKET
) -> DataFrame:
    """Return each frequent pair in both directions: items ``own`` and ``partner``, ``count`` and total ``baskets``."""
    first = col("items")[0]
    second = col("items")[1]
    both_directions = array(
        record(own=first, partner=second), record(own=second, partner=first)
    )
    return frequent_sets(basket_items, min_count, 2, small_basket_limit).select(
        "count", "baskets", inline(both_directions)
    )


def top_cooccurring_items(
    basket_items: DataFrame,
    top_n: int,
    min_count: int,
    small_basket_limit: int = SMALL_BASKET,
) -> DataFrame:
    """For each item, find the ``top_n`` items that co-occur with it most often, in at least ``min_count`` baskets.

    Returns ``item``, ``other``, ``rank``, ``count``, ``confidence`` and ``lift``. Ties are broken by ascending
    ``other``.
    """
    pairs = directed_pairs(basket_items, min_count, small_basket_limit)
    confidence = col("count") / col("own.count")
    return top_n_per_key(
        pairs, ["own.id"], [desc("count"), "partner.id"], top_n, "rank"
    ).select(
        col("own.id").alias("item"),
        col("partner.id").alias("other"),
        "rank",
        "count",
        confidence.alias("confidence"),
        (confidence / (col("partner.count") / col("baskets"))).alias("lift"),
    )


def _split_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the seed rows for candidate generation and, separately, all rows from large baskets.

    Seeds from large baskets only generate candidates; they do not count towards support.
    """
    size_cols = {"counts": isnull("blocks"), "blocks": coalesce("blocks", lit(1))}
    flagged = materialize(
        lookup(basket_items, large_baskets, "basket").withColumns(size_cols)
    )
    large_basket_items = flagged.filter(~col("counts"))
    frequent_items = (
        large_basket_items.groupBy("item_1")
        .count()
        .filter(col("count") >= min_count)
        .select("item_1")
    )
    seeds = flagged.filter("counts").unionByName(
        lookup(large_basket_items, frequent_items, "item_1", "left_semi")
    )
    return seeds, large_basket_items.select("basket", "item_1")


def _extend_itemsets(itemsets: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidates with a blocked self-join of each basket's itemsets that differ only in their last item."""
    *prefix, last_col, new_col = item_cols
    left = itemsets.withColumn("own", pmod(xxhash64(last_col), "blocks"))
    left = left.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    right = left.select("basket", *prefix, last_col, "other", "own").toDF(
        "basket", *prefix, new_col, "own", "other"
    )
    joined = left.join(right, ["basket", *prefix, "own", "other"])
    return joined.filter(col(last_col) < col(new_col)).drop("own", "other")


def _add_large_basket_counts(
    support_counts: DataFrame, large_basket_items: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Add each candidate's support from large baskets, joining on its rarest item and then checking the others."""
    rarest_col, *other_cols = item_cols
    matches = lookup(support_counts, large_basket_items, rarest_col, "inner")
    for item_col in other_cols:
        matches = matches.join(
            large_basket_items.toDF("basket", item_col),
            ["basket", item_col],
            "left_semi",
        )
    combined = support_counts.unionByName(
        matches.select(*item_cols, lit(1).alias("count"))
    )
    return combined.groupBy(*item_cols).agg(F.sum("count").alias("count"))
