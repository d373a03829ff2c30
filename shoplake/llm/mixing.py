"""Mix sources to target weights using only DataFrame functions.

A source whose target exceeds its size is repeated in complete epochs. The rest of the target is a weighted sample
without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006): each document gets an
exponential random key divided by its quality, and documents are selected in key order until the target is reached.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    try_divide,
    try_element_at,
    when,
)

from shoplake.llm.corpus import (
    releases_scratch,
    row_key,
    take_rows,
    deterministic_uniform,
)
from shoplake.llm.prefix_sums import with_exclusive_prefix_sums
from shoplake.operators.joins import join_null_safe
from shoplake.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights keyed by source name, or a sequence assigned round-robin to the sources in code point order, null last."""

_MIN_QUALITY = 1e-9


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def prose_quality(text: Column | str) -> Column:
    """Return a cheap quality score: 1 for only letters and spaces, halved for every 5 non-letter runs per 100 bytes."""
    non_letter_runs = regexp_count(text, lit(r"[^\p{L}\p{M}\s]+"))
    return F.pow(0.5, 20 * try_divide(non_letter_runs, octet_length(text)))


def source_targets(
    source_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, the weighted share of ``budget`` times the total size.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed (water-filling), so
    all uncapped sources get the same target per unit of weight. With sources sorted by when they reach their cap, each
    one gives a candidate for that value: cap the earlier sources and split the remaining budget by weight. The largest
    candidate is the solution, so no iteration is needed.
    """
    weighted = materialize(
        _with_source_weights(source_sizes, weights).withColumn(
            "room", col("source_size") * max_epochs
        )
    )
    total_budget = budget * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = weighted.filter(col("weight") > 0)
    reverse_cap_order = [(col("room") / col("weight")).desc(), "source"]
    cumulative = with_exclusive_prefix_sums(
        active_sources,
        [],
        reverse_cap_order,
        open_room=col("room"),
        open_weight=col("weight"),
    )
    capped_total = (
        active_sources.agg(F.sum("room")).scalar() - col("open_room") - col("room")
    )
    target_per_weight = (
        cumulative.agg(
            F.max((total_budget - capped_total) / (col("open_weight") + col("weight")))
        ).first()[0]
        or 0.0
    )
    return weighted.select(
        "source",
        "source_size",
        least(target_per_weight * col("weight"), "room").alias("target"),
    )


def _with_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError("Give at least one weight, and only finite weights from 0 up.")
    if isinstance(weights, Mapping):
        weight_map = create_map(
            *(
                lit(x)
                for pair in zip(weights, values)
                if pair[0] is not None
                for x in pair
            )
        )
        mapped_weight = try_element_at(weight_map.cast("map<string, double>"), "source")
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return source_sizes.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_exclusive_prefix_sums(
        source_sizes, [], [col("source").asc_nulls_last()], rank=lit(1)
    )
    return ranked.withColumn("weight", lit(values)[col("rank") % len(values)]).drop(
        "rank"
    )


@releases_scratch
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    ``size`` defaults to the word count; pass a token count to budget in tokens. ``quality`` defaults to
    :func:`prose_quality`. Documents are never split: the one at the budget boundary is included if more than half of it
    fits, so a source misses its target by at most half a document. The mix is deterministic for the same rows and seed.

    Null is treated as its own source, and sources missing from a mapping get weight 0. Null and empty texts have size 0
    and are sampled normally, but a source with no words is not sampled. Documents with null, NaN or non-positive
    quality sort last. Rows with null or duplicate ids, and duplicate rows, count as separate documents. Empty input
    returns an empty result.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    quality = prose_quality("text") if quality is None else quality.cast("double")
    quality = greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))
    doc_stats = materialize(
        docs.select(
            row_key(docs).alias("key"),
            "source",
            size.alias("size"),
            quality.alias("quality"),
        )
    )
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))

    with_sampling_keys = doc_stats.withColumn(
        "draw", -log(deterministic_uniform("key", lit(seed))) / col("quality")
    )
    cumulative = with_exclusive_prefix_sums(
        with_sampling_keys, ["source"], ["draw", "key"], before=col("size")
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_partial_epoch = col("before") + col("size") / 2 < col(
        "target"
    ) - full_epochs * col("source_size")
    return join_null_safe(
        cumulative,
        source_targets(source_sizes, weights, budget, max_epochs),
        ["source"],
        "inner",
    ).select(
        "key",
        col("key.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        (full_epochs + in_partial_epoch.cast("long")).alias("copies"),
    )


def mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus: the rows of ``docs``, with all their columns, repeated according to :func:`plan_mix`."""
    return take_rows(
        docs,
        plan_mix(docs, weights, **options)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies")),
    )
