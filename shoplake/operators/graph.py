"""Connected components and PageRank as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from shoplake.functions.measures import coalesce_zero
from shoplake.functions.rows import single_row
from shoplake.joblog import collect_metrics
from shoplake.operators.joins import lookup, union_all
from shoplake.scratch import iterate, materialize

_ITERATIONS_PER_CHECKPOINT = 5

# PageRank iterates on node numbers, which start at 0. This one stands for the pool of the dead ends' scores.
_DANGLING_POOL_NODE = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges between ``a`` and ``b``: each ``node`` with ``root``, the least node connected to it.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which shorten a chain by a constant factor each time and never add to
    the number of edges.
    """
    ends = edges.select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
    distinct = ends.filter(col("node") != col("root")).distinct()
    return iterate(
        distinct, lambda links: _small_star(_large_star(links)), until=_is_star_forest
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move the lower end of each link on to that end's least neighbour."""
    onward = _min_neighbours(links).withColumnRenamed("node", "root")
    return lookup(links, onward, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the least of them."""
    moved = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(links, _min_neighbours(links), "node", "inner")
    return joined.select(moved.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that has a root is in no other link."""
    ends = links.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = ends.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter((col("is_leaf") == 1) & (col("degree") > 1)).isEmpty()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """``node``, ``score`` and ``in_weight`` for edges from ``source`` to ``target`` that have a ``weight``.

    Scores start even. A dead end, that is a node without outgoing edges, passes its score evenly to all nodes.
    """
    edges = materialize(edges)
    nodes = materialize(_index_nodes(edges))
    counts = collect_metrics(
        nodes, nodes=count("*"), dead_ends=count_if(col("out_weight") == 0)
    )
    even = 1 / max(counts["nodes"], 1)

    pool = single_row(
        edges.sparkSession, number=_DANGLING_POOL_NODE, score=counts["dead_ends"] * even
    )
    scores = nodes.select("number", lit(even).alias("score")).unionByName(pool)
    flows = materialize(_build_transitions(edges, nodes, scores, damping))
    for iteration in range(1, iterations + 1):
        scores = (
            lookup(flows, scores, "number", "inner")
            .groupBy(col("receiver").alias("number"))
            .agg(F.sum(col("fixed") + col("factor") * col("score")).alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.join(scores, "number").select("node", "score", "in_weight")


def _index_nodes(edges: DataFrame) -> DataFrame:
    ends = [
        edges.select(col("source").alias("node"), col("weight").alias("out_weight")),
        edges.select(col("target").alias("node"), col("weight").alias("in_weight")),
    ]
    weights = (
        coalesce_zero(F.sum(name)).alias(name) for name in ("in_weight", "out_weight")
    )
    return (
        union_all(ends)
        .groupBy("node")
        .agg(*weights)
        .withColumn("number", monotonically_increasing_id())
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, start: DataFrame, damping: float
) -> DataFrame:
    """One iteration as a table: ``receiver`` gets ``fixed + factor * score`` from the node ``number``.

    An extra node, the pool, receives a copy of all that reaches a dead end, so its score is always their total. It
    feeds every node, which spares each iteration a separate job for that total.
    """
    senders = nodes.select(col("node").alias("source"), "number", "out_weight")
    also_pool = when(col("out_weight") == 0, _DANGLING_POOL_NODE)
    receivers = nodes.select(
        col("node").alias("target"),
        explode(array_compact(array("number", also_pool))).alias("receiver"),
    )
    along_edges = lookup(
        lookup(edges, senders, "source", "inner"), receivers, "target", "inner"
    ).select(
        "number",
        "receiver",
        (damping * col("weight") / col("out_weight")).alias("factor"),
        lit(0.0).alias("fixed"),
    )
    from_pool = start.select(
        lit(_DANGLING_POOL_NODE).alias("number"),
        col("number").alias("receiver"),
        (damping * col("score")).alias("factor"),
        ((1 - damping) * col("score")).alias("fixed"),
    )
    return along_edges.unionByName(from_pool)
