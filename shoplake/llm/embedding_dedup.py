"""Find near-duplicate embeddings with an exact cosine similarity join, using dual-tree traversal of cover trees.

Spark builds the upper levels of each label's tree. An oversized node is split by selecting centres that halve its
radius, assigning each vector to the nearest centre and measuring the actual radii. Node pairs are expanded level by
level and pruned as soon as their distance lower bound rules out a match. Once a node fits in one task, that task builds
its subtree, and every remaining pair of such nodes is traversed by :func:`shoplake.llm.cover_tree.join_trees`.

Pruning depends on the data. Cost is close to linear for clustered vectors, while uniformly distributed high-dimensional
vectors force any exact method to compare all pairs within a label. That work is distributed across tasks in tiles of
bounded size.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoplake.llm.batches import label_components, lengths_to_offsets
from shoplake.llm.corpus import releases_scratch, shuffle_partitions
from shoplake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_levels,
    chord_distance,
    farthest_first,
    join_trees,
)
from shoplake.operators.graph import connected_components
from shoplake.operators.joins import lookup, union_all
from shoplake.operators.ranking import top_n_per_key
from shoplake.scratch import materialize

_MAX_CHILDREN = 16
_CANDIDATE_CENTRES = 256
_BLOCK_BYTES = 16 << 20
_POINT_COLUMNS = ("vertex", "weight", "point")


@releases_scratch
def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    within: str | None = "label",
    cell_size: int = 1_024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if and only if they have the same value in the ``within`` column and their double-precision
    cosine similarity is at least ``threshold``. ``within=None`` compares all rows. A component's ID is its smallest
    ``vec_id``, and that row is kept. A cell holds up to ``cell_size`` distinct vectors, and each task loads two blocks
    of cells of about 16 MB each.

    A row has no links if its label is null, or if its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different dimensions are not compared. Duplicate rows link to each other, null IDs sort last, and
    exactly one row per component is kept. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or cell_size < 2:
        raise ValueError(
            "The threshold is a cosine, and a cell holds at least two vectors."
        )
    normalised = materialize(
        _normalise_vectors(vectors, lit(0) if within is None else col(within))
    )
    points = materialize(
        normalised.filter(col("point").isNotNull())
        .groupBy("space", "point")
        .agg(F.min("row").alias("vertex"), count("*").alias("weight"))
        .withColumn("point_id", _point_id())
    )
    cells, pairs = _partition_into_cells(points, threshold, cell_size)
    matches = materialize(_traverse(cells, pairs, threshold))

    link_counts = matches.groupBy("vertex").agg(F.sum("links").alias("links"))
    roots = connected_components(
        matches.select(col("vertex").alias("a"), col("joined").alias("b"))
    )
    results = lookup(points.select("point_id", "vertex"), link_counts, "vertex")
    results = lookup(results, roots.toDF("vertex", "root"), "vertex")
    members = lookup(
        normalised.select("vec_id", "row", _point_id().alias("point_id")),
        results,
        "point_id",
    )
    component = coalesce("root", "vertex", "row").alias("component")
    members = materialize(members.select("vec_id", "row", "links", component))
    representative = F.min(struct(col("vec_id").isNull(), "vec_id", "row")).alias(
        "first"
    )
    return lookup(
        members, members.groupBy("component").agg(representative), "component", "inner"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        col("first.vec_id").alias("component_id"),
        (col("first.row") == col("row")).alias("kept"),
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _chord_distance(cosine: Column) -> Column:
    return sqrt(greatest(2 - 2 * cosine, lit(0.0)))


def _point_id() -> Column:
    hashes = (
        xxhash64(lit(seed), "space", "point").alias(f"half{seed}") for seed in (1, 2)
    )
    return when(col("point").isNotNull(), struct(*hashes))


def _normalise_vectors(vectors: DataFrame, label: Column) -> DataFrame:
    """Return each vector's ``row`` ID, ``space`` grouping key and L2-normalised ``point`` (null if not comparable)."""

    @arrow_udf("array<double>")
    def l2_normalise(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        values = batch.flatten().fill_null(np.nan).to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), lengths)
        # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
        max_abs = np.zeros(len(batch))
        np.maximum.at(
            max_abs, row_indices, np.where(np.isnan(values), np.inf, np.abs(values))
        )
        is_valid = (max_abs > 0) & (max_abs < np.inf)
        values = values[is_valid[row_indices]]
        row_indices = row_indices[is_valid[row_indices]]
        values = values / max_abs[row_indices]
        values /= np.sqrt(np.bincount(row_indices, values * values))[row_indices]
        offsets = pa.array(np.append(0, np.cumsum(lengths * is_valid)), pa.int32())
        return pa.ListArray.from_arrays(offsets, values + 0.0, mask=pa.array(~is_valid))

    embedding = when(label.isNotNull(), col("embedding").cast("array<double>"))
    space = sha2(concat_ws(":", size("embedding"), label.cast("string")), 256)
    points = vectors.select(
        col("vec_id").cast("long"),
        space.alias("space"),
        l2_normalise(embedding).alias("point"),
    )
    return points.withColumn("row", monotonically_increasing_id())


def _partition_into_cells(
    points: DataFrame, threshold: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their cell's ``node`` ID, and the cell pairs ``a``, ``b`` that may contain a match.

    A node's ID is its path from the root. Nodes are split until they fit in one task. If splitting makes too little
    progress, as with equidistant vectors, the node is hash-partitioned into cells instead.
    """
    assigned = points.select(col("space").alias("node"), *_POINT_COLUMNS)
    root_columns = {
        "centre": lit(None).cast("array<double>"),
        "radius": lit(2.0),
        "stuck": lit(False),
    }
    nodes = materialize(
        assigned.groupBy("node").agg(count("*").alias("size")).withColumns(root_columns)
    )
    pairs = nodes.select(col("node").alias("a"), col("node").alias("b"))
    leaf_points = []
    assigned = lookup(assigned, nodes.select("node", "size"), "node", "inner")
    is_large = col("size") > cell_size
    while not (large_nodes := nodes.filter(is_large)).isEmpty():
        leaf_points.append(assigned.filter(~is_large))
        reassigned = materialize(
            _assign_to_children(assigned.filter(is_large), large_nodes, cell_size)
        )
        child_size = count("*")
        children = reassigned.groupBy("parent", "node").agg(
            child_size.alias("size"),
            first("centre", ignorenulls=True).alias("centre"),
            F.max("distance").alias("radius"),
            (child_size > 0.9 * F.max("size")).alias("stuck"),
        )
        nodes = materialize(
            children.unionByName(
                nodes.filter(~is_large).withColumn("parent", col("node"))
            )
        )
        pairs = materialize(_expand_node_pairs(pairs, nodes, threshold))
        assigned = lookup(
            reassigned.select("node", *_POINT_COLUMNS),
            nodes.select("node", "size"),
            "node",
            "inner",
        )
    return union_all([*leaf_points, assigned]), pairs


def _assign_to_children(
    points: DataFrame, nodes: DataFrame, cell_size: int
) -> DataFrame:
    """Assign each point to a child ``node``, with its ``parent`` and its ``distance`` to the child's centre.

    ``centre`` is populated only on the centre's own row.
    """

    @arrow_udf("array<int>")
    def select_centre_indices(samples: pa.Array, limits: pa.Array) -> pa.Array:
        indices = [
            _select_centres(_to_matrix(sample.values), limit)
            for sample, limit in zip(samples, limits.to_pylist())
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    candidates = top_n_per_key(
        points, ["node"], [xxhash64("vertex", "node")], _CANDIDATE_CENTRES, "draw"
    )
    sample = sort_array(collect_list(struct("draw", "vertex", "point"))).alias("sample")
    max_centres = least(ceil(1.5 * col("size") / cell_size), lit(_MAX_CHILDREN))
    centres = (
        candidates.groupBy("node")
        .agg(sample)
        .join(nodes, "node")
        .withColumn("chosen", select_centre_indices("sample.point", max_centres))
        .select(
            "node",
            "stuck",
            transform("chosen", lambda i: col("sample")[i]).alias("centres"),
        )
    )

    hash_bucket = pmod(xxhash64("node", "vertex"), size("centres"))
    nearest_index = array_position("cosines", array_max("cosines")) - 1
    self_index = nullif(array_position("centres.vertex", col("vertex")), lit(0)) - 1
    return (
        lookup(points, centres, "node", "inner")
        .withColumn(
            "cosines", transform("centres.point", lambda centre: _dot(centre, "point"))
        )
        .withColumn(
            "child",
            coalesce(
                self_index, when(col("stuck"), hash_bucket).otherwise(nearest_index)
            ),
        )
        .select(
            col("node").alias("parent"),
            concat_ws("/", "node", "child").alias("node"),
            _chord_distance(col("cosines")[col("child")]).alias("distance"),
            when(self_index.isNotNull(), col("point")).alias("centre"),
            "size",
            *_POINT_COLUMNS,
        )
    )


def _select_centres(points: np.ndarray, max_centres: int) -> list[int]:
    """Select 2 to ``max_centres`` centres, as many as needed to halve the covering radius of the first centre."""
    centres, radii = zip(
        *(
            (centre, radius)
            for centre, radius, _ in islice(farthest_first(points), max_centres)
        )
    )
    return list(centres[: max(2, 1 + sum(radius > radii[0] / 2 for radius in radii))])


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Expand each node pair into child pairs, pruning those whose distance lower bound rules out a match."""
    children = nodes.select("parent", struct("node", "centre", "radius"))
    for side in ("a", "b"):
        pairs = lookup(pairs, children.toDF(side, f"child_{side}"), side, "inner")
    a, b = col("child_a"), col("child_b")
    lower_bound = (
        _chord_distance(_dot(a["centre"], b["centre"])) - a["radius"] - b["radius"]
    )
    is_canonical_pair = (col("a") != col("b")) | (a["node"] <= b["node"])
    may_link = lower_bound <= float(chord_distance(threshold)) + DISTANCE_TOLERANCE
    return pairs.filter(is_canonical_pair & may_link).select(
        a["node"].alias("a"), b["node"].alias("b")
    )


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _traverse(cells: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Return one row per linked ``vertex`` and tile, with its ``links`` count and a connected vertex (``joined``)."""
    schema = "node string, bytes long, tree struct<vertices: binary, weights: binary, points: binary, levels: binary>"
    trees = materialize(
        cells.select("node", *_POINT_COLUMNS)
        .groupBy("node")
        .applyInArrow(_pack_tree, schema)
    )
    tiles = lookup(
        _assign_tiles(pairs, trees), trees.drop("bytes"), "node", "inner"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _join_cells(tile, threshold),
        "vertex long, links long, joined long",
    )


def _assign_tiles(pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """Return one row per ``tile`` and required ``node``, with the ``partners`` to compare it against in that tile.

    Each label's cells are hash-partitioned into blocks, and a tile covers the pairs between two blocks. A tree is
    therefore shuffled once per block that contains its partners, rather than once per partner. The block size is
    reduced as needed to give every task a block.
    """

    def get_root(node_col: str) -> Column:
        return substring_index(node_col, "/", 1).alias("root")

    total_bytes = trees.agg(F.sum("bytes")).first()[0] or 1
    block_bytes = min(_BLOCK_BYTES, total_bytes / shuffle_partitions(trees))
    block_counts = trees.groupBy(get_root("node")).agg(
        ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    block_ids = [pmod(xxhash64(side), "blocks") for side in ("a", "b")]
    tile_id = xxhash64("root", least(*block_ids), greatest(*block_ids))
    return (
        lookup(pairs.select("a", "b", get_root("a")), block_counts, "root", "inner")
        .select(
            tile_id.alias("tile"),
            posexplode(F.array("a", "b")).alias("side", "node"),
            "b",
        )
        .groupBy("tile", "node")
        .agg(collect_list(when(col("side") == 0, col("b"))).alias("partners"))
    )


def _pack_tree(cell: pa.Table) -> pa.Table:
    points = _to_matrix(cell["point"].combine_chunks())
    arrays = {
        "vertices": cell["vertex"].to_numpy(),
        "weights": cell["weight"].to_numpy(),
        "points": points,
        "levels": build_levels(points),
    }
    tree = pa.StructArray.from_arrays(
        [pa.array([array.tobytes()]) for array in arrays.values()], list(arrays)
    )
    return pa.table({"node": cell["node"][:1], "bytes": [tree.nbytes], "tree": tree})


def _unpack_tree(packed: dict[str, bytes]) -> tuple[np.ndarray, CoverTree]:
    vertices, weights = (
        np.frombuffer(packed[name], np.int64) for name in ("vertices", "weights")
    )
    points = np.frombuffer(packed["points"]).reshape(len(vertices), -1)
    return vertices, CoverTree(
        points,
        weights,
        np.frombuffer(packed["levels"], np.int32).reshape(-1, len(vertices)),
    )


def _join_cells(tile: pa.Table, threshold: float) -> pa.Table:
    """Join all cell pairs in a tile, emitting one row per linked vertex regardless of its number of matches."""
    node_to_index = {node: index for index, node in enumerate(tile["node"].to_pylist())}
    vertices, trees = zip(*map(_unpack_tree, tile["tree"].to_pylist()))
    offsets = lengths_to_offsets(list(map(len, vertices)))
    vertices = np.concatenate(vertices)
    indices = np.arange(len(vertices))
    cell_indices = np.split(indices, offsets[1:-1])
    link_counts = np.zeros(len(vertices), np.int64)
    labels = indices
    for left, partners in enumerate(tile["partners"].to_pylist()):
        edges = [(indices, labels)]
        for right in map(node_to_index.get, partners):
            pair_indices = (
                cell_indices[left]
                if right == left
                else np.append(cell_indices[left], cell_indices[right])
            )
            pair_link_counts, pair_labels = join_trees(
                trees[left], None if right == left else trees[right], threshold
            )
            link_counts[pair_indices] += pair_link_counts
            edges.append((pair_indices, pair_indices[pair_labels]))
        labels = label_components(len(vertices), *map(np.concatenate, zip(*edges)))
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "vertex": vertices[linked],
            "links": link_counts[linked],
            "joined": vertices[labels[linked]],
        }
    )
