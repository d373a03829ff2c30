"""Near-duplicate detection by a chosen-path similarity join on word shingles, verified against the full sets.

Documents with identical shingle sets share one representative. The trees of :mod:`shoplake.llm.chosen_path` use only
sketches to group candidates into cells. Full sets are then compared only for those candidates, within each cell. Tasks
emit connected components instead of all matching pairs, so the row count between stages grows linearly with the number
of documents, even when thousands of them are similar.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoplake.llm.batches import (
    to_binary_array,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_starts,
    split_batches_by_bytes,
    rebatch_by_key,
)
from shoplake.llm.chosen_path import Forest, candidate_cells
from shoplake.llm.corpus import KEY_TYPE, releases_scratch, row_key, take_rows
from shoplake.llm.shingles import reduce_per_set, splitmix64, shingle_sets
from shoplake.operators.graph import connected_components
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize

_SLICE_BYTES = 4 << 20
_SKETCH_SCHEMA = f"key {KEY_TYPE}, n_shingles long, set_id binary, first_nodes array<long>, signature binary, parities long"
# A block holds ``block_size`` sets of this many shingles, or fewer sets if they are larger.
_TYPICAL_SHINGLE_COUNT = 1_000
_MATRIX_COLUMNS = 2_048


@releases_scratch
def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_size: int = 256,
    block_size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents match if the Jaccard similarity of their distinct shingles is at least ``threshold``. Words are split
    on ASCII whitespace and ASCII letters are lowercased. There are no false positives, and each true match is found
    with probability at least ``recall``. Each connected component is identified by its smallest ``doc_id``, and that
    row is kept. ``leaf_size`` and ``block_size`` limit how much one task compares at once.

    A text shorter than one shingle becomes a single shingle. A null or blank text has no shingles, matches nothing and
    is kept. Null ids sort last. Exactly one row per component is kept, even with duplicate ids or duplicate rows. Empty
    input returns an empty result.
    """
    forest = Forest.for_recall(recall, threshold, docs.count(), leaf_size, seed)
    texts = docs.select(row_key(docs).cast(KEY_TYPE).alias("key"), "text")
    sketches = texts.mapInArrow(
        partial(_compute_sketches, width=shingle_words, forest=forest), _SKETCH_SCHEMA
    )
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    representative = F.min("row").alias("vertex")
    distinct_sets = (
        sketches.filter(col("n_shingles") > 0).groupBy("set_id").agg(representative)
    )
    doc_vertices = materialize(
        lookup(
            sketches.select("key", "row", "n_shingles", "set_id"),
            distinct_sets,
            "set_id",
        ).drop("set_id")
    )

    vertices = doc_vertices.filter(col("row") == col("vertex")).drop("row")
    vertex_sketches = sketches.withColumnRenamed("row", "vertex").join(
        vertices, "vertex", "left_semi"
    )
    cells = materialize(
        lookup(candidate_cells(vertex_sketches, forest), vertices, "vertex", "inner")
    )
    # The candidates grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    candidates = cells.select("key", "vertex").distinct().hint("shuffle_hash")
    candidate_texts = lookup(texts, candidates, "key", "inner").select("vertex", "text")
    shingles = candidate_texts.mapInArrow(
        partial(_compute_shingle_sets, width=shingle_words),
        "vertex long, shingles binary",
    )
    shingles = materialize(shingles.dropDuplicates(["vertex"]))
    roots = _verify_candidates(cells.drop("key"), shingles, threshold, block_size)

    component = coalesce("root", "vertex", "row").alias("component")
    members = lookup(doc_vertices, roots, "vertex").select(
        "key", "row", "n_shingles", component
    )
    canonical_rows = members.groupBy("component").agg(
        F.min(struct("key", "row")).alias("first")
    )
    return lookup(members, canonical_rows, "component", "inner").select(
        "key",
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first.key.id").alias("component_id"),
        (col("first.row") == col("row")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their columns."""
    deduplicated = find_near_duplicates(docs, **options).filter("kept")
    return take_rows(docs, deduplicated.groupBy("key").agg(count("*").alias("copies")))


def _pack_rows(rows: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        np.ascontiguousarray(rows).view(np.uint8).ravel(),
        np.arange(len(rows) + 1) * rows[0].nbytes,
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        set_ids = np.column_stack(
            [
                reduce_per_set(np.add, values, offsets)
                for values in (shingles, splitmix64(shingles))
            ]
        )
        first_nodes, signatures, parities = forest.sketch(shingles, offsets)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": np.diff(offsets),
                "set_id": _pack_rows(set_ids),
                "first_nodes": list_array(
                    np.arange(len(batch) + 1) * forest.roots, first_nodes.ravel()
                ),
                "signature": _pack_rows(signatures),
                "parities": parities,
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "vertex": batch["vertex"],
                "shingles": to_binary_array(shingles.view(np.uint8), 8 * offsets),
            }
        )


def _verify_candidates(
    cells: DataFrame, shingles: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each matched ``vertex`` with its component ``root``, equivalent to comparing all pairs within each cell.

    A cell too large for one task is first hash-partitioned into blocks with two different salts, which connects its
    core (largest component) in linear time. Pairs within the core cannot change the result, so only non-core sets are
    then compared against all blocks.
    """
    compare = partial(
        _compare_tiles, threshold=Fraction(threshold).limit_denominator(1_000_000)
    )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = lookup(
            tile_assignments.select("tile", "vertex"), shingles, "vertex", "inner"
        )
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile", "vertex")
            .mapInArrow(compare, "a long, b long")
        )

    cells = cells.withColumn(
        "load", greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT))
    )
    block_capacity = block_size * _TYPICAL_SHINGLE_COUNT
    block_counts = cells.groupBy("cell").agg(
        ceil(F.sum("load") / block_capacity).alias("blocks")
    )
    sized_cells = materialize(lookup(cells, block_counts, "cell", "inner"))
    salted_cells = sized_cells.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    tile = xxhash64("cell", "deal", pmod(xxhash64("vertex", "cell", "deal"), "blocks"))
    roots = connected_components(
        find_edges(salted_cells.withColumn("tile", tile))
    ).toDF("vertex", "root")

    large_cells = sized_cells.filter(col("blocks") > 1)
    if large_cells.isEmpty():
        return roots
    non_core_edges = find_edges(
        _assign_non_core_tiles(lookup(large_cells, roots, "vertex"), block_capacity)
    )
    return connected_components(non_core_edges.union(roots)).toDF("vertex", "root")


def _assign_non_core_tiles(members: DataFrame, block_capacity: int) -> DataFrame:
    """Assign a ``tile`` to each pair of blocks in a cell, unless both belong to the cell's largest component."""
    members = materialize(members.withColumn("root", coalesce("root", "vertex")))
    components = members.groupBy("cell", "root").agg(F.sum("load").alias("load"))
    cores = components.groupBy("cell").agg(
        F.max(struct("load", "root"))["root"].alias("core"),
        ceil(F.max("load") / block_capacity).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / block_capacity).alias("outer"),
    )
    in_core = col("root") == col("core")
    non_core_blocks = col("outer")
    vertex_hash = xxhash64("vertex")
    block = when(in_core, non_core_blocks + pmod(vertex_hash, "inner")).otherwise(
        pmod(vertex_hash, non_core_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + col("inner")) - 1,
    )
    return (
        lookup(members, cores.filter(non_core_blocks > 0), "cell", "inner")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile",
            xxhash64("cell", least(block, "partner"), greatest(block, "partner")),
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in rebatch_by_key(batches, "tile"):
        sets = [
            np.frombuffer(packed.as_buffer(), np.uint64) for packed in batch["shingles"]
        ]
        root_indices = np.concatenate(
            [
                start + _cluster_sets(sets[start:end], threshold)
                for start, end in pairwise(tile_offsets)
            ]
        )
        vertices = batch["vertex"].to_numpy()
        is_non_root = vertices != vertices[root_indices]
        yield pa.record_batch(
            {"a": vertices[is_non_root], "b": vertices[root_indices[is_non_root]]}
        )


def _cluster_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component, using exact Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(np.concatenate(sets), sizes)
    labels = np.full(len(sets), -1)
    for start in range(len(sets)):
        stack = [start] if labels[start] < 0 else []
        labels[stack] = start
        while stack:
            current = stack.pop()
            overlap = intersections[current].astype(np.int64)
            is_similar = threshold.denominator * overlap >= threshold.numerator * (
                sizes + sizes[current] - overlap
            )
            unvisited = np.flatnonzero(is_similar & (labels < 0))
            labels[unvisited] = start
            stack += unvisited.tolist()
    return labels


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) from the incidence matrix of shared shingles."""
    order = np.argsort(shingles)
    counts = np.diff(run_starts(shingles[order]), append=len(order))
    set_indices = lengths_to_segment_ids(sizes)[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(counts), _MATRIX_COLUMNS):
        chunk_counts = counts[start : start + _MATRIX_COLUMNS]
        incidence = np.zeros((len(sizes), len(chunk_counts)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(chunk_counts)]],
            lengths_to_segment_ids(chunk_counts),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
