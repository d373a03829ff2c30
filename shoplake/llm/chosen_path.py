"""Chosen-path trees that group similar sets into candidate cells without an all-pairs comparison.

Following Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018), each node samples on average
``1 / threshold`` MinHash functions, and each function routes a set to the child keyed by its MinHash value. Two sets
collide in a child with probability equal to their Jaccard similarity. Small nodes are compared pairwise by signature.
Large nodes are split again, unless their sets are too similar to be separated. Independent trees are added until pairs
at the threshold are found with the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from shoplake.llm.batches import label_components, text_bytes, rebatch_by_key
from shoplake.llm.corpus import deterministic_uniform
from shoplake.llm.shingles import minhashes
from shoplake.operators.joins import lookup, union_all
from shoplake.scratch import materialize

SIGNATURE_BYTES = 128
"""Signature length. A signature stores one byte per MinHash function."""

# Trees are deep enough to separate sets with this similarity, such as documents that share a passage.
_BACKGROUND_SIMILARITY = 0.25
_PASSTHROUGH_COLUMNS = ("vertex", "signature", "parities")


@dataclass(frozen=True)
class Forest:
    """Search parameters. ``roots`` is the number of trees, each of which starts with its own MinHash function."""

    threshold: float
    leaf_size: int
    depth: int
    roots: int
    least_agreement: int
    seed: int

    @classmethod
    def for_recall(
        cls, recall: float, threshold: float, n_sets: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs at the threshold, even at maximum depth."""
        if not (0.3 <= threshold <= 1 and 0 < recall < 1 and leaf_size >= 2):
            raise ValueError(
                "The threshold lies from 0.3 to 1, the recall between 0 and 1, and a leaf holds a pair."
            )
        depth = 1 + ceil(log(max(n_sets / leaf_size, 1)) / -log(_BACKGROUND_SIMILARITY))
        match_counts = np.arange(SIGNATURE_BYTES + 1)
        binomial_coeffs = np.array(
            [float(comb(SIGNATURE_BYTES, n)) for n in match_counts]
        )
        match_probs = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_BYTES - match_counts)
        )
        least_agreement = int(np.searchsorted(np.cumsum(match_probs), (1 - recall) / 2))

        collision_probs = np.ones(len(match_counts))
        for _ in range(depth - 1):
            child_probs = match_counts / SIGNATURE_BYTES * collision_probs
            collision_probs = 1 - np.prod(
                [1 - p * child_probs for p in _selection_probabilities(threshold)],
                axis=0,
            )
        n_trees = 1
        while (match_probs * (1 - (1 - threshold * collision_probs) ** n_trees))[
            least_agreement:
        ].sum() < recall:
            n_trees += 1
        return cls(threshold, leaf_size, depth, n_trees, least_agreement, seed)

    @property
    def dense(self) -> float:
        """The similarity above which splitting a group yields more pairs across all trees than an all-pairs join."""
        return (self.threshold ** (self.depth - 1) / self.roots) ** (1 / self.depth)

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's first node in every tree, its signature, and the parities of its first 64 bytes."""
        first_nodes = minhashes(
            shingles, offsets, self.roots, 2 * self.seed, np.uint64
        ).view(np.int64)
        signatures = minhashes(
            shingles, offsets, SIGNATURE_BYTES, 2 * self.seed + 1, np.uint32
        ).astype(np.uint8)
        return (
            first_nodes,
            signatures,
            np.packbits(signatures[:, :64] & 1).view(np.int64),
        )


def _selection_probabilities(threshold: float) -> list[float]:
    """Return the probability that a node samples a MinHash function for each successive slot."""
    return [min(1 / threshold - slot, 1.0) for slot in range(ceil(1 / threshold))]


def candidate_cells(sketches: DataFrame, forest: Forest) -> DataFrame:
    """Return ``cell``, ``vertex`` rows for sets with ``vertex``, ``first_nodes``, ``signature`` and ``parities``.

    A cell is either a connected component of matching signatures within a small node, or an entire large node that is
    not split because it is dense or at maximum depth. The cell ID is its minimum vertex, so most cells that different
    trees find for the same group of sets are deduplicated.
    """
    assignments = sketches.select("vertex", explode("first_nodes").alias("node"))
    levels = [
        materialize(
            lookup(
                _drop_singleton_nodes(assignments),
                sketches.select(*_PASSTHROUGH_COLUMNS),
                "vertex",
                "inner",
            )
        )
    ]
    is_large = col("members") > forest.leaf_size
    unsplit = []
    while (
        len(levels) < forest.depth
        and not (large_node_rows := levels[-1].filter(is_large)).isEmpty()
    ):
        nodes = large_node_rows.groupBy("node").agg(
            _mean_similarity().alias("similarity")
        )
        to_split = materialize(
            nodes.filter(col("similarity") < forest.dense).select("node")
        )
        if to_split.isEmpty():
            break
        unsplit.append(lookup(large_node_rows, to_split, "node", "left_anti"))
        children = materialize(
            _expand_child_nodes(
                lookup(large_node_rows, to_split, "node", "left_semi"), forest
            )
        )
        levels.append(materialize(_drop_singleton_nodes(children)))
    unsplit.append(levels[-1].filter(is_large))

    small_node_rows = (
        union_all(levels).filter(~is_large).select("node", "vertex", "signature")
    )
    compare = partial(_compare_nodes, least_agreement=forest.least_agreement)
    partitioned = small_node_rows.repartition("node").sortWithinPartitions(
        "node", "vertex"
    )
    matched_cells = partitioned.mapInArrow(compare, "cell long, vertex long")
    return matched_cells.union(union_all(unsplit).select("least", "vertex")).distinct()


def _drop_singleton_nodes(assignments: DataFrame) -> DataFrame:
    """Drop nodes with only one set, and add each node's size (``members``) and minimum vertex (``least``)."""
    node_stats = assignments.groupBy("node").agg(
        count("*").alias("members"), F.min("vertex").alias("least")
    )
    return lookup(assignments, node_stats.filter(col("members") > 1), "node", "inner")


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity: sets with similarity s share (1 + s) / 2 of their parity bits."""
    squared_biases = (
        f"pow(2 * sum(getbit(parities, {bit})) / count(*) - 1, 2)" for bit in range(64)
    )
    return expr(" + ".join(squared_biases)) / 64


def _expand_child_nodes(assignments: DataFrame, forest: Forest) -> DataFrame:
    children = []
    for slot, probability in enumerate(_selection_probabilities(forest.threshold)):
        hash_index = pmod(xxhash64("node", lit(slot)), lit(SIGNATURE_BYTES)).cast("int")
        child = xxhash64("node", lit(slot), substring("signature", hash_index + 1, 1))
        children.append(
            when(deterministic_uniform(lit(slot), "node") < probability, child)
        )
    return assignments.select(
        *_PASSTHROUGH_COLUMNS, explode(array_compact(array(*children))).alias("node")
    )


def _compare_nodes(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch, node_offsets in rebatch_by_key(batches, "node"):
        signatures = text_bytes(batch["signature"])[0].reshape(-1, SIGNATURE_BYTES)
        components = np.arange(len(batch))
        for start, end in pairwise(node_offsets.tolist()):
            node_sigs = signatures[start:end]
            n_matches = np.bitwise_count(
                (node_sigs[:, None] == node_sigs).view(np.uint64)
            ).sum(axis=2, dtype=np.uint8)
            a, b = np.nonzero(n_matches >= least_agreement)
            if len(a) > len(node_sigs):
                components[start:end] = start + label_components(len(node_sigs), a, b)
        vertices = batch["vertex"].to_numpy()
        is_linked = np.bincount(components)[components] > 1
        yield pa.record_batch(
            {"cell": vertices[components[is_linked]], "vertex": vertices[is_linked]}
        )
