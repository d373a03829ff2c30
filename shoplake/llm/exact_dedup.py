"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In each round, groups of ``fan_in`` partitions merge their runs, keeping
only the minimum rank and a count per text. As partitions are merged, the digest space is split into more slices. Each
slice has its own binomial tree, so every node fits in a task and no single root collects all the data. A text takes one
entry in a run regardless of how many duplicates it has.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    substring,
    when,
)

from shoplake.llm.batches import to_binary_array, run_starts, text_bytes, rebatch_by_key
from shoplake.llm.corpus import (
    KEY_TYPE,
    releases_scratch,
    row_key,
    shuffle_partitions,
    take_rows,
)
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize

# An identity is a text's SHA-256 followed by two collision checks: its length and an independent 64-bit hash.
_DIGEST_BYTES, _IDENTITY_BYTES = 32, 44
_RANK_FIELDS = ("no_id", "order", "content", "serial")
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", f"S{_IDENTITY_BYTES}"),
        *((name, np.int64) for name in (*_RANK_FIELDS, "count")),
    ]
)
_RUN_SCHEMA = "node bigint, entries binary"


@releases_scratch
def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    ignore_case: bool = True,
    fan_in: int = 8,
    run_rows: int = 500_000,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Among identical texts, the row with the ``"smallest"`` or ``"largest"`` ``doc_id`` is kept. ``ignore_case``
    lowercases ASCII letters only. Entries with the same digest are merged only if their lengths and secondary hashes
    also match. Each tree node holds at most roughly ``run_rows`` entries.

    Null text is treated as empty. A row with a null id is kept only if none of its duplicates has an id. Exactly one
    row per group is ``kept``, even with duplicate ids or duplicate rows. Empty input returns an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the 'smallest' or the 'largest' id, and merge at least two runs at a time."
        )
    apply_direction = bitwise_not if keep == "largest" else col
    texts = docs.select(row_key(docs).alias("key"), "text")
    digests = texts.mapInArrow(
        partial(_hash_texts, ignore_case=ignore_case),
        f"key {KEY_TYPE}, identity binary",
    )
    digests = materialize(digests.withColumn("serial", monotonically_increasing_id()))

    sort_key = coalesce(apply_direction("key.id"), lit(0)).alias("order")
    ranked = digests.select(
        "identity",
        col("key.no_id").cast("long").alias("no_id"),
        sort_key,
        "key.content",
        "serial",
    )
    duplicate_groups = _merge_tree(ranked, fan_in, run_rows).select(
        "identity",
        "count",
        when(col("no_id") == 0, apply_direction("order")).alias("id"),
        col("serial").alias("stays"),
    )
    return lookup(digests, duplicate_groups, "identity").select(
        "key",
        col("key.id").alias("doc_id"),
        coalesce("id", "key.id").alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        coalesce(col("stays") == col("serial"), lit(True)).alias("kept"),
        lower(F.hex(substring("identity", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return take_rows(
        docs,
        find_exact_duplicates(docs, **options)
        .filter("kept")
        .withColumn("copies", lit(1)),
    )


def _hash_texts(
    batches: Iterator[pa.RecordBatch], ignore_case: bool
) -> Iterator[pa.RecordBatch]:
    def compute_identity(text: bytes) -> bytes:
        text = text.lower() if ignore_case else text
        return (
            hashlib.sha256(text).digest()
            + len(text).to_bytes(4)
            + xxhash.xxh3_64_digest(text)
        )

    for batch in batches:
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        yield pa.record_batch(
            {
                "key": batch["key"],
                "identity": pa.array(map(compute_identity, texts), pa.binary()),
            }
        )


def _merge_tree(ranked: DataFrame, fan_in: int, run_rows: int) -> DataFrame:
    """Return the minimum rank and the ``count`` of each ``identity`` that occurs more than once."""
    n_nodes = max(shuffle_partitions(ranked), ceil(ranked.count() / run_rows))
    n_leaves = max(ranked.rdd.getNumPartitions(), 1)
    n_groups, slice_counts = n_leaves, []
    while n_groups > 1 or not slice_counts:
        n_groups = max(ceil(n_groups / fan_in), 1)
        slice_counts.append(ceil(n_nodes / n_groups))

    def shuffle_by_node(runs: DataFrame) -> DataFrame:
        return runs.repartition("node").sortWithinPartitions("node")

    runs = ranked.mapInArrow(
        partial(
            _build_leaf_runs,
            teams=ceil(n_leaves / fan_in),
            slices=slice_counts[0],
            run_rows=run_rows,
        ),
        _RUN_SCHEMA,
    )
    for input_slices, output_slices in pairwise(slice_counts):
        runs = shuffle_by_node(runs).mapInArrow(
            partial(
                _merge_branches, fan_in=fan_in, held=input_slices, passed=output_slices
            ),
            _RUN_SCHEMA,
        )
    return shuffle_by_node(runs).mapInArrow(
        _emit_duplicate_groups,
        "identity binary, no_id long, order long, serial long, count long",
    )


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted, deduplicated run. The stable sort only has to merge presorted runs."""
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    starts = run_starts(entries["identity"])
    merged = entries[starts]
    lengths = np.diff(starts, append=len(entries))
    merged["count"] = np.add.reduceat(entries["count"], starts)
    is_min_rank = np.ones(len(entries), bool)
    for field in _RANK_FIELDS:
        merged[field] = np.minimum.reduceat(
            np.where(is_min_rank, entries[field], np.iinfo(np.int64).max), starts
        )
        is_min_rank &= entries[field] == np.repeat(merged[field], lengths)
    return merged


def _partition_run(run: np.ndarray, merge_group: int, slices: int) -> pa.RecordBatch:
    """Partition a run by digest prefix and route each chunk to the merge group's node for that slice."""
    prefixes = run["identity"].astype("S4").view(">u4").astype(np.int64)
    slice_ids = prefixes * slices >> 32
    starts = run_starts(slice_ids)
    chunks = to_binary_array(
        run.view(np.uint8), np.append(starts, len(run)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {"node": merge_group * slices + slice_ids[starts], "entries": chunks}
    )


def _build_leaf_runs(
    batches: Iterator[pa.RecordBatch], teams: int, slices: int, run_rows: int
) -> Iterator[pa.RecordBatch]:
    merge_group = TaskContext.get().partitionId() % teams
    buffer = []
    for batch in batches:
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["identity"] = text_bytes(batch["identity"])[0].view(
            _ENTRY_DTYPE["identity"]
        )
        for field in _RANK_FIELDS:
            entries[field] = batch[field].to_numpy()
        buffer.append(entries)
        if sum(map(len, buffer)) >= run_rows:
            yield _partition_run(
                _merge_runs(np.concatenate(buffer)), merge_group, slices
            )
            buffer = []
    if buffer:
        yield _partition_run(_merge_runs(np.concatenate(buffer)), merge_group, slices)


def _merge_runs_by_node(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch, group_offsets in rebatch_by_key(batches, "node"):
        data, offsets = text_bytes(batch["entries"])
        for start, end in pairwise(group_offsets):
            yield batch["node"][start].as_py(), _merge_runs(
                data[offsets[start] : offsets[end]].view(_ENTRY_DTYPE)
            )


def _merge_branches(
    batches: Iterator[pa.RecordBatch], fan_in: int, held: int, passed: int
) -> Iterator[pa.RecordBatch]:
    for node, run in _merge_runs_by_node(batches):
        yield _partition_run(run, node // held // fan_in, passed)


def _emit_duplicate_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, run in _merge_runs_by_node(batches):
        groups = run[run["count"] > 1]
        identities = to_binary_array(
            groups["identity"].copy().view(np.uint8),
            np.arange(len(groups) + 1) * _IDENTITY_BYTES,
        )
        fields = {
            name: groups[name].copy() for name in ("no_id", "order", "serial", "count")
        }
        yield pa.record_batch({"identity": identities, **fields})
