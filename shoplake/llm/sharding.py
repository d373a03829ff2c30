"""Sharding by sampled splitters: shards are ranges of a key that hold nearly equal sizes.

Records are sampled in proportion to their size, and the quantiles of the sample split the keys into ranges, several for
each shard. The ranges are then measured exactly. A range that overfills a shard or a task is sampled and split in turn.
Records are ordered by key, then id, then a serial number; a later field splits only a range that agrees in the earlier
ones, so records with one key stay together unless they themselves overfill a shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from shoplake.llm.batches import lengths_to_offsets, run_starts
from shoplake.llm.corpus import (
    unique_column_name,
    shuffle_partitions,
    deterministic_uniform,
)
from shoplake.scratch import materialize

_POSITION_FIELDS = ("key", "id", "serial")
_POSITION_DTYPE = np.dtype([(field, np.int64) for field in _POSITION_FIELDS])
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_PARTS = 16
_SAMPLES_PER_PART = 16
_MIN_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class _Ranges:
    """The measured ranges that hold records, in order. ``lowest`` and ``highest`` have a column for each field."""

    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def shard_numbers(self, shards: int) -> np.ndarray:
        """Each range goes to the shard in which its middle lies."""
        middles = lengths_to_offsets(self.sizes)[:-1] + self.sizes / 2
        return np.minimum(
            middles * shards // max(self.sizes.sum(), 1), shards - 1
        ).astype(np.int64)

    def overfill(self, shards: int) -> np.ndarray:
        """How far each range reaches beyond its shard, as a share of a shard's ideal size."""
        edges = lengths_to_offsets(self.sizes) / max(self.sizes.sum(), 1) * shards
        number = self.shard_numbers(shards)
        return np.maximum(number - edges[:-1], edges[1:] - number - 1)


def text_size(text: Column | str) -> Column:
    """The bytes that a text takes as a line of UTF-8; 1 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.005,
    rows_per_task: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the gapless place in the shard. Columns of those names are replaced.

    ``key`` is an integer. By default it is a hash of the text, which shuffles the corpus and keeps equal texts
    together; pass ``doc_id`` for sorted shards. ``size`` defaults to :func:`text_size`. Each end of a shard lies within
    ``tolerance`` of a shard's size, or within half a record, of its ideal place. Only samples and range totals are
    collected; their number follows the shards and the tasks, not the records.

    Null keys and ids sort first, a size that is null or below 1 counts as 1, and repeated rows get slots of their own.
    With fewer records than shards, or a record larger than a shard, some shards stay empty. No rows give no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key = xxhash64(coalesce("text", lit("")), lit(seed)) if key is None else key
    record = unique_column_name(docs, "record")
    place = unique_column_name(docs, "place")
    fields = struct(
        coalesce(key.cast("long"), lit(_LOWEST)).alias("key"),
        coalesce(col("doc_id").cast("long"), lit(_LOWEST)).alias("id"),
        monotonically_increasing_id().alias("serial"),
        greatest(
            (text_size("text") if size is None else size).cast("long"), lit(1)
        ).alias("size"),
    )
    staged = materialize(docs.withColumn(record, fields))
    ranges, shard = _plan_balanced_ranges(
        staged.select(f"{record}.*"), shards, tolerance, rows_per_task
    )

    rows_before = lengths_to_offsets(ranges.rows)[:-1]
    first_slot = rows_before - rows_before[np.searchsorted(shard, shard)]
    position = [col(record)[field] for field in _POSITION_FIELDS]
    placed = staged.withColumn(
        place,
        _lookup_range(position, ranges.starts, shard=shard, first_slot=first_slot),
    )
    in_range = (
        row_number().over(Window.partitionBy(f"{place}.range").orderBy(*position)) - 1
    )
    columns = {
        "shard": col(f"{place}.shard").cast("int"),
        "slot": col(f"{place}.first_slot") + in_range,
    }
    return placed.withColumns(columns).drop(record, place)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, a folder per shard, whose files go by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _lookup_range(
    position: list[Column | str], starts: np.ndarray, **facts: np.ndarray
) -> Column:
    """A struct of the number of the ``range`` that holds the position, and of that range's integer ``facts``."""
    facts = {"range": np.arange(len(starts)), **facts}

    @arrow_udf(", ".join(f"{name} bigint" for name in facts))
    def find_range(key: pa.Array, doc_id: pa.Array, serial: pa.Array) -> pa.Array:
        positions = np.rec.fromarrays(
            [key.to_numpy(), doc_id.to_numpy(), serial.to_numpy()],
            dtype=_POSITION_DTYPE,
        )
        found = np.searchsorted(starts, positions, side="right") - 1
        return pa.StructArray.from_arrays(
            [values[found] for values in facts.values()], list(facts)
        )

    # Marked so, the search is not repeated in every filter that uses its result.
    return find_range.asNondeterministic()(*position)


def _plan_balanced_ranges(
    records: DataFrame, shards: int, tolerance: float, rows_per_task: int
) -> tuple[_Ranges, np.ndarray]:
    """Ranges that fit a task, and the shard of each. The shards are fixed first, so the cluster has no say in them."""
    whole = _collect_range_stats(records, np.array([(_LOWEST,) * 3], _POSITION_DTYPE))

    def for_shards(ranges: _Ranges) -> np.ndarray:
        overfill = ranges.overfill(shards)
        return np.where(overfill > tolerance, _PARTS * np.ceil(2 * overfill), 0).astype(
            np.int64
        )

    def for_tasks(ranges: _Ranges) -> np.ndarray:
        return np.where(ranges.rows > limit, 4 * ranges.rows // limit, 0)

    limit = min(
        rows_per_task,
        max(whole.rows.sum() // shuffle_partitions(records), _MIN_ROWS_PER_TASK),
    )
    coarse = _subdivide_ranges(records, whole, for_shards)
    fine = _subdivide_ranges(records, coarse, for_tasks)
    return (
        fine,
        coarse.shard_numbers(shards)[
            np.searchsorted(coarse.starts, fine.starts, side="right") - 1
        ],
    )


def _subdivide_ranges(
    records: DataFrame, ranges: _Ranges, parts_wanted: Callable[[_Ranges], np.ndarray]
) -> _Ranges:
    while (parts := parts_wanted(ranges) * (ranges.rows > 1)).any():
        splitters = np.array(
            list(_find_split_points(records, ranges, parts)), _POSITION_DTYPE
        )
        ranges = _collect_range_stats(records, np.union1d(ranges.starts, splitters))
    return ranges


def _collect_range_stats(records: DataFrame, starts: np.ndarray) -> _Ranges:
    number = (
        _lookup_range(list(_POSITION_FIELDS), starts)["range"]
        if len(starts) > 1
        else lit(0)
    )
    extremes = (
        extreme(field) for extreme in (F.min, F.max) for field in _POSITION_FIELDS
    )
    totals = (
        records.withColumn("range", number)
        .groupBy("range")
        .agg(F.sum("size"), count("*"), *extremes)
    )
    table = np.array(sorted(totals.collect()), np.int64).reshape(-1, 9)
    return _Ranges(
        starts[table[:, 0]], table[:, 1], table[:, 2], table[:, 3:6], table[:, 6:]
    )


def _find_split_points(
    records: DataFrame, ranges: _Ranges, parts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Positions that cut each range into about so many ``parts`` of equal size, by its first field that varies."""
    varying = np.argmax(ranges.lowest != ranges.highest, axis=1)

    def position(number: int, value: int) -> tuple[int, int, int]:
        return (*ranges.lowest[number, : varying[number]], value, _LOWEST, _LOWEST)[:3]

    # Whatever the sample holds, the highest value comes off, so every pass makes headway.
    yield from (
        position(number, ranges.highest[number, varying[number]])
        for number in np.flatnonzero(parts)
    )
    sample = _sample_ranges(records, ranges, varying, parts * _SAMPLES_PER_PART)
    for own in np.split(sample, run_starts(sample[:, 0]))[1:]:
        number, weights = own[0, 0], np.cumsum(own[:, 2])
        quantiles = np.searchsorted(
            weights,
            np.arange(1, parts[number]) / parts[number] * weights[-1],
            side="right",
        )
        for value, hits in zip(*np.unique(own[quantiles, 1], return_counts=True)):
            yield position(number, value)
            if hits > 1 and value < _HIGHEST:
                yield position(number, value + 1)


def _sample_ranges(
    records: DataFrame, ranges: _Ranges, varying: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sorted rows of a range, a value of its varying field, and the size that its sampled records stand for."""
    step = np.where(draws > 0, ranges.sizes // np.maximum(draws, 1) + 1, 0)
    placed = records.withColumn(
        "place",
        _lookup_range(
            list(_POSITION_FIELDS), ranges.starts, step=step, varying=varying
        ),
    )
    value = array(*_POSITION_FIELDS)[col("place.varying")]
    step = col("place.step")
    drawn = placed.filter(
        (step > 0)
        & (deterministic_uniform("key", "id", value, step) * step < col("size"))
    )
    sample = drawn.groupBy("place.range", value).agg(F.sum(greatest("size", step)))
    return np.array(sorted(sample.collect()), np.int64).reshape(-1, 3)
