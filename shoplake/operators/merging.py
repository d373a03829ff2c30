"""Matching and merging a batch into a much larger table by key. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplake.operators.joins import join_null_safe

DELETED = "_deleted"
"""The boolean column that flags a change as a delete."""


def drop_deleted(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETED)).drop(DELETED)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    broadcast: bool = True,
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Apply the upserts and deletes in ``changes``, which must have at most one row per key, to ``target``.

    With ``broadcast=False``, the changed keys are never broadcast, even if they are few. If only a subset of the
    changes can match existing keys, pass it as ``replacing`` to exclude the rest from the join.
    """
    changed_keys = (changes if replacing is None else replacing).select(*keys)
    unchanged = join_null_safe(
        target,
        changed_keys if broadcast else changed_keys.hint("merge"),
        keys,
        "left_anti",
    )
    return unchanged.unionByName(drop_deleted(changes).select(*target.columns))


def filter_matching_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key occurs in ``batch``.

    ``batch`` should be read from files so that Spark knows its size and can broadcast a small batch instead of
    shuffling ``target``.
    """
    return join_null_safe(target, batch.select(*keys), keys, "left_semi")


def filter_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``batch`` rows whose key is not in ``target``. A direct anti join would always shuffle ``target``."""
    return join_null_safe(
        batch,
        filter_matching_rows(target.select(*keys), batch, keys),
        keys,
        "left_anti",
    )
