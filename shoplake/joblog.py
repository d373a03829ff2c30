"""Collect job metrics and report them through the ``shoplake`` logger."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from shoplake.operators.joins import union_all

log = logging.getLogger("shoplake")

Metrics = dict[str, int | float | None]


def aggregate_metrics(rows: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return named aggregates over all of ``rows`` as a single-row DataFrame."""
    return rows.agg(*(column.alias(name) for name, column in aggregates.items()))


def collect_metrics(rows: DataFrame, /, **aggregates: Column) -> Metrics:
    """Evaluate named aggregates over all of ``rows`` in one pass."""
    return aggregate_metrics(rows, **aggregates).first().asDict()


def collect_combined_metrics(*metric_dfs: DataFrame) -> Metrics:
    """Evaluate several results of :func:`aggregate_metrics` in one query, so that their scans run in parallel."""
    combined_df = union_all(metric_dfs)
    metrics = dict.fromkeys(combined_df.columns)
    for row in combined_df.collect():
        metrics.update(
            {name: value for name, value in row.asDict().items() if value is not None}
        )
    return metrics


def log_metrics(job: str, /, **figures: int | float | None) -> Metrics:
    """Log a job's metrics and return them."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in figures.items())
    )
    return figures


def log_preview(
    job: str, title: str, rows: Callable[[], DataFrame], max_rows: int = 20
) -> None:
    """Log the first ``max_rows`` rows. No file listing or computation happens unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for row in rows().take(max_rows):
            log.info(
                "%s: %s: %s",
                job,
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
