"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import is_local, overriding
from shoplake.storage import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder below ``spark.checkpoint.dir``. It lasts until the application or :func:`scratch_scope` ends."""
    return _create_temp_folder(spark, label).path


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"file://{tempfile.gettempdir()}"
    folder = TemporaryFolder(spark, root, f"shoplake-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a scratch path that does not exist yet, for writing a table or a model."""
    return f"{scratch_folder(spark, name)}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in the block on exit, so they do not accumulate in a streaming query."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, *, apart_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in scratch space and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, but later scans can prune columns and joins get accurate size
    statistics. ``apart_by`` optionally names a boolean column to partition by, so filters on it can prune partitions.
    """
    return _write_temp_parquet(df, apart_by)[0]


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Repeat ``step`` until ``until`` returns true, materializing each result and then deleting the previous one."""
    df, folder = _write_temp_parquet(df)
    while not until(df):
        previous_folder = folder
        df, folder = _write_temp_parquet(step(df))
        previous_folder.remove()
    return df


def _write_temp_parquet(
    df: DataFrame, apart_by: str | None = None
) -> tuple[DataFrame, TemporaryFolder]:
    folder = _create_temp_folder(df.sparkSession, "stage")
    path = f"{folder.path}/stage"
    if apart_by:
        # Staying below this limit lets a task write both partition files concurrently without sorting its rows.
        with overriding(
            df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        ):
            df.write.partitionBy(apart_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), folder
