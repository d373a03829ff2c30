"""Partitioned Parquet tables with atomic commits.

Changed partitions are written to new folders and become visible through an atomic manifest swap. A failed job therefore
leaves the table unchanged, and a job can read the table it overwrites. In addition to its main data, a table can hold
auxiliary parts, such as a ledger of applied files, which are covered by the same commit.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shoplake.operators.joins import join_null_safe
from shoplake.operators.merging import (
    DELETED,
    apply_changes,
    filter_matching_rows,
    drop_deleted,
)
from shoplake.scratch import materialize, scratch_path
from shoplake.session import configure
from shoplake.sinks import catalog
from shoplake.sinks.partitioning import Partitioning, partition_path_sql
from shoplake.sinks.parts import WRITE_ID, Current, TablePart
from shoplake.storage import Storage

ROWS = "rows"
"""The part that stores a table's main data."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This commit was not applied, and the job can be retried."""


class Table:
    """The table at ``place``: a catalog identifier such as ``shop.fact_orders``, or a path if it contains a slash.

    A table supports a single writer and any number of concurrent readers. A path-based table can also have a ``name``;
    an unqualified name is session-scoped. The name and partitioning are persisted with the table, and after every
    commit ``spark.table(name)`` returns the updated rows, including partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: str,
        partitioning: Partitioning = Partitioning(),
        *,
        name: str | None = None,
    ):
        self.spark = configure(spark)
        self._name, path = (
            (name, str(place))
            if "/" in str(place)
            else catalog.resolve_table(spark, place)
        )
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self.storage = Storage(spark, self.path)
        self._switch = f"{self.path}/_current.json"

    def current(self) -> Current:
        exists = self.storage.exists(self._switch)
        return (
            Current.from_json(self.storage.read_text(self._switch))
            if exists
            else Current()
        )

    @property
    def name(self) -> str | None:
        return self._name or self.current().name

    def has(self, part: str = ROWS) -> bool:
        return part in self.current().parts

    def read(self, part: str = ROWS, *, where: Column | str | None = None) -> DataFrame:
        """Read the current snapshot of a part. ``where`` may reference partition columns for partition pruning."""
        return Commit(self, self.current()).read(part, where=where)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Commit all writes in the block atomically, or none of them if the block fails.

        Read the table inside the block, so that an intervening commit by another writer raises ``ConcurrentWriteError``.
        """
        previous = self.current()
        pending = copy.deepcopy(previous)
        pending.name = self._name or previous.name
        yield Commit(self, pending)
        if pending != previous:
            if self.current().commits != previous.commits:
                raise ConcurrentWriteError(
                    f"{self.path} was changed while this job was writing to it."
                )
            pending.commits += 1
            self.storage.replace_text(self._switch, pending.to_json())
        self._publish(pending, previous)

    def replace(self, df: DataFrame) -> "Table":
        """Create or overwrite the table's data in a standalone commit."""
        with self.commit() as commit:
            commit.replace(df)
        return self

    def append(self, df: DataFrame) -> "Table":
        """Append rows in a standalone commit."""
        with self.commit() as commit:
            commit.append(df)
        return self

    def publish(self) -> None:
        """Register the table by name in a catalog or session that does not yet reflect its latest commit."""
        with self.commit():
            pass

    def obsolete_folders(self) -> list[str]:
        """Return folders no longer referenced by the table or its views. Delete them after in-flight queries finish."""
        self.publish()
        current, obsolete = self.current(), []
        for name, part in current.parts.items():
            folders = self.storage.folders_below(
                f"{self.path}/{name}", [WRITE_ID, *part.partitioning.columns]
            )
            unreferenced = sorted(set(folders) - set(part.folders()))
            removable = (
                folder
                for folder in unreferenced
                if folder < f"{WRITE_ID}={_write_prefix(current)}"
            )
            obsolete += [f"{self.path}/{name}/{folder}" for folder in removable]
        return obsolete

    def _publish(self, current: Current, previous: Current) -> None:
        if not current.name or ROWS not in current.parts:
            return
        snapshot = Commit(self, current)
        if "." not in current.name:
            snapshot.scan(ROWS).createOrReplaceTempView(current.name)
            return
        # Queries that resolved the view just before the commit still need the previous partitions.
        dataset = snapshot.registered(
            ROWS, also=previous.parts[ROWS].folders() if ROWS in previous.parts else ()
        )
        catalog.publish_table(
            self.spark,
            current.name,
            self.storage.absolute(self.path),
            dataset,
            current.parts[ROWS],
        )


def scratch_table(df: DataFrame, label: str, *, name: str | None = None) -> Table:
    """Write ``df`` to a table in scratch space. It is unpartitioned because it is short-lived and read in full."""
    return Table(
        df.sparkSession, scratch_path(df.sparkSession, label), name=name
    ).replace(df)


class Commit:
    """A table snapshot that includes a job's pending writes. Partitions are identified by their relative paths."""

    def __init__(self, table: Table, current: Current):
        self.table = table
        self.current = current

    def has(self, part: str = ROWS) -> bool:
        return part in self.current.parts

    def read(
        self,
        part: str = ROWS,
        *,
        partitions: Collection[str] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        df = self.scan(part, partitions)
        return (df if where is None else df.filter(where)).drop(
            *self.current.parts[part].partitioning.columns
        )

    def scan(self, part: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a part, including its partition columns. File listing is limited to ``partitions``, if given."""
        if not self.has(part):
            raise FileNotFoundError(
                f"No committed '{part}' in table {self.table.path}."
            )
        spark = self.table.spark
        metadata = self.current.parts[part]
        base_path = f"{self.table.path}/{part}"
        if metadata.partitioning.buckets and partitions is None:
            return spark.sql(catalog.current_rows_sql(self.registered(part), metadata))
        if globs := metadata.globs(partitions):
            reader = spark.read.schema(f"{metadata.ddl}, {WRITE_ID} string").option(
                "basePath", base_path
            )
            return reader.parquet(*(f"{base_path}/{glob}" for glob in globs)).drop(
                WRITE_ID
            )
        return spark.createDataFrame([], metadata.ddl).limit(0)

    def registered(self, part: str, also: Collection[str] = ()) -> str:
        """Register a part's dataset in the catalog and return its name."""
        location = self.table.storage.absolute(f"{self.table.path}/{part}")
        prefix = (
            self.current.name
            if "." in (self.current.name or "")
            else "default.shoplake"
        )
        return catalog.register_dataset(
            self.table.spark,
            f"{prefix}_{part}",
            location,
            self.current.parts[part],
            also,
        )

    def partitions_of(self, df: DataFrame, part: str = ROWS) -> dict[str, int]:
        """Return the number of rows in ``df`` per partition path."""
        partitioning = self.current.parts[part].partitioning
        return dict(
            partitioning.add_to(df)
            .groupBy(expr(partition_path_sql(partitioning.columns)))
            .count()
            .collect()
        )

    def append(
        self, df: DataFrame, part: str = ROWS, partitioning: Partitioning | None = None
    ) -> None:
        """Append rows. ``partitioning`` applies only if the part does not exist yet."""
        self.replace(df, part, partitioning, partitions=())

    def replace(
        self,
        df: DataFrame,
        part: str = ROWS,
        partitioning: Partitioning | None = None,
        *,
        partitions: Collection[str] | None = None,
        last_step: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite a whole part, or only the given ``partitions``, with ``df``. Rows for other partitions are appended.

        ``last_step`` runs in the write stage. Spark counts each write task once regardless of retries, so metrics
        observed there stay exact when executors are lost.
        """
        if self.has(part):
            partitioning = self.current.parts[part].partitioning
        partitioning = partitioning or (
            self.table.partitioning if part == ROWS else Partitioning()
        )
        df = partitioning.add_to(df)
        if partitioning.buckets:
            df = df.repartition(partitioning.buckets, *partitioning.keys)
        elif partitioning.columns:
            # Rebalancing avoids small files while still splitting partitions that are too large for one task.
            df = df.hint("rebalance", *partitioning.columns)
        df = last_step(df) if last_step else df

        if partitions is None or not self.has(part):
            self.current.parts[part] = TablePart(
                df.schema.toNullable().toDDL(), partitioning
            )
        else:
            df = partitioning.add_to(
                self._conformed(df.drop(*partitioning.columns), part)
            )
        writes = self.current.parts[part].writes
        write_id = f"{_write_prefix(self.current)}{uuid.uuid4().hex[:12]}"
        written_partitions = self._write(df, part, write_id)
        for partition in partitions or ():
            writes.pop(partition, None)
        for partition in written_partitions:
            writes.setdefault(partition, []).append(write_id)

    def merge(
        self,
        changes: DataFrame,
        part: str = ROWS,
        *,
        within: Collection[str] | None = None,
        broadcast: bool = True,
        advancing: bool = False,
    ) -> None:
        """Upsert rows by key, or delete them where the ``DELETED`` column of ``changes`` is true.

        ``changes`` must be unique by key. Only partitions with a changed key are rewritten. If the partitions that
        currently contain those keys are known, pass them as ``within`` to skip the lookup.
        Disable ``broadcast`` if those partitions are barely larger than ``changes``, as broadcasting keys won't help.
        Set ``advancing`` if many changes fall after the last existing partition; those are read once and skip the join.
        """
        changes = (
            changes
            if DELETED in changes.columns
            else changes.withColumn(DELETED, lit(False))
        )
        if not self.has(part):
            self.append(drop_deleted(changes), part)
            return
        partitioning = self.current.parts[part].partitioning
        if not (keys := partitioning.keys):
            raise ValueError(f"Table {self.table.path} has no keys to merge by.")
        self._conformed(drop_deleted(changes), part)
        if advancing and partitioning.follows_keys:
            changes, overlapping_changes = self._staged_apart(changes, part)
        else:
            changes = overlapping_changes = materialize(changes)
        if within is None:
            affected_df = (
                overlapping_changes
                if partitioning.follows_keys
                else filter_matching_rows(self.read(part), changes, keys)
            )
            within = self.partitions_of(affected_df, part)
        if (
            within
            or not partitioning.follows_keys
            or (advancing and not changes.isEmpty())
        ):
            target_df = self.read(part, partitions=within)
            merged_df = apply_changes(
                target_df,
                changes,
                keys,
                broadcast=broadcast,
                replacing=overlapping_changes,
            )
            self.replace(merged_df, part, partitions=within)

    def delete(self, delete_keys: DataFrame, part: str = ROWS) -> int:
        """Delete rows that match ``delete_keys`` on all of its columns, and return the number deleted.

        Only partitions with matching rows are rewritten.
        """
        if match_counts := self.partitions_of(
            filter_matching_rows(self.read(part), delete_keys, delete_keys.columns),
            part,
        ):
            remaining_df = join_null_safe(
                self.read(part, partitions=match_counts),
                delete_keys,
                delete_keys.columns,
                "left_anti",
            )
            self.replace(remaining_df, part, partitions=match_counts)
        return sum(match_counts.values())

    def compact(self) -> None:
        """Compact each partition whose data spans multiple writes."""
        for part, metadata in self.current.parts.items():
            if fragmented_partitions := [
                partition
                for partition, write_ids in metadata.writes.items()
                if len(write_ids) > 1
            ]:
                df = self.read(part, partitions=fragmented_partitions)
                df = df if metadata.partitioning.columns else df.hint("rebalance")
                self.replace(df, part, partitions=fragmented_partitions)

    def _staged_apart(
        self, changes: DataFrame, part: str
    ) -> tuple[DataFrame, DataFrame]:
        """Stage ``changes`` in scratch space and return both the full set and the subset that may replace existing rows.

        The subset contains the changes whose partition path sorts at or before the last existing one.
        """
        metadata = self.current.parts[part]
        flag_col = "_may_replace"
        columns = metadata.partitioning.columns
        may_replace = expr(partition_path_sql(columns)) <= max(
            metadata.writes, default=""
        )
        flagged_df = (
            metadata.partitioning.add_to(changes)
            .withColumn(flag_col, may_replace)
            .drop(*columns)
        )
        staged_df = materialize(flagged_df, apart_by=flag_col)
        return staged_df.drop(flag_col), staged_df.filter(flag_col).drop(flag_col)

    def _conformed(self, df: DataFrame, part: str) -> DataFrame:
        schema = self.current.parts[part].schema
        if mismatched_columns := set(schema.names) ^ set(df.columns):
            raise ValueError(
                f"The new rows and '{part}' of {self.table.path} differ in the columns {sorted(mismatched_columns)}."
            )
        return df.select(*schema.names).to(schema)

    def _write(self, df: DataFrame, part: str, write_id: str) -> list[str]:
        """Write ``df``, which must include the partition columns, and return the partition paths written."""
        metadata = self.current.parts[part]
        folder = f"{self.table.path}/{part}/{WRITE_ID}={write_id}"
        columns = list(metadata.partitioning.columns)
        if metadata.partitioning.buckets:
            df.select(*metadata.schema.names, lit(write_id), *columns).write.insertInto(
                self.registered(part)
            )
        else:
            df.write.partitionBy(*columns).parquet(folder)
        return self.table.storage.folders_below(folder, columns)


def _write_prefix(current: Current) -> str:
    """Return the write ID prefix for the next commit, so that write IDs sort by commit number."""
    return f"c{current.commits + 1:010d}_"
