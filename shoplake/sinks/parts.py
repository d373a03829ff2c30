"""Metadata for a table's Parquet datasets, and the manifest that lists their current folders."""

import json
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

from shoplake.sinks.partitioning import Partitioning

WRITE_ID = "write_id"
"""The top-level partition column of every dataset. Each write gets a unique value, so nothing is overwritten."""


@dataclass
class TablePart:
    """Metadata for a partitioned Parquet dataset in Spark's native layout."""

    ddl: str
    """The schema as DDL: data columns followed by partition columns."""
    partitioning: Partitioning
    writes: dict[str, list[str]] = field(default_factory=dict)
    """Maps each partition path to the IDs of the writes that contain its current rows."""

    @property
    def schema(self) -> StructType:
        """The schema, excluding partition columns."""
        return StructType(
            [
                column
                for column in StructType.fromDDL(self.ddl)
                if column.name not in self.partitioning.columns
            ]
        )

    def folders(self) -> list[str]:
        return [
            f"{WRITE_ID}={write_id}/{path}".rstrip("/")
            for path, write_ids in self.writes.items()
            for write_id in write_ids
        ]

    def globs(self, partitions: Collection[str] | None) -> list[str]:
        """Return one glob per write for ``partitions`` (all if ``None``). Spark resolves each with a single listing."""
        paths_by_write = defaultdict(list)
        for path in (
            self.writes if partitions is None else self.writes.keys() & set(partitions)
        ):
            for write_id in self.writes[path]:
                paths_by_write[write_id].append(path)
        return [
            f"{WRITE_ID}={write_id}" + (f"/{{{','.join(paths)}}}" if any(paths) else "")
            for write_id, paths in paths_by_write.items()
        ]


@dataclass
class Current:
    """The manifest of a table's current state. Replacing the manifest file makes a commit visible atomically."""

    commits: int = 0
    name: str | None = None
    parts: dict[str, TablePart] = field(default_factory=dict)
    last_batch: int = -1
    """The ID of the last streaming micro-batch applied to the table."""

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Current":
        manifest = json.loads(text)
        parts = {
            name: TablePart(
                part["ddl"], Partitioning(**part["partitioning"]), part["writes"]
            )
            for name, part in manifest.pop("parts").items()
        }
        return cls(parts=parts, **manifest)
