"""Register tables and views in the Spark catalog so SQL clients can query them without this library.

A dataset is an external, partitioned Parquet table. The catalog cannot swap multiple partitions atomically, but it can
replace a view. Readers therefore query a view that selects the current partitions; partition pruning still applies.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from shoplake.scratch import scratch_path
from shoplake.sinks.partitioning import NULL_PARTITION, partition_path_sql
from shoplake.sinks.parts import WRITE_ID, TablePart

_PATH_PROPERTY = "shoplake.path"


def resolve_table(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return a table's qualified name and path. New tables are located under their database, created if missing."""
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        return name, f"{spark.catalog.getDatabase(database).locationUri}/{table}"
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _PATH_PROPERTY not in properties:
        raise ValueError(
            f"{name} is in the catalog, but not as a table of this library."
        )
    return name, properties[_PATH_PROPERTY]


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, and drop it and its contents on exit."""
    database = f"shoplake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {quoted(scratch_path(spark, 'database'))}"
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def qualify_sibling_name(name: str, sibling_name: str) -> str:
    """Qualify ``sibling_name`` with the database of ``name``, if it has one."""
    database, dot, _ = name.rpartition(".")
    return f"{database}{dot}{sibling_name}"


def publish_view(
    spark: SparkSession, name: str, query: str, properties: str = ""
) -> DataFrame:
    """Create or replace a view. An unqualified name creates a session-scoped temporary view."""
    if "." not in name:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    elif spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} {properties} AS {query}")
    return spark.table(name)


def publish_table(
    spark: SparkSession, name: str, path: str, dataset: str, part: TablePart
) -> None:
    """Publish the current rows of a registered dataset, including partition columns, as the view ``name``."""
    properties = f"TBLPROPERTIES ('{_PATH_PROPERTY}' = {quoted(path)})"
    publish_view(spark, name, current_rows_sql(dataset, part), properties)
    spark.sql(f"ALTER VIEW {name} SET {properties}")


def current_rows_sql(dataset: str, part: TablePart) -> str:
    columns = ", ".join(
        f"`{name}`" for name in (*part.schema.names, *part.partitioning.columns)
    )
    folders = ", ".join(map(quoted, part.folders())) or "NULL"
    return f"SELECT {columns} FROM {dataset} WHERE {partition_path_sql([WRITE_ID, *part.partitioning.columns])} IN ({folders})"


def register_dataset(
    spark: SparkSession,
    prefix: str,
    location: str,
    part: TablePart,
    retained_folders: Iterable[str] = (),
) -> str:
    """Register an external table, sync its partitions to the current folders, and return its name.

    Partitions in ``retained_folders`` are not dropped. The name includes a hash of the table definition, so
    rebuilding a table with a different schema does not affect existing readers.
    """
    keys = ", ".join(part.partitioning.keys)
    bucket_clause = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {part.partitioning.buckets} BUCKETS"
    definition = (
        f"({part.ddl}, {WRITE_ID} string) USING parquet "
        f"PARTITIONED BY ({', '.join([WRITE_ID, *part.partitioning.columns])}) "
        f"{bucket_clause if part.partitioning.buckets else ''} LOCATION {quoted(location)}"
    )
    dataset = f"{prefix}_{sha256(definition.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix.rpartition('.')[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {dataset} {definition}")
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {dataset}").collect()
    }
    if new_partitions := set(part.folders()) - existing_partitions:
        spark.sql(
            f"ALTER TABLE {dataset} ADD IF NOT EXISTS {' '.join(map(_partition_clause, new_partitions))}"
        )
    if stale_partitions := existing_partitions - {*part.folders(), *retained_folders}:
        # The table is external, so dropping partitions does not delete their files.
        spark.sql(
            f"ALTER TABLE {dataset} DROP IF EXISTS {', '.join(map(_partition_clause, stale_partitions))}"
        )
    return dataset


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    segments = (segment.split("=") for segment in folder.split("/"))
    values = (
        f"{name} = {'NULL' if value == NULL_PARTITION else quoted(value)}"
        for name, value in segments
    )
    return f"PARTITION ({', '.join(values)})"
