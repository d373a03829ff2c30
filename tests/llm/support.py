"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.llm.corpus import SCHEMAS

# Column names that collide with the operators' intermediate or output columns, or that need quoting.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "_copies",
    "_rank",
    "_record",
    "_place",
    "size",
    "count",
    "row",
    "rank",
    "a.b",
    "`",
)


def generate_text(seed: object, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def as_arrow(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, name_or_ddl: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame and lower the session's Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    return spark.createDataFrame(
        as_arrow(SCHEMAS.get(name_or_ddl, name_or_ddl), rows)
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [lit(name).alias(name) for name in CLASHING_COLUMNS]
    return df.select("*", *extra_cols, create_map(lit("a"), lit(1)).alias("tags"))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate ids and rows, and extreme ids."""
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n ", "en", "a", 4),
        (4, "one", "en", None, 3),
        (None, "a text without an id, ünïcode 🙂 and \x00", "de", "b", None),
        (5, generate_text("first of two", 40), "en", "b", 1),
        (5, generate_text("second of two", 40), "en", "b", 1),
        *3 * [(6, generate_text("repeated", 60), "en", "c", 1)],
        (-(2**63), generate_text("long", 60_000), "en", "c", 1),
        (2**63 - 1, "x" * 150_000, "en", "a", 1),
    ]


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write each corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            as_arrow(ddl, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_corpus_table(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def query_corpus(corpus_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def label_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def runs_python(spark: SparkSession, job) -> bool:
    """Run ``job`` and return whether any of its physical plans contains a Python operator."""
    description = f"watched {random.random()}"
    spark.sparkContext.setJobDescription(description)
    try:
        job()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    job_runs = [
        run
        for run in map(executions.apply, range(executions.size()))
        if run.description() == description
    ]
    assert job_runs
    return any(
        op in run.physicalPlanDescription()
        for run in job_runs
        for op in ("Python", "InArrow", "Pandas")
    )
