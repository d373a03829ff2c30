"""Check that table commits are atomic and rewrite only affected data, and that scratch data uses shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, day, lit, make_date, raise_error

from shoplake.operators.merging import DELETED
from shoplake.scratch import materialize, scratch_folder, scratch_scope
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.table import ConcurrentWriteError, Table
from tests.support import data_files, failing_commits, rows_of, corrupt_files


def make_df(
    spark: SparkSession, *rows: tuple[str | None, int | None, int]
) -> DataFrame:
    """Build a (key, time, value) DataFrame from (key, day of March 2026, value) tuples."""
    df = spark.createDataFrame(rows, "key string, day int, value int")
    return df.select(
        "key",
        make_date(lit(2026), lit(3), "day").cast("timestamp").alias("time"),
        "value",
    )


def content(df: DataFrame) -> list[tuple]:
    return rows_of(df.select("key", day("time"), "value"))


def create_small_table(spark: SparkSession, path_or_name: Path | str) -> Table:
    table = Table(spark, path_or_name, partition_by_day("day", "time", ["key"]))
    return table.replace(
        make_df(spark, ("a", 1, 10), ("b", 2, 20), ("c", 3, 30), (None, None, 40))
    )


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = create_small_table(spark, tmp_path)
    rows_before = content(table.read())
    with pytest.raises(PySparkException, match="bad row"), table.commit() as commit:
        commit.append(make_df(spark, ("x", 1, 1)), "notes")
        commit.replace(
            commit.read().withColumn("value", raise_error("bad row").cast("int"))
        )
    with failing_commits(table):
        table.replace(make_df(spark, ("x", 1, 1)))
    assert content(table.read()) == rows_before and not table.has("notes")


def test_self_overwrite_preserves_reader_snapshot(spark, tmp_path):
    table = create_small_table(spark, tmp_path)
    snapshot_df = table.read()
    table.replace(table.read().filter("key = 'a'"))
    assert content(table.read()) == [("a", 1, 10)]
    assert snapshot_df.count() == 4


def test_concurrent_write_rejects_later_commit(spark, tmp_path):
    table = create_small_table(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), table.commit() as commit:
        commit.replace(make_df(spark, ("slow", 1, 1)))
        Table(spark, table.path).replace(make_df(spark, ("quick", 1, 1)))
    assert content(table.read()) == [("quick", 1, 1)]


def test_merge_moves_and_deletes_rows_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = create_small_table(spark, tmp_path)
    untouched_files = data_files(table, "2026-03-03")
    changes_df = make_df(
        spark,
        ("a", 5, 11),
        ("b", None, 0),
        (None, 5, 41),
        ("new", 1, 50),
        ("unknown", None, 0),
    )
    with table.commit() as commit:
        commit.merge(changes_df.withColumn(DELETED, col("value") == 0))
    assert content(table.read()) == [
        (None, 5, 41),
        ("a", 5, 11),
        ("c", 3, 30),
        ("new", 1, 50),
    ]
    assert (
        len(untouched_files) == 1 and data_files(table, "2026-03-03") == untouched_files
    )
    assert not data_files(table, "2026-03-02")


def test_advancing_merge_handles_earlier_later_and_null_partitions(spark, tmp_path):
    def merge_and_read(*rows: tuple) -> list[tuple]:
        with table.commit() as commit:
            commit.merge(
                make_df(spark, *rows).withColumn(DELETED, col("value") == 0),
                advancing=True,
            )
        return content(table.read())

    table = Table(spark, tmp_path, partition_by_day("day", "time", ["key", "time"]))
    assert merge_and_read() == []
    assert merge_and_read(("a", 2, 1), (None, 2, 1)) == [(None, 2, 1), ("a", 2, 1)]
    expected = [(None, 2, 2), ("a", 1, 2), ("a", 3, 2)]
    assert merge_and_read(*expected, ("a", 2, 0), ("unknown", 4, 0)) == expected
    commit_count = table.current().commits
    assert merge_and_read() == expected and table.current().commits == commit_count
    for value in (3, 4):
        assert merge_and_read(("b", None, value)) == [*expected, ("b", None, value)]


def test_delete_returns_row_count_without_rewriting_other_partitions(spark, tmp_path):
    table = create_small_table(spark, tmp_path).append(make_df(spark, ("a", 2, 21)))
    untouched_files = data_files(table, "2026-03-03")
    with table.commit() as commit:
        assert (
            commit.delete(
                spark.createDataFrame(
                    [("a",), ("a",), (None,), ("unknown",)], "key string"
                )
            )
            == 3
        )
    assert (
        content(table.read()) == [("b", 2, 20), ("c", 3, 30)]
        and data_files(table, "2026-03-03") == untouched_files
    )


def test_compaction_preserves_rows_and_reports_obsolete_folders(spark, tmp_path):
    table = create_small_table(spark, tmp_path)
    table.append(make_df(spark, ("d", 1, 1))).append(make_df(spark, ("e", 1, 2)))
    rows_before = content(table.read())
    small_files = data_files(table, "2026-03-01")
    with table.commit() as commit:
        commit.compact()
        assert table.obsolete_folders() == []
    assert content(table.read()) == rows_before
    assert (len(small_files), len(data_files(table, "2026-03-01"))) == (3, 1)
    obsolete_dirs = {f"file://{folder}" for folder in table.obsolete_folders()}
    assert obsolete_dirs == {path.rpartition("/")[0] for path in small_files}


def test_schema_mismatch_is_rejected(spark, tmp_path):
    table = create_small_table(spark, tmp_path)
    wider_df = make_df(spark, ("a", 1, 1)).withColumn("note", lit("new"))
    with pytest.raises(ValueError, match="note"):
        table.append(wider_df)
    with pytest.raises(ValueError, match="note"), table.commit() as commit:
        commit.merge(wider_df)


def test_missing_table_raises_and_empty_table_keeps_schema(spark, tmp_path):
    table = create_small_table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/missing").read()
    assert table.replace(make_df(spark)).read().columns == ["key", "time", "value"]


def test_catalog_table_exposes_only_successful_commits_to_other_sessions(spark):
    table = create_small_table(spark, "followed.things")
    other_spark = spark.newSession()
    assert content(other_spark.table("followed.things")) == content(table.read())
    with Table(spark, table.path).commit() as commit:
        commit.merge(make_df(spark, ("a", 9, 99), (None, None, 41)))
    with failing_commits(table):
        table.replace(make_df(spark))
    assert content(other_spark.table("followed.things")) == [
        (None, None, 41),
        ("a", 9, 99),
        ("b", 2, 20),
        ("c", 3, 30),
    ]

    Table(spark, "followed.things").replace(
        make_df(spark, ("x", 1, 1)).withColumn("note", lit("new"))
    )
    obsolete_dirs = [
        Path(folder.removeprefix("file:")) for folder in table.obsolete_folders()
    ]
    corrupt_files(
        {str(path) for folder in obsolete_dirs for path in folder.glob("part*")}
    )
    assert rows_of(other_spark.sql("SELECT key, note FROM followed.things")) == [
        ("x", "new")
    ]
    assert (
        table.replace(make_df(spark)) and other_spark.table("followed.things").isEmpty()
    )


def test_day_filter_prunes_partitions(spark):
    table = create_small_table(spark, "pruned.things")
    corrupt_files(data_files(table) - data_files(table, "2026-03-02"))
    for df in (
        spark.table("pruned.things").filter("day = '2026-03-02'"),
        table.read(where="day = '2026-03-02'"),
    ):
        assert content(df) == [("b", 2, 20)]


def test_conflicting_catalog_name_is_rejected(spark):
    spark.sql("CREATE VIEW default.not_ours AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="not_ours"):
        Table(spark, "not_ours")


def test_commit_works_on_non_default_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./mounted", tmp_path.as_uri()
    )
    table = create_small_table(spark, "viewfs://tables/mounted/table").append(
        make_df(spark, ("d", 4, 40))
    )
    assert table.read().count() == Table(spark, f"{tmp_path}/table").read().count() == 5


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_data(
    spark, tmp_path
):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_dir = scratch_folder(spark, "kept")
    with scratch_scope():
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )
    assert list(tmp_path.iterdir()) == [Path(retained_dir)]


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_spark, "stage")
