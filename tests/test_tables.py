"""Tests for table storage and shared work folders."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, inline, lit, raise_error, struct

from loanbook.sources.commits import PART, CommitLog, ConcurrentWriteError
from loanbook.sources.folders import materialize, new_work_path, temporary_work_folder
from loanbook.sources.schemas import DATE, LONG, TEXT, columns
from loanbook.sources.tables import DatePartitionedTable, KeyedTable, Table
from tests.helpers import collect_tuples

SCHEMA = columns(key=LONG, value=TEXT)


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        structs = (
            struct(lit(key).cast(LONG), lit(value).cast(TEXT)) for key, value in pairs
        )
        return spark.range(1).select(inline(array(*structs))).toDF(*SCHEMA.names)

    return make_df


def with_write_failure(df):
    return df.withColumn("value", raise_error(lit("stopped midway")).cast("string"))


def test_unwritten_table_reads_as_empty_only_with_schema(spark, output):
    assert Table(spark, output, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_failed_write_preserves_existing_data(spark, output, rows):
    table = KeyedTable(spark, output, SCHEMA, key=("key",))
    table.replace(rows((1, "old")))
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException, match="stopped midway"):
            write(with_write_failure(rows((1, "new"))))
        assert collect_tuples(table.read()) == [(1, "old")]
    assert (
        collect_tuples(table.replace(rows((2, "new"))))
        == collect_tuples(table.read())
        == [(2, "new")]
    )


def test_concurrent_writer_that_commits_last_fails(spark, output, rows):
    table = Table(spark, output)
    with pytest.raises(ConcurrentWriteError), table.log.writing(PART, "slow"):
        table.append(rows((1, "a")), "quick")
    assert table.batch_names() == ["quick"]


def test_named_batch_is_computed_and_written_once(spark, output, rows):
    table = Table(spark, output)
    table.append(rows((1, "a")), "first")
    snapshot_df = table.read()
    assert collect_tuples(
        table.append(with_write_failure(rows((1, "b"))), "first")
    ) == [(1, "a")]
    table.append(rows((1, "c")), "June 15: 50% of a/b [2]")
    assert collect_tuples(table.read()) == [(1, "a"), (1, "c")]
    assert collect_tuples(table.read_batches(["June 15: 50% of a/b [2]"])) == [(1, "c")]
    assert collect_tuples(snapshot_df) == [(1, "a")]


def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, output, rows
):
    table = KeyedTable(spark, output, SCHEMA, key=("key",), compact_after=2)
    table.upsert(rows((1, "a"), (1, "b"), (2, "a"), (None, "a")), "first")
    table.upsert(rows((1, None), (None, "b"), (3, "a")))
    assert collect_tuples(table.read()) == [(None, "b"), (1, None), (2, "a"), (3, "a")]
    assert table.log.superseded() == []

    table.upsert(rows((3, "b")))
    table.upsert(rows((2, "b")))
    table.upsert(rows((1, "repeated")), "first")
    assert collect_tuples(table.read()) == [(None, "b"), (1, None), (2, "b"), (3, "b")]
    assert len(table.log.superseded()) == 3


def test_temporary_work_folder_uses_checkpoint_dir_and_is_cleaned_up(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with temporary_work_folder(spark, "test") as folder:
        assert folder.startswith(checkpoint_dir)
        assert collect_tuples(materialize(rows((1, "a")), folder)) == [(1, "a")]
    assert not Path(folder).exists()


def test_work_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        new_work_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_date_partitioned_table_ignores_uncommitted_write(spark, output, monkeypatch):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 2)
    table = DatePartitionedTable(spark, output, columns(day=DATE, key=LONG), "day")
    df = spark.createDataFrame([(first_date, 1), (second_date, 2)], table.schema)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "_mark", lambda log, commit: 1 / 0)
        table.append(df, "batch")
    assert collect_tuples(table.read()) == []
    table.append(df, "batch")
    table.append(df, "batch")
    assert collect_tuples(table.read()) == [(first_date, 1), (second_date, 2)]
    assert collect_tuples(table.read([second_date, date(2030, 1, 1)])) == [
        (second_date, 2)
    ]


def test_append_each_lists_commit_log_only_twice(spark, output, monkeypatch):
    table = Table(spark, output)
    history_calls = []
    original_history = CommitLog.history
    monkeypatch.setattr(
        CommitLog,
        "history",
        lambda log: history_calls.append(log) or original_history(log),
    )
    table.append_each(
        (f"wave_{batch_index}", spark.range(1)) for batch_index in range(5)
    )
    assert len(history_calls) == 2
    assert table.read().count() == 5
