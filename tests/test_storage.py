"""Tests for schema validation, stored tables and working directories."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleettally.session import get_checkpoint_dir, new_work_dir
from fleettally.sources import commits, stored
from fleettally.sources.commits import CommitLog
from fleettally.sources.stored import KeyedTable, StoredTable, read_table, save_table
from fleettally.sources.tables import METRIC_SAMPLES, SchemaMismatchError
from tests.builders import make_df, sample
from tests.compare import assert_rows_equal

SCHEMA = "on date, key string, value int"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "a table", SCHEMA, {"day": F.col("on")})


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, tmp_path, SCHEMA, ["on", "key"], {"day": F.col("on")})


def test_load_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    samples_df = make_df(spark, "metric_samples", [sample("m", "c")])
    samples_df.drop("ts").withColumn("value", F.lit("1")).write.parquet(
        METRIC_SAMPLES.path(tmp_path)
    )
    with pytest.raises(SchemaMismatchError, match="ts is missing.*value is string"):
        METRIC_SAMPLES.load(spark, tmp_path)


def test_append_and_overwrite_partitions(table, batch):
    assert_rows_equal(table.read(), [])
    table.append(batch((MONDAY, "a", 1), (TUESDAY, "b", 2)), {"done": 1})
    table.append(batch((MONDAY, "a", 1)))
    snapshot_df = table.read(["day=2024-01-01"])
    table.replace(batch((MONDAY, "c", 3)))
    assert_rows_equal(table.read(), [(MONDAY, "c", 3), (TUESDAY, "b", 2)])
    assert_rows_equal(snapshot_df, [(MONDAY, "a", 1)] * 2)
    table.replace(batch(), ["day=2024-01-02"])
    assert table.partitions() == ["day=2024-01-01"]
    assert table.progress() == {"done": 1}


def test_failed_write_leaves_rows_and_progress_unchanged(table, batch):
    table.append(batch((MONDAY, "a", 1)), {"done": 1})
    failing_df = batch((MONDAY, "a", 2)).withColumn(
        "key", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, progress={"done": 2})
    assert_rows_equal(table.read(), [(MONDAY, "a", 1)])
    assert table.progress() == {"done": 1}


def test_append_rejects_missing_column(table, batch):
    with pytest.raises(ValueError, match="lack value"):
        table.append(batch().drop("value"))


def test_upsert_keeps_latest_write_per_key(spark, tmp_path, keyed, batch):
    keyed.upsert(batch((MONDAY, "a", 1), (MONDAY, None, 2), (TUESDAY, "gone", 3)))
    changes_df = batch((MONDAY, None, None), (TUESDAY, "gone", 3), (TUESDAY, "new", 4))
    keyed.upsert(changes_df.withColumn("deleted", F.col("key") == "gone"))
    expected = [(MONDAY, "a", 1), (MONDAY, None, None), (TUESDAY, "new", 4)]
    assert_rows_equal(keyed.read(), expected)
    assert_rows_equal(read_table(spark, tmp_path), expected)


def test_compaction_preserves_rows_and_marks_old_directories_obsolete(
    keyed, batch, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    for value in range(4):
        keyed.upsert(
            batch((MONDAY, "a", value), (MONDAY, f"only {value}", value)),
            {"done": value},
        )
    assert keyed.obsolete_folders()
    for folder in keyed.obsolete_folders():
        shutil.rmtree(folder)
    assert_rows_equal(
        keyed.read(), [(MONDAY, "a", 3), *[(MONDAY, f"only {n}", n) for n in range(4)]]
    )
    assert_rows_equal(keyed.last_write()[0], [(MONDAY, "a", 3), (MONDAY, "only 3", 3)])


def test_save_table_overwrites_all_partitions(spark, tmp_path, batch):
    save_table(batch((MONDAY, "a", 1)), tmp_path, {"key": F.col("key")})
    edge_case_rows = [
        (TUESDAY, key, 2) for key in ["a:b/c", "*", "{x,y}", "50%", "007", "a b"]
    ]
    save_table(batch(*edge_case_rows), tmp_path, {"key": F.col("key")})
    assert_rows_equal(read_table(spark, tmp_path), edge_case_rows)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path / "nothing")


def test_random_partition_value_is_not_inferred_as_numeric(
    spark, tmp_path, batch, monkeypatch
):
    numeric_uuid_stub = SimpleNamespace(
        uuid4=lambda: SimpleNamespace(hex="4170000000e2")
    )
    monkeypatch.setattr(commits, "uuid", numeric_uuid_stub)
    save_table(batch((MONDAY, "a", 1)), tmp_path)
    assert dict(spark.read.parquet(str(tmp_path)).dtypes)["commit_try"] == "string"


def test_concurrent_writers_cannot_publish_same_commit(spark, tmp_path):
    first_log = CommitLog(spark, tmp_path)
    second_log = CommitLog(spark, tmp_path)
    commit_number, _ = second_log.begin()
    first_log.publish(first_log.begin()[0], {"by": "first"})
    with pytest.raises(FileExistsError):
        second_log.publish(commit_number, {"by": "second"})
    assert second_log.state() == {"by": "first"}


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_work_dir(spark, "job").startswith(get_checkpoint_dir(spark))
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_non_local_master_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
