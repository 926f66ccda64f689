"""Test atomic table commits and scratch storage in the cluster's shared directory."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tallyhouse.session import run_concurrently, default_settings
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.table import MissingTableError, Table
from tests.support import rows_of


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_declare_creates_empty_table_and_is_idempotent(spark, table):
    table.declare("id bigint")
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)
    table.append(spark.range(2))
    table.declare("id bigint")
    table.append(spark.range(1))
    assert rows_of(table.read()) == [(0,), (0,), (1,)]


def test_reads_use_snapshot_isolation(spark, table):
    table.replace(spark.range(3), run_date="first")
    snapshot_df = table.read()
    Table(spark, table.folder).replace(spark.range(5), run_date="second")
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    assert [(v.rows, v.notes["run_date"]) for v in table.history()] == [
        (3, "first"),
        (5, "second"),
    ]
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    numbers_df = spark.range(0, 100, numPartitions=4)
    failing_df = numbers_df.selectExpr("if(id < 99, id, raise_error('x')) AS id")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert Table(spark, table.folder).read().count() == 3


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    df = spark.range(0, 100, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert table.replace(df).rows == 100
    assert rows_of(table.read()) == [(number,) for number in range(100)]


def test_discard_rejects_folders_created_by_another_run(spark, table):
    table.replace(spark.range(3))
    (folder,) = table.current_folders()
    with pytest.raises(PermissionError):
        Table(spark, table.folder).files.discard(folder)
    assert table.read().count() == 3


def test_publish_rejects_stale_base_version(spark, table):
    base_version = table.replace(spark.range(3))
    Table(spark, table.folder).replace(spark.range(5))
    with pytest.raises(FileExistsError):
        table.publish(base_version.schema, base_version.parts, {}, base_version)
    assert table.read().count() == 5


@pytest.mark.parametrize("versions", [1, 2, 7, 8, 21])
def test_new_reader_finds_latest_version(spark, table, versions):
    for number in range(versions):
        table.publish(spark.range(0).schema, [], {"number": number + 1})
    assert Table(spark, table.folder).current().notes == {"number": versions}


def test_writer_deletes_only_own_unused_parts_after_grace_period(spark, table):
    (other_run_part,) = Table(spark, table.folder).replace(spark.range(1)).parts
    table.replace(spark.range(2))
    table.replace(spark.range(3))

    table.discard_own_leftovers(unused_for=timedelta(hours=1))
    assert len(table.unused_folders()) == 2
    table.discard_own_leftovers()
    assert table.unused_folders() == [table.part_folder(other_run_part)]
    assert table.read().count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


@pytest.mark.parametrize("name", ["a b", "100%", "run#2", "why?", "données", "day=1"])
def test_arrow_uri_round_trips_paths_with_special_characters(spark, tmp_path, name):
    folder = str(tmp_path / name)
    assert (
        ArrowFileSystem.from_uri(FileSystem(spark, folder).arrow_uri(folder))[1]
        == folder
    )


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: 3, unset_key: 3}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_jobs_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(1 / n), range(30))
    assert len(results) == 29
