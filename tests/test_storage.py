from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, floor, raise_error, when
from pyspark.sql.types import StructType

from depotcast.errors import MissingOutputError, PlanningError
from depotcast.session import run_concurrently
from depotcast.sources import versioned, workspace
from depotcast.sources.csv_files import write_csv
from depotcast.sources.journal import Journal
from depotcast.sources.tables import read_table
from depotcast.sources.workspace import (
    OutputFolder,
    get_application_folder,
    materialize,
)
from tests.builders import create_dataframe
from tests.comparison import assert_rows, count_written_rows

SCHEMA_DDL = "k int, v string"


def open_table(spark, path, key=("k",)):
    folder = OutputFolder(spark, str(path))
    partition_expr = floor(col("k") / 10)
    return versioned.VersionedTable(
        folder, StructType.fromDDL(SCHEMA_DDL), partition_expr, key
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with workspace.scratch_scope(spark):
        inner_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        files = [
            Path(file.removeprefix("file://"))
            for df in inner_dfs
            for file in df.inputFiles()
        ]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert outer_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(PlanningError, match="spark.checkpoint.dir"):
        get_application_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_location.parquet"):
        read_table(spark, str(tmp_path), "dim_location")
    with pytest.raises(MissingOutputError, match="absent"):
        OutputFolder(spark, str(tmp_path)).load(
            "absent", StructType.fromDDL(SCHEMA_DDL)
        )


@pytest.mark.parametrize("target", ["notes", "notes/plan.txt"])
def test_writes_do_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/plan.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path)).save(target, spark.range(1))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes/plan.txt").read_text() == "keep me"


def test_journal_ignores_partial_entries_and_rejects_stale_writer(spark, tmp_path):
    (tmp_path / "0000000001.json.abc.pending").write_text('{"cut')
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    assert first_writer.latest() is None
    first_writer.append({"n": 1})
    with pytest.raises(FileExistsError):
        second_writer.append({"n": 2})
    assert second_writer.latest() == {"n": 1}


def test_reopened_journal_returns_latest_entry(spark, tmp_path):
    for number in range(20):
        Journal(spark, str(tmp_path)).append({"n": number})
        assert Journal(spark, str(tmp_path)).latest() == {"n": number}


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert_rows(table.read(), [])
    original = [(1, "a"), (2, "b"), (11, "c"), (21, "d")]
    table.replace(create_dataframe(spark, SCHEMA_DDL, original))
    snapshot_df = table.read()
    unchanged_files = table.read(["1"]).inputFiles()

    deleted_keys_df = create_dataframe(spark, "k int", [(21,), (41,)])
    table.upsert(
        create_dataframe(spark, SCHEMA_DDL, [(2, "B"), (31, "e")]), deleted_keys_df
    )
    assert_rows(
        open_table(spark, tmp_path).read(), [(1, "a"), (2, "B"), (11, "c"), (31, "e")]
    )
    assert table.read(["1"]).inputFiles() == unchanged_files
    assert_rows(snapshot_df, original)
    assert (count_written_rows(tmp_path), table.unused_folders()) == (
        len(original) + 3,
        [],
    )


def test_last_write_wins_before_and_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_APPENDS", 4)
    table, expected = open_table(spark, tmp_path), {}
    batches = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({1: "d"}, [2]),
        ({1: None, 2: "e"}, [3]),
        ({}, [2]),
    ]
    for upserts, deleted_keys in [*batches, ({3: "f"}, [1])]:
        table.upsert(
            create_dataframe(spark, SCHEMA_DDL, upserts.items()),
            create_dataframe(spark, "k int", zip(deleted_keys)),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert_rows(table.read(), expected.items())
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (1, 4)


@pytest.mark.parametrize("wanted", [2, 300])
def test_key_lookup_handles_small_and_large_key_sets(spark, tmp_path, wanted):
    table = open_table(spark, tmp_path)
    table.replace(create_dataframe(spark, SCHEMA_DDL, [(-1, "a"), (0, "b"), (1, "c")]))
    assert_rows(
        table.matching(create_dataframe(spark, "k int", zip(range(wanted)))),
        [(0, "b"), (1, "c")],
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.replace(create_dataframe(spark, SCHEMA_DDL, [(1, "a"), (11, "b")]))
    failing_expr = when(col("k") > 10, raise_error("lost")).otherwise("changed")
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().withColumn("v", failing_expr))
    assert_rows(open_table(spark, tmp_path).read(), [(1, "a"), (11, "b")])


def test_appends_are_compacted_and_record_batch_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_APPENDS", 2)
    table = open_table(spark, tmp_path, key=())
    for batch_id in range(3):
        assert not table.has_batch(batch_id)
        table.append(create_dataframe(spark, SCHEMA_DDL, [(batch_id, "x")]), batch_id)
        assert table.has_batch(batch_id)
    assert_rows(table.read(), [(0, "x"), (1, "x"), (2, "x")])
    assert len(table.read().inputFiles()) == 1
