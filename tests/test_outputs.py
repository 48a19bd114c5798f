"""Tests for read consistency of output tables after reruns, replays and interruptions."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.sources import files
from permitloom.sources.outputs import Outputs, materialize, run_concurrently
from permitloom.streaming.runner import sum_by_key
from tests.helpers import configured, collect_sorted_rows


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path)


def test_replace_supersedes_rows_and_append_adds_rows(spark, outputs):
    table = outputs.table("numbers")
    assert not table.exists()
    table.append(spark.range(100))
    table.replace(spark.range(2))
    assert ids(table.append(spark.range(5, 6))) == [5]
    assert ids(outputs.table("numbers").read()) == [0, 1, 5]
    assert ids(spark.read.parquet(*table.folders())) == [0, 1, 5]
    assert ids(table.read(before=2)) == [0, 1]


def test_replayed_step_replaces_previous_write(spark, outputs):
    table = outputs.table("numbers")
    for step, start in [(0, 0), (1, 10), (1, 20)]:
        table.append(spark.range(start, start + 1), step)
    assert ids(table.read()) == [0, 20]
    assert table.next_step() == 2


def test_failed_write_leaves_table_unchanged(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()))
    assert ids(table.read()) == [0, 1]
    table.replace(spark.range(3))
    assert ids(table.read()) == [0, 1, 2]


def test_write_never_deletes_existing_files(spark, outputs, tmp_path):
    outputs.write("numbers", spark.range(2))
    (tmp_path / "numbers" / "notes.txt").write_text("kept by hand")
    paths_before = set(tmp_path.rglob("*"))
    outputs.write("numbers", spark.range(3))
    assert paths_before < set(tmp_path.rglob("*"))


def test_read_unions_partitioned_steps(spark, outputs):
    table = outputs.table("numbers", partition_by=["kind"])
    kind = F.when(F.col("id") < 1, "low").otherwise("high")
    for end in (2, 0, 1):
        table.append(spark.range(end).withColumn("kind", kind))
    assert collect_sorted_rows(outputs.table("numbers").read()) == [
        (0, "low"),
        (0, "low"),
        (1, "high"),
    ]


def test_empty_partitioned_table_preserves_schema(spark, outputs):
    empty_df = spark.range(0).withColumn("kind", F.lit("none"))
    outputs.write("numbers", empty_df, partition_by=["kind"])
    stored_df = outputs.table("numbers").read()
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_small_merges_are_stored_as_deltas_until_compaction(
    spark, outputs, as_if_large
):
    def make_increments(num_keys):
        keys_df = spark.range(0, num_keys, 1, 1).select(F.xxhash64("id").alias("key"))
        return materialize(keys_df.withColumn("total", F.lit(1).cast("bigint")))

    table = outputs.merged_table("totals", lambda df: sum_by_key(df, ["key"]))
    table.merge(make_increments(50_000))
    [base_dir] = table.folders()
    table.merge(make_increments(2), step=1)
    table.merge(make_increments(2), step=1)
    assert table.folders()[:-1] == [base_dir]
    assert collect_sorted_rows(table.read().groupBy("total").count()) == [
        (1, 49_998),
        (2, 2),
    ]
    table.merge(make_increments(50_000))
    assert len(table.folders()) == 1
    assert collect_sorted_rows(table.read().groupBy("total").count()) == [
        (2, 49_998),
        (3, 2),
    ]


def test_repeated_small_merges_do_not_rewrite_large_base(spark, outputs, as_if_large):
    table = outputs.merged_table("numbers", lambda df: df.coalesce(1))
    table.MAX_PENDING_PARTS = 3
    table.merge(spark.range(200_000).select(F.xxhash64("id").alias("id")))
    [base_dir] = table.folders()
    for step in [1, 2, 3, 4, 4, 5, 6, 7, 8]:
        table.merge(spark.range(step, step + 1), step)
        assert table.folders()[0] == base_dir and len(table.folders()) <= 4
    assert ids(table.read().filter("id between 0 and 9")) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_manifest_lookup_scales_sublinearly_with_commit_count(
    spark, outputs, monkeypatch
):
    table = outputs.table("numbers")
    exists_calls = []
    original_exists = files.exists
    table.append(spark.range(1))
    [manifest] = Path(table.path).glob("_live/*.json")
    for version in range(1, 5000):
        shutil.copy(manifest, manifest.with_stem(f"{version:06d}"))
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "list_names")
    assert len(table.folders()) == 1 and len(exists_calls) < 30


def test_writes_are_visible_only_after_commit_table_is_updated(spark, outputs):
    data_table = outputs.table("rows", committed_by="done")
    commit_table = outputs.table("done")
    data_table.append(spark.range(9))
    assert not outputs.table("rows").exists()
    data_table.append(spark.range(1))
    commit_table.append(spark.range(1))
    data_table.append(spark.range(5, 7))
    assert ids(outputs.table("rows").read()) == [0]
    commit_table.append(spark.range(1))
    assert (
        ids(outputs.table("rows").read()) == [0, 5, 6] and data_table.has_only_grown()
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {settings.CHECKPOINT_DIR: str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert ids(materialized_df) == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=settings.CHECKPOINT_DIR):
        settings.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_default_output_dir_is_unique_per_run(spark):
    first_dir = Path(Outputs(spark).folder)
    second_dir = Path(Outputs(spark).folder)
    assert first_dir != second_dir and first_dir.parent == second_dir.parent
