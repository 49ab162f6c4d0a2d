"""Tests for intermediate tables, which must be written to storage that survives executor loss."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from countercheck import files
from countercheck.scale import scratch
from countercheck.session import get_shared_dir


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_create_temp_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_directory(spark, str(tmp_path))


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(source_path := str(tmp_path / "given"))
    materialized_df = scratch.materialize(spark.read.parquet(source_path))
    paths = [Path(urlparse(path).path) for path in materialized_df.inputFiles()]
    scratch.release(materialized_df, spark.read.parquet(source_path))
    assert not any(path.exists() for path in paths)
    assert spark.read.parquet(source_path).count() == 3


def test_shuffle_files_can_be_cleaned_up_after_materialize(spark):
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
    materialized_df = scratch.materialize(spark.range(100).repartition(2))
    deadline = time.monotonic() + 60
    while (
        map_output_tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline
    ):
        scratch.clean_up_shuffle_files(spark)
        time.sleep(0.5)
    assert not map_output_tracker.containsShuffle(shuffle_id)
    assert materialized_df.count() == 100


def test_remove_temp_directory_rejects_unmanaged_path(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_temp_directory(spark, str(tmp_path))


def test_text_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "note")
    assert files.read_text_file(spark, path) is None
    files.write_text_file(spark, path, "März")
    assert files.read_text_file(spark, path) == "März"
