"""Tests for writing, overwriting and resuming the ten result folders and the published table."""

import itertools
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from countercheck import rules
from countercheck.jobs.publish import publish_banded_table
from countercheck.jobs.reconcile import RunConfig, write_results
from countercheck.operators.reconciliation import Reconciliation
from countercheck.sinks.result_folders import ResultFolders, UnfinishedRunError
from tests.support import assert_rows_equal, make_df

BASELINE = [(None, "big", "9000"), ("d", "small", "100"), ("d", "lost", "1")]
CANDIDATE = [("d", "big", "4500"), ("d", "small", "50")]


def compare(spark, baseline=BASELINE, candidate=CANDIDATE) -> Reconciliation:
    return Reconciliation(
        make_df(spark, "kpi_baseline", baseline),
        make_df(spark, "kpi_candidate", candidate),
        make_df(spark, "report_kpis", [("big",), ("lost",)]),
    )


def lines(folder: Path) -> list[str]:
    return sorted(
        line for file in folder.glob("*.csv") for line in file.read_text().splitlines()
    )


def test_single_file_mode_writes_one_headerless_csv_per_folder(spark, tmp_path):
    write_results(
        spark, partial(compare, spark), RunConfig(str(tmp_path), single_file=True)
    )
    file_counts = {
        folder.name: len(list(folder.glob("*.csv"))) for folder in tmp_path.iterdir()
    }
    assert file_counts == dict.fromkeys(rules.RESULT_FOLDERS, 1)
    assert lines(tmp_path / "critical_dev_greaterthan_5") == [
        ",big,9000,4500,50.0,Critical,4500.0"
    ]
    assert lines(tmp_path / "optional_dev_greaterthan5") == [
        "d,small,100,50,50.0,Optional,50.0"
    ]
    assert lines(tmp_path / "critical_absent") == [
        "d,lost,1,Not Present in 2.0,not determined,Critical,not determined"
    ]


def test_new_run_overwrites_output_and_special_characters_round_trip(spark, tmp_path):
    chars = ["", "é", ",", '"', "\\", " ", "\n", "\r", "#"]
    values = {
        "".join(combination) for combination in itertools.product(chars, repeat=4)
    } - {""}
    special_char_rows = [(value, value, value) for value in values]
    write_results(spark, partial(compare, spark), RunConfig(str(tmp_path)))
    write_results(
        spark, partial(compare, spark, special_char_rows), RunConfig(str(tmp_path))
    )
    results_df = ResultFolders(spark, str(tmp_path)).read()
    assert_rows_equal(results_df.select("kpi_date", "kpi", "fact1"), special_char_rows)


def test_restart_rewrites_only_unfinished_folders(spark, tmp_path):
    def fail_on_recompute() -> Reconciliation:
        raise AssertionError("the stored comparison should have been used")

    first_config = RunConfig(str(tmp_path), run_id="march")
    second_config = replace(first_config, ignore=1000)
    write_results(spark, partial(compare, spark), first_config)
    write_results(spark, fail_on_recompute, second_config, folders=["critical_present"])
    completed_files = set((tmp_path / "critical_present").iterdir())
    (tmp_path / "optional_present" / "part-half-written.csv").write_text("d,sma")
    results = ResultFolders(spark, str(tmp_path))
    with pytest.raises(UnfinishedRunError):
        results.read()

    write_results(spark, fail_on_recompute, second_config)
    assert set((tmp_path / "critical_present").iterdir()) == completed_files
    expected_counts = dict.fromkeys(rules.RESULT_FOLDERS, 0)
    expected_counts |= {
        "critical_absent": 1,
        "critical_present": 1,
        "optional_present": 1,
    }
    expected_counts |= {"critical_dev_greaterthan_5": 1}
    assert_rows_equal(results.record_counts(), expected_counts.items())


def test_publish_drops_stale_band_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    publish_banded_table(compare(session).pairs(), str(tmp_path))
    corrected = compare(session, candidate=[("d", "big", "9000")])
    assert_rows_equal(
        publish_banded_table(corrected.pairs(), str(tmp_path)),
        [("Critical", "ok", 1, 1, 0)],
    )
    assert [partition.name for partition in tmp_path.glob("pairs/status=*/band=*")] == [
        "band=ok"
    ]
