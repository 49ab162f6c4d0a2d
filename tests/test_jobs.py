"""Tests for batch jobs that maintain tables: quarantining, idempotency and failure recovery."""

import datetime
from pathlib import Path

import pytest

from countercheck.jobs import feeds
from countercheck.jobs.build_log import BuildLog
from countercheck.jobs.cutover import publish_history
from countercheck.jobs.restate import apply_restatements
from countercheck.jobs.scorecard import Scorecard
from countercheck.operators.reconciliation import Reconciliation
from countercheck.operators.restatements import changes_to_versions, loads_to_versions
from countercheck.plans.inputs import read_period_end_tables
from countercheck.plans.releases import (
    INCREMENTAL_BUILD_RECONCILE_SQL,
    incremental_build_reconcile,
)
from countercheck.sinks.fact_table import FactTable
from countercheck.sinks.partitioned import PartitionedTable
from countercheck.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    utc_timestamp,
    work_done,
    write_tables,
)

EARLY = utc_timestamp("2025-02-01")
LATE = utc_timestamp("2025-03-05")
LOADS = [
    ("2025-01-06", "kept", "1", EARLY),
    ("2025-01-06", "kept", "2", None),
    ("2025-01-06", "changed", "3", LATE),
    ("2025-01-20", "deleted", "4", EARLY),
    (None, "undated", "5", EARLY),
]
CHANGE_LOG = [
    (1, "2025-01-06", "changed", "30", "upsert", EARLY),
    (2, "2025-01-20", "deleted", None, "delete", LATE),
    (3, "2025-01-20", "deleted", "40", "upsert", EARLY),
    (4, "unknown", "inserted", None, "upsert", EARLY),
    (5, "2025-01-06", "kept", "10", "note", LATE),
    (6, "2025-01-06", None, "60", "upsert", LATE),
]
# These malformed files are synthetic test data.
FEED_FILES = {
    (1, "baseline"): ["date,kpi,1dotFact", "d,k,100", "d,k", "d,k,1,x", "(3 rows)"],
    (1, "candidate"): [" ", "KPI,2dotFact,date", "k,90,d"],
    (1, "reports"): ["kpi", "k"],
    (2, "baseline"): ["date,kpi", "d,k"],
    (2, "reports"): ["kpi"],
}


@pytest.fixture
def export_lines(spark):
    rows = [
        (*file_key, *line)
        for file_key, lines in FEED_FILES.items()
        for line in enumerate(lines, 1)
    ]
    return make_df(spark, "export_lines", rows)


def test_restatements_are_idempotent_and_quarantine_invalid_rows(spark, tmp_path):
    loads = make_df(spark, "daily_candidate", LOADS)
    change_log = make_df(spark, "restatements", CHANGE_LOG)
    expected = [
        ("kept", "2025-01-06", "1", None),
        ("changed", "2025-01-06", "30", 1),
        ("inserted", "unknown", None, 4),
    ]
    for _ in range(2):
        assert_rows_equal(
            apply_restatements(loads, change_log, str(tmp_path)), expected
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df.select("source", "change_id", "reason"),
        [
            ("load", None, "null_key"),
            ("change", 5, "unknown_kind"),
            ("change", 6, "null_key"),
        ],
    )


def test_merge_interrupted_during_partition_swap_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = FactTable(spark, str(tmp_path))
    table.merge(loads_to_versions(make_df(spark, "daily_candidate", LOADS)))
    untouched_files = set(tmp_path.glob("rows/week=2025-01-20/*"))
    replace_partitions = PartitionedTable.replace_partitions

    def write_partially_and_fail(self, rows):
        replace_partitions(self, rows.filter("kpi = 'changed'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", write_partially_and_fail)
        table.merge(changes_to_versions(make_df(spark, "restatements", CHANGE_LOG[:1])))

    reopened_table = FactTable(spark, str(tmp_path))
    reopened_table.merge(
        changes_to_versions(make_df(spark, "restatements", CHANGE_LOG[:1]))
    )
    facts = reopened_table.current().select("kpi", "fact2")
    assert_rows_equal(facts, [("kept", "1"), ("changed", "30"), ("deleted", "4")])
    assert untouched_files
    assert set(tmp_path.glob("rows/week=2025-01-20/*")) == untouched_files


def test_scorecard_rewrites_only_partitions_with_late_arriving_rows(spark, tmp_path):
    baseline = make_df(
        spark, "daily_baseline", [("2025-01-01", "k", "9"), ("2025-01-02", "k", "9")]
    )
    early_rows = [("2025-01-01", "k", "9", EARLY), ("2025-01-03", "k", "9", EARLY)]
    red_and_conflicting_rows = [
        ("2025-01-02", "k", "5", LATE),
        ("2025-01-03", "k", "8", None),
    ]
    candidate = make_df(spark, "daily_candidate", early_rows + red_and_conflicting_rows)
    reports = make_df(spark, "report_kpis", [("k",)])
    scorecard = Scorecard(spark, str(tmp_path))
    scorecard.rebuild(baseline, make_df(spark, "daily_candidate", early_rows), reports)
    untouched_files = set(tmp_path.glob("scorecard/kpi_day=2025-01-01/*"))
    assert scorecard.read().count() == 3

    expected = [
        (datetime.date(2025, 1, 1), "Critical", 1, 0, 0, 0),
        (datetime.date(2025, 1, 2), "Critical", 1, 0, 0, 1),
    ]
    for _ in range(2):
        scorecard.update(baseline, candidate, reports, since=LATE)
        assert_rows_equal(scorecard.read(), expected)
    parquet_df = spark.read.parquet(str(tmp_path / "scorecard"))
    assert_rows_equal(parquet_df.select(scorecard.read().columns), expected)
    assert untouched_files
    assert set(tmp_path.glob("scorecard/kpi_day=2025-01-01/*")) == untouched_files


def test_malformed_lines_are_quarantined_once_per_reason(spark, tmp_path, export_lines):
    verdicts = feeds.validate_feeds(export_lines, str(tmp_path)).orderBy(
        "feed_id", "export_kind"
    )
    expected = ["nameless", "ok", "ok", "bad_header", "missing", "empty"]
    assert [row.verdict for row in verdicts.collect()] == expected
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("line_text")
    expected_errors = [(3, "short"), (4, "long"), (5, "short"), (5, "nameless")]
    assert_rows_equal(
        quarantine_df, [(1, "baseline", *error) for error in expected_errors]
    )


def test_incomplete_feed_is_reported_without_blocking_other_feeds(
    spark, tmp_path, export_lines
):
    summary_df = feeds.reconcile_feeds(export_lines, str(tmp_path)).drop(
        "yellow_pct", "red_pct"
    )
    assert_rows_equal(summary_df, [(1, "Critical", 3, 3, 0), (1, "Optional", 1, 0, 0)])
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_feeds"))
    assert_rows_equal(
        skipped_df, [(2, "baseline", "bad_header"), (2, "candidate", "missing")]
    )


def test_small_appends_are_buffered_until_compaction_threshold(spark, tmp_path):
    def make_versions(count: int, fact: str):
        columns = (
            "'2025-01-06' AS kpi_date",
            "md5(string(id)) AS kpi",
            f"'{fact}' AS fact2",
        )
        return loads_to_versions(
            spark.range(count).selectExpr(*columns, "timestamp(0) AS loaded_at")
        )

    table = FactTable(spark, str(tmp_path))
    table.append(make_versions(5000, "1"))
    partition_files = set(tmp_path.glob("rows/*/*.parquet"))
    table.append(make_versions(1, "3"))
    assert set(tmp_path.glob("rows/*/*.parquet")) == partition_files
    assert_rows_equal(table.current().groupBy("fact2").count(), [("1", 4999), ("3", 1)])

    table.append(make_versions(3000, "2"))
    merged_df = spark.read.parquet(str(tmp_path / "rows"))
    assert_rows_equal(
        merged_df.groupBy("fact2").count(), [("1", 2000), ("2", 2999), ("3", 1)]
    )
    assert spark.read.parquet(str(tmp_path / "waiting")).isEmpty()


def test_build_log_matches_full_reconciliation_after_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    baseline = make_df(
        spark, "kpi_baseline", [("d", name, "100") for name in ("a", "b", "c", None)]
    )
    reports = make_df(spark, "report_kpis", [("a",)])
    first_build = [("d", "a", "90"), (None, "b", None), ("d", "c", "NaN")]
    builds = (
        first_build,
        [("d", "a", "100"), *first_build[1:]],
        [],
        [*first_build[:2], ("d", None, "1")],
    )
    exports = [make_df(spark, "kpi_candidate", rows) for rows in builds]
    log = BuildLog(baseline, reports, str(tmp_path))
    log.start(exports[0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BuildLog, "_figures", lambda *_: 1 / 0)
        log.advance(1, exports[1], exports[0])

    for build_no in (1, 2, 3, 3):
        log.advance(build_no, exports[build_no], exports[build_no - 1])
        full_reconciliation = Reconciliation(baseline, exports[build_no], reports)
        assert_rows_equal(
            log.present(build_no), full_reconciliation.present().collect()
        )
        assert_rows_equal(log.absent(build_no), full_reconciliation.absent().collect())
    assert log.history().count() == 6
    changes = spark.read.parquet(str(tmp_path / "pair_changes" / "build_no=1"))
    assert_rows_equal(
        changes.select("kpi", "fact2", "change"), [("a", "90", -1), ("a", "100", 1)]
    )


def test_build_does_not_shuffle_strings_of_unchanged_kpis(large, tmp_path):
    size = 20_000
    kpis = large.range(size).selectExpr(
        "id", "'d' AS kpi_date", "sha2(string(id), 512) AS kpi"
    )
    baseline = kpis.selectExpr("kpi_date", "kpi", "'100' AS fact1")
    first_build = kpis.filter("id > 1").selectExpr("kpi_date", "kpi", "'100' AS fact2")
    second_build = kpis.filter("id > 0").selectExpr(
        "kpi_date", "kpi", "if(id = 5, '9', '100') AS fact2"
    )
    log = BuildLog(
        baseline, kpis.filter("id % 2 = 0").select("kpi"), str(tmp_path / "log")
    )
    log.start(first_build)
    with work_done(large, tmp_path / "events") as metrics:
        log.advance(1, second_build, first_build)
    expected = [
        (1, "Critical", 0, 0, 0, 9999, 0, 1),
        (1, "Optional", 2, 2, 1, 10_000, 1, 0),
    ]
    assert_rows_equal(log.history(), expected)
    assert metrics["shuffled_bytes"] < 64 * size


def test_build_log_detects_changes_to_nulls_dates_and_duplicate_rows(spark, tmp_path):
    baseline = make_df(
        spark, "kpi_baseline", [("d", name, "100") for name in (*"abcde", None)]
    )
    reports = make_df(spark, "report_kpis", [("b",)])
    first_build = [
        ("1", "a", None),
        ("d", "b", "1"),
        *[("d", "c", "1")] * 2,
        ("d", "d", "1"),
    ]
    second_build = [
        (None, "a", "1"),
        ("e", "b", "1"),
        *[("d", "c", "2"), ("d", "d", "1")] * 2,
    ]
    builds = (
        first_build,
        second_build,
        [*second_build, ("d", None, "1")],
        second_build[1:],
    )
    exports = [make_df(spark, "kpi_candidate", rows) for rows in builds]
    log = BuildLog(baseline, reports, str(tmp_path))
    log.start(exports[0])
    for build_no in (1, 2, 3):
        log.advance(build_no, exports[build_no], exports[build_no - 1])
        full_reconciliation = Reconciliation(baseline, exports[build_no], reports)
        assert_rows_equal(
            log.present(build_no), full_reconciliation.present().collect()
        )
        assert_rows_equal(log.absent(build_no), full_reconciliation.absent().collect())
    change_counts = (
        log.history()
        .filter("build_no = 1")
        .select("status", "changed_kpis", "added_pairs")
    )
    assert_rows_equal(change_counts, [("Critical", 1, 0), ("Optional", 2, 2)])


def test_build_scans_each_export_twice_and_skips_pairs_of_earlier_builds(
    spark, tmp_path
):
    size = 20_000
    rows = [("d", f"kpi {n}", "100") for n in range(size)]
    updated_rows = [("d", "kpi 0", "9"), *rows[1:]]
    rows_by_table = {
        "kpi_baseline": rows,
        "kpi_candidate": rows,
        "candidate_builds": updated_rows,
    }
    tables = write_tables(tmp_path, rows_by_table)
    baseline, first_build, builds, reports = read_tables(
        spark, tables, *rows_by_table, "report_kpis"
    )
    log = BuildLog(baseline, reports, str(tmp_path / "log"))
    log.start(first_build)
    log.advance(1, first_build, first_build)
    with work_done(spark, tmp_path / "events") as metrics:
        log.advance(2, builds.drop("build_no"), first_build)
    expected = [
        (1, "Optional", 0, 0, 0, size, 0, 0),
        (2, "Optional", 1, 1, 1, size, 1, 0),
    ]
    assert_rows_equal(log.history().filter("status = 'Optional'"), expected)
    # Five scans in total: two per export and one of the baseline.
    assert metrics["read"] < 5.5 * size


def test_candidate_builds_table_is_scanned_once_per_build(spark, tmp_path):
    size = 5_000
    edge_case_rows = [("d", "twice", "1"), ("d", "twice", "1"), (None, "", None)]
    rows = [*edge_case_rows, *(("d", f"kpi {n}", "100") for n in range(size))]
    changes = [("d", "kpi 0", "9", 2), ("d", "", "", 5), ("d", None, "1", 5)]
    rows_by_table = {
        "kpi_baseline": [*rows, ("d", None, "1"), ("d", "lost", "1")],
        "kpi_candidate": rows,
        "candidate_builds": [
            *changes,
            *((*row, build_no) for row in rows for build_no in (2, 3, 5)),
        ],
        "report_kpis": [("kpi 0",), ("kpi 0",), (None,)],
    }
    tables = write_tables(tmp_path, rows_by_table)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with work_done(spark, tmp_path / "events") as metrics:
        history = incremental_build_reconcile(spark, tables, str(tmp_path / "log"))
    assert_matches_sql(history, INCREMENTAL_BUILD_RECONCILE_SQL, tables)
    assert set(checkpoint_dir.iterdir()) == existing_paths
    # Scans: 7 for the first export, 3 for build numbers, and per build 3 to materialize, 5 to run.
    # The row with a null KPI name adds 4 more, because all absent rows are recomputed.
    assert metrics["read"] < 39 * size


def test_totals_and_absent_rows_stay_correct_across_empty_null_kpi_and_unchanged_builds(
    spark, tmp_path
):
    base_rows = [("d", "a", "90"), ("d", "a", "90"), (None, "b", None)]
    with_null_kpi = [*base_rows, ("d", None, "1")]
    exports = {
        2: base_rows,
        3: base_rows,
        5: with_null_kpi,
        6: with_null_kpi,
        7: base_rows,
        8: [],
        9: [],
    }
    rows_by_table = {
        "kpi_baseline": [("d", name, "100") for name in ("a", "a", "b", "c", "", None)],
        "report_kpis": [("a",), (None,)],
        "candidate_builds": [
            (*row, build_no) for build_no in exports for row in exports[build_no]
        ],
    }
    tables = write_tables(tmp_path, rows_by_table)
    baseline, previous_export, reports = read_period_end_tables(spark, tables)
    log = BuildLog(baseline, reports, str(tmp_path / "log"))
    log.start(previous_export)
    for build_no, rows in exports.items():
        export = make_df(spark, "kpi_candidate", rows)
        log.advance(build_no, export, previous_export)
        previous_export = export
    history = log.history()
    assert_matches_sql(
        history.filter("build_no < 8"), INCREMENTAL_BUILD_RECONCILE_SQL, tables
    )
    expected_first_empty = [
        (8, "Critical", 1, 0, 1, 0, 0, 1),
        (8, "Optional", 1, 0, 1, 0, 0, 4),
    ]
    expected_second_empty = [
        (9, "Critical", 0, 0, 0, 0, 0, 1),
        (9, "Optional", 0, 0, 0, 0, 0, 4),
    ]
    assert_rows_equal(
        history.filter("build_no >= 8"), expected_first_empty + expected_second_empty
    )


@pytest.mark.parametrize(
    "old_names, new_names, absent",
    [
        ("ab", "", "ab"),
        (["a", None], "", ["a", None]),
        ("ab", ["a", None], ""),
        ("ab", "b", "a"),
    ],
)
def test_calling_changes_since_first_does_not_affect_absent_rows(
    spark, old_names, new_names, absent
):
    def make_export(schema: str, names):
        return make_df(spark, schema, [("d", name, "1") for name in names])

    exports = make_export("kpi_baseline", old_names), make_export(
        "kpi_candidate", new_names
    )
    reconciliation = Reconciliation(*exports, make_df(spark, "report_kpis", []))
    reconciliation.changes_since(make_export("kpi_candidate", "a"))
    assert_rows_equal(
        reconciliation.absent().select("kpi"), [(name,) for name in absent]
    )


def test_new_cutover_overwrites_history_and_quarantine(spark, tmp_path):
    baseline = make_df(
        spark,
        "daily_baseline",
        [("2025-03-02", "k", fact) for fact in ("1", "1.0", "2")],
    )
    candidate = make_df(spark, "daily_candidate", [("2025-03-02", "k", "3")])
    inputs = (
        baseline,
        candidate,
        make_df(spark, "restatements", []),
        make_df(spark, "kpi_renames", []),
    )
    day = datetime.date(2025, 3, 2)
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows_equal(
        publish_history(*inputs, datetime.date(2025, 3, 3), str(tmp_path)), []
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        [("k", day, n, "baseline") for n in (1.0, 2.0)],
    )
    assert_rows_equal(
        publish_history(*inputs, day, str(tmp_path)), [("k", day, 3.0, "candidate")]
    )
    assert spark.read.parquet(quarantine_path).isEmpty()
