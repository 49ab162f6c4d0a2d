"""Tests for the period-end reconciliation rules, using data small enough to verify by hand."""

import math

import pytest

from countercheck import rules
from countercheck.jobs.reconcile import sample_absent_critical_rows
from countercheck.operators import attention, summary
from countercheck.operators.reconciliation import Reconciliation
from tests.support import assert_rows_equal, make_df

BASELINE = [
    ("01-01", "two dates", "100"),
    ("01-02", "two dates", "100"),
    ("01-01", "repeated", "200"),
    ("01-01", "repeated", "200"),
    ("01-01", "zero", "0"),
    ("01-01", "garbled", "xyz"),
    ("01-01", "lost critical", "50"),
    ("01-01", "negative", "-10"),
    ("01-02", "negative", "-10"),
    ("01-01", "equal", "7"),
    ("01-01", None, "9"),
    ("01-01", "lost optional", "3"),
]
CANDIDATE = [
    ("01-01", "two dates", "99.5"),
    ("01-09", "two dates", "99.5"),
    ("01-01", "repeated", "210"),
    ("01-01", "zero", "5"),
    ("01-01", "garbled", "4"),
    ("01-03", "negative", "-12"),
    ("01-01", "equal", "7"),
]
REPORT_KPIS = [
    "two dates",
    "repeated",
    "repeated",
    "zero",
    "garbled",
    "lost critical",
    None,
]


def reconcile(
    spark, baseline=BASELINE, candidate=CANDIDATE, report_kpis=REPORT_KPIS
) -> Reconciliation:
    return Reconciliation(
        make_df(spark, "kpi_baseline", baseline),
        make_df(spark, "kpi_candidate", candidate),
        make_df(spark, "report_kpis", [(name,) for name in report_kpis]),
    )


@pytest.fixture(scope="module")
def reconciliation(spark) -> Reconciliation:
    return reconcile(spark)


def test_critical_pairs_use_baseline_date(reconciliation):
    assert_rows_equal(
        reconciliation.present(rules.CRITICAL),
        [
            ("01-01", "two dates", "100", "99.5", 0.5, "Critical", 0.5),
            ("01-02", "two dates", "100", "99.5", 0.5, "Critical", 0.5),
            ("01-01", "repeated", "200", "210", -5.0, "Critical", -10.0),
            ("01-01", "zero", "0", "5", None, "Critical", -5.0),
            ("01-01", "garbled", "xyz", "4", None, "Critical", None),
        ],
    )


def test_optional_pairs_use_candidate_date(reconciliation):
    assert_rows_equal(
        reconciliation.present(rules.OPTIONAL),
        [
            ("01-03", "negative", "-10", "-12", -20.0, "Optional", 2.0),
            ("01-01", "equal", "7", "7", 0.0, "Optional", 0.0),
        ],
    )


def test_absent_rows_use_placeholders_and_exclude_null_kpi(reconciliation):
    def make_absent_row(name: str, fact: str, status: str) -> tuple:
        return (
            "01-01",
            name,
            fact,
            "Not Present in 2.0",
            "not determined",
            status,
            "not determined",
        )

    expected = [
        make_absent_row("lost critical", "50", "Critical"),
        make_absent_row("lost optional", "3", "Optional"),
    ]
    assert_rows_equal(reconciliation.absent(), expected)


def test_summary_counts_rows_and_excludes_null_deviations_from_shares(reconciliation):
    assert_rows_equal(
        summary.summarize(reconciliation.weighted_ledger()),
        [
            ("Critical", 6, 5, 1, 20.0, 40.0, 0.0, 0.0, 0.0, 40.0, 0.0, 0.0),
            ("Optional", 5, 2, 1, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_null_candidate_kpi_suppresses_absent_rows_and_logs_warning(spark, caplog):
    result = reconcile(spark, candidate=[*CANDIDATE, ("01-01", None, "1")])
    assert result.absent().isEmpty()
    assert result.ledger().filter("absent").isEmpty()
    assert "1 nameless candidate rows" in caplog.text


def test_empty_candidate_marks_null_kpi_rows_absent_and_yields_nan_shares(spark):
    summary_df = summary.summarize(reconcile(spark, candidate=[]).weighted_ledger())
    shares = [math.nan] * 8
    assert_rows_equal(
        summary_df, [("Critical", 6, 0, 6, *shares), ("Optional", 5, 0, 5, *shares)]
    )


def test_equal_numbers_with_different_formats_are_not_deduplicated(spark):
    baseline = [
        ("d", "k", "100"),
        ("d", "k", "100.0"),
        (None, "k", None),
        (None, "k", None),
    ]
    pairs_df = reconcile(spark, baseline, [("d", "k", "90")], ["k"]).present()
    assert_rows_equal(
        pairs_df.select("fact1", "deviation"),
        [("100", 10.0), ("100.0", 10.0), (None, None)],
    )


@pytest.mark.parametrize(("ignore", "length"), [(1, 0), (0.5, 0), (0.4, 2)])
def test_red_lists_require_difference_strictly_above_threshold(
    reconciliation, ignore, length
):
    assert attention.red_lists(reconciliation.pairs(), ignore).count() == length


def test_preview_keeps_largest_deviations_per_red_list(spark):
    candidate = [
        ("d", "k", fact) for fact in ("NaN", "10", "20", "30", "96", "97", "98")
    ]
    red_df = attention.red_lists(
        reconcile(spark, [("d", "k", "100")], candidate).pairs()
    )
    preview_df = attention.preview_red_lists(red_df, rows_per_list=2).select(
        "band", "list_rank", "fact2"
    )
    assert_rows_equal(
        preview_df,
        [("r3", 1, "NaN"), ("r3", 2, "10"), ("r2", 1, "96"), ("r2", 2, "97")],
    )


def test_absent_critical_sample_returns_first_rows_with_total_count(spark):
    sample_df = sample_absent_critical_rows(
        reconcile(spark, [*BASELINE, (None, "zero", "1")], []), limit=2
    )
    assert sample_df.collect() == [
        (None, "zero", "1", 7),
        ("01-01", "garbled", "xyz", 7),
    ]


def test_absent_does_not_read_candidate_fact_column(spark):
    candidate = spark.range(3).selectExpr("'d' AS kpi_date", "string(id) AS kpi")
    unreadable_df = candidate.selectExpr(
        "*", "string(raise_error('fact2 was read')) AS fact2"
    )
    baseline = make_df(spark, "kpi_baseline", [("d", "1", "5"), ("d", "lost", "5")])
    absent_df = Reconciliation(baseline, unreadable_df, baseline).absent()
    assert_rows_equal(absent_df.select("kpi"), [("lost",)])


def test_rejects_unknown_status(reconciliation):
    with pytest.raises(ValueError, match="unknown status"):
        reconciliation.present("critical")
