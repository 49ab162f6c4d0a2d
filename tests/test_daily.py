"""Tests for the daily parallel-run reports, using time series short enough to check by hand."""

import datetime

from pyspark.sql import DataFrame

from countercheck.models.bridging import fit_bridging_factors
from countercheck.operators import daily, series
from tests.support import assert_rows_equal, make_df


def day(n: int) -> datetime.date:
    """Return the date `n` days after Monday, 27 January 2025."""
    return datetime.date(2025, 1, 27) + datetime.timedelta(days=n)


def values(spark, baseline: list, candidate: list) -> DataFrame:
    """Build daily values for one KPI. None yields no row for that day; a tuple yields several."""

    def build_rows(facts_by_day: list) -> list[tuple]:
        return [
            (str(day(n)), "k", str(fact))
            for n, facts in enumerate(facts_by_day)
            for fact in (facts if isinstance(facts, tuple) else [facts])
            if fact is not None
        ]

    return daily.daily_values(
        make_df(spark, "daily_baseline", build_rows(baseline)),
        make_df(spark, "daily_candidate", build_rows(candidate)),
    )


def test_daily_value_is_null_unless_finite_facts_agree(spark):
    daily_df = values(
        spark, [(5, "5.0", "N/A", "NaN"), (5, 6), "Infinity", (0, -0.0)], []
    )
    expected = [(day(0), 5.0), (day(1), None), (day(2), None), (day(3), 0.0)]
    assert_rows_equal(daily_df.select("kpi_day", "old"), expected)


def test_as_of_comparison_forward_fills_latest_candidate_value(spark):
    comparison_df = daily.compare_as_of(
        values(spark, [100, None, None, 100, 0], [None, 90, "N/A", None, 7])
    )
    assert_rows_equal(
        comparison_df.drop("kpi"),
        [
            (day(0), 100.0, None, None, None, None),
            (day(3), 100.0, day(1), 90.0, 2, 10.0),
            (day(4), 0.0, day(4), 7.0, 0, None),
        ],
    )


def test_monthly_totals_distinguish_timing_from_shortfall(spark):
    totals = daily.compare_monthly_totals(
        values(spark, [100] * 7, [90, 110, None, 100, 100, 90, 100])
    )
    findings = totals.select("matched_days", "red_days", "candidate_total", "finding")
    assert_rows_equal(findings, [(4, 1, 400.0, "timing"), (2, 1, 190.0, "shortfall")])


def test_unmatched_day_ends_red_streak(spark):
    candidate = [90, 80, 90, None, 90, 90, 100, 90, 90, 90]
    streaks = daily.find_red_streaks(values(spark, [100] * 11, candidate)).drop("kpi")
    assert_rows_equal(
        streaks, [(day(0), day(2), 3, 20.0, False), (day(7), day(9), 3, 10.0, True)]
    )


def test_missing_baseline_day_does_not_end_candidate_gap(spark):
    gaps = daily.find_candidate_gaps(
        values(spark, [1, None, 1, 1, 1], [None, 1, None, "N/A"])
    )
    assert_rows_equal(
        gaps.drop("kpi"), [(day(0), day(2), 2, True), (day(4), day(4), 1, False)]
    )


def test_date_shift_tie_break_prefers_later_shift(spark):
    alternating_df = values(spark, [10, 20] * 5, [20, 10] * 5)
    assert_rows_equal(series.detect_date_shifts(alternating_df), [("k", 1, 9, 9)])


def test_anomalies_are_relative_to_typical_deviation(spark):
    anomalies = series.detect_anomalies(
        values(spark, [100] * 14, [*[90, 89] * 6, 90, 100])
    )
    assert_rows_equal(anomalies, [("k", day(13), 0.0, 10.0, 0.5)])


def test_change_point_tie_break_prefers_earlier_date(spark):
    change_points = series.detect_change_points(
        values(spark, [100] * 15, [100] * 5 + [90] * 5 + [100] * 5)
    )
    assert_rows_equal(change_points, [("k", day(5), 5, 10, 0.0, 5.0)])


def test_weekend_fault_lists_affected_days(spark):
    faults = series.detect_weekday_faults(
        values(spark, [100] * 28, ([100] * 5 + [90] * 2) * 4)
    )
    assert_rows_equal(faults, [("k", "Sat,Sun", 8, 8, 20, 0)])


def test_late_booking_requires_full_offset_on_next_day(spark):
    candidate = [90, 110, 90, 105, 90, None, 110]
    assert_rows_equal(
        series.detect_late_bookings(values(spark, [100] * 7, candidate)),
        [("k", day(0), 10.0, 10.0)],
    )


def test_fits_bridging_factor_when_squares_would_overflow(spark):
    baseline = [n * 1e200 for n in range(1, 15)]
    factors = fit_bridging_factors(
        values(spark, baseline, [value / 4 for value in baseline])
    )
    assert_rows_equal(factors, [("k", 14, 4.0, 0, 14)])
