"""Tests for the fitted models, evaluated on held-out data."""

import datetime
import statistics

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from countercheck.models import defects, forecast, patterns
from countercheck.plans import fitted
from countercheck.plans.sql_terms import DAILY_CTES
from tests.support import assert_rows_equal, make_df, utc_timestamp, run_sql


def test_held_out_defects_score_higher_than_accepted_kpis(spark, folders):
    labels_query = """SELECT kpi, verdict, review_id % 5 = 0 FROM review_verdicts
                WHERE verdict IN ('defect', 'accepted')
                QUALIFY row_number() OVER (
                    PARTITION BY kpi ORDER BY reviewed_at DESC, review_id DESC) = 1"""
    labels = {
        kpi: (verdict, held_out)
        for kpi, verdict, held_out in run_sql(labels_query, folders["medium"])[1]
    }
    held_out_scores = {"defect": [], "accepted": []}
    for kpi, usage, score in fitted.defect_classifier(
        spark, folders["medium"]
    ).collect():
        verdict, is_held_out = labels.get(kpi, (None, None))
        assert (
            usage == {None: "unlabelled", True: "held_out", False: "train"}[is_held_out]
        )
        assert 0 <= score <= 1
        if is_held_out:
            held_out_scores[verdict].append(score)
    assert (
        np.greater.outer(held_out_scores["defect"], held_out_scores["accepted"]).mean()
        > 0.75
    )


def test_scoring_works_after_session_uses_observation(spark, folders):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("id")).collect()
    scored_df = fitted.defect_classifier(session, folders["small"])
    assert len({row.defect_score for row in scored_df.collect()}) > 1


def test_label_is_latest_conclusive_verdict(spark):
    early = utc_timestamp("2025-04-01")
    late = utc_timestamp("2025-04-02")
    reviews = [
        (9, "changed", "accepted", early),
        (5, "changed", "defect", late),
        (6, "tied", "defect", early),
        (7, "tied", "accepted", early),
        (8, "tied", "unsure", late),
    ]
    labels = defects.latest_labels(make_df(spark, "review_verdicts", reviews))
    assert_rows_equal(labels, [("changed", 1.0, "held_out"), ("tied", 0.0, "train")])


def test_held_out_labels_do_not_leak_into_training(spark):
    features = defects.build_kpi_features(
        make_df(
            spark,
            "kpi_baseline",
            [("d", "a", "100"), ("d", "b", "N/A"), ("d", "lost", "1")],
        ),
        make_df(spark, "kpi_candidate", [("d", "a", "1"), (None, "b", "NaN")]),
        make_df(spark, "report_kpis", [("a",)]),
    )
    labels = [("a", 1.0, "train"), ("b", 0.0, "held_out")]
    scored_df = defects.score_defects(
        features, make_df(spark, "kpi string, label double, usage string", labels)
    )
    assert_rows_equal(scored_df, [("a", "train", 0.5), ("b", "held_out", 0.5)])


@pytest.mark.parametrize("tables", ["small", "medium", "messy"])
def test_clusters_explain_most_profile_variance(spark, folders, tables):
    share_exprs = """avg((deviation < -0.1)::INT), avg((band = 'ok' AND deviation >= -0.1)::INT),
                avg((band LIKE 'y_')::INT), avg((band = 'r1')::INT), avg((band = 'r2')::INT),
                avg((band = 'r3')::INT)"""
    query = f"""SELECT kpi, count(*), [{share_exprs}] FROM matched_days WHERE isfinite(deviation)
                 GROUP BY kpi HAVING count(*) >= 14 ORDER BY kpi"""
    expected = run_sql(f"WITH {DAILY_CTES} {query}", folders[tables])[1]
    rows = sorted(fitted.deviation_pattern_clusters(spark, folders[tables]).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in expected]

    def sum_of_squares(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    profiles = np.array([row[2] for row in expected])
    clusters = np.array([row[2] for row in rows])
    assert set(clusters) <= set(range(6))
    assert sum(
        sum_of_squares(profiles[clusters == n]) for n in set(clusters)
    ) < 0.3 * sum_of_squares(profiles)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    profiles = spark.range(3).selectExpr(
        "id AS kpi", "14 AS day_count", "array(1D, 0D) AS profile"
    )
    assert_rows_equal(
        patterns.cluster_profiles(profiles), [(n, 14, 0) for n in range(3)]
    )


def test_forecast_outperforms_naive_last_value_forecast(spark, folders):
    query = """SELECT kpi, kpi_day, a, last(if(kpi_day < '2025-03-25', a, NULL) IGNORE NULLS)
                    OVER (PARTITION BY kpi ORDER BY kpi_day) FROM old_values QUALIFY a <> 0"""
    ground_truth = {
        row[:2]: row[2:]
        for row in run_sql(f"WITH {DAILY_CTES} {query}", folders["medium"])[1]
    }
    errors, naive_errors = [], []
    for row in fitted.post_cutover_forecast(spark, folders["medium"]).collect():
        if row[:2] in ground_truth:
            actual, last_value = ground_truth[row[:2]]
            errors.append(abs(row.expected / actual - 1))
            naive_errors.append(abs(last_value / actual - 1))
    assert len(errors) > 500
    assert statistics.median(errors) < 0.85 * statistics.median(naive_errors)


def test_forecast_extends_trend_and_weekly_seasonality_and_ignores_post_cutover_values(
    spark,
):
    def day(n: int) -> datetime.date:
        return fitted.CUTOVER + datetime.timedelta(days=n)

    def value(n: int) -> float:
        return 500.0 + 2 * n + 30 * (n % 7)

    history = [(str(day(n)), "long", str(value(n))) for n in range(-40, 0) if n % 11]
    history += [(str(day(n)), "short", "1") for n in range(-27, 7)]
    history += [(str(day(n)), "long", "1e9") for n in range(7)]
    forecasts = forecast.forecast_baseline(
        make_df(spark, "daily_baseline", history),
        make_df(spark, "daily_candidate", [(str(day(2)), "long", "7")]),
        fitted.CUTOVER,
    )
    expected = [("long", day(n), value(n), 7.0 if n == 2 else None) for n in range(7)]
    assert_rows_equal(forecasts, expected)
