"""Tests that compare sketch- and sample-based estimates with exact results."""

import bisect
import math
import statistics
from collections import Counter

import pytest

from countercheck.operators import estimates
from countercheck.plans import inputs, quick_looks
from countercheck.plans.sql_terms import PERIOD_END_CTES
from tests.support import assert_rows_equal, read_rows, run_sql

pytestmark = pytest.mark.parametrize("tables", ["medium", "messy"], indirect=True)


@pytest.fixture
def tables(request, folders) -> str:
    return folders[request.param]


def run_exact_query(query: str, tables: str) -> list[tuple]:
    return run_sql(f"WITH {PERIOD_END_CTES} {query}", tables)[1]


def test_approx_distinct_kpi_counts_are_within_five_percent(spark, tables):
    def count_by_domain(names: set[str]) -> Counter:
        domains = [
            name.split(".")[0] if name.count(".") >= 4 else "(other)" for name in names
        ]
        return Counter(domains + [None] * len(names))

    baseline_kpis, candidate_kpis = (
        {row[1] for row in read_rows(tables, name)} - {None}
        for name in ("kpi_baseline", "kpi_candidate")
    )
    exact_counts = [
        count_by_domain(names)
        for names in (baseline_kpis, candidate_kpis, baseline_kpis | candidate_kpis)
    ]
    rows = quick_looks.approx_kpi_coverage(spark, tables).collect()
    assert Counter(row.kpi_domain for row in rows) == Counter(exact_counts[2].keys())
    for domain, *counts in rows:
        assert counts == pytest.approx(
            [counter[domain] for counter in exact_counts], rel=0.05
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    query = (
        "SELECT status, list_sort(list(deviation)) FROM pairs WHERE isfinite(deviation)"
    )
    deviations = dict(run_exact_query(f"{query} GROUP BY status", tables))
    rows = quick_looks.approx_deviation_quantiles(spark, tables).collect()
    assert len(rows) == 2 * len(estimates.PERCENTILES)
    for status, percentile, count, estimate in rows:
        values = deviations[status]
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect(values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_ten_percent_kpi_sample_estimates_red_share(spark, tables):
    query = (
        "SELECT listed, [count(*), count(*) FILTER (red)] FROM standing WHERE NOT lost"
    )
    exact_counts = dict(run_exact_query(f"{query} GROUP BY listed", tables))
    for status, sample_size, sampled_red, red_pct in quick_looks.sampled_red_share(
        spark, tables
    ).collect():
        kpi_count, red_count = exact_counts[status == "Critical"]
        assert sample_size == pytest.approx(
            kpi_count / 10, abs=1.5 * math.sqrt(kpi_count)
        )
        assert red_pct == pytest.approx(100 * sampled_red / sample_size)
        assert red_pct == pytest.approx(
            100 * red_count / kpi_count, abs=250 / math.sqrt(sample_size)
        )


def test_review_sample_fills_strata_and_is_unbiased_and_deterministic(spark, tables):
    query = """SELECT kpi_date, kpi, fact1, fact2, status, band, count(*) OVER stratum,
                       percent_rank() OVER (stratum ORDER BY kpi, kpi_date, fact1, fact2)
                FROM pairs WINDOW stratum AS (PARTITION BY status, band)"""
    ranks = {row[:-1]: row[-1] for row in run_exact_query(query, tables)}
    sample = quick_looks.review_sample(spark, tables).collect()
    strata = {pair[4:] for pair in ranks}
    assert Counter(pair[4:] for pair in set(sample)) == {
        key: min(key[-1], 50) for key in strata
    }
    assert statistics.mean(ranks[pair] for pair in sample) == pytest.approx(
        0.5, abs=0.06
    )

    repartitioned_df = (
        inputs.build_period_end_reconciliation(spark, tables)
        .pairs()
        .repartition(3, "fact2")
    )
    assert_rows_equal(estimates.sample_for_review(repartitioned_df), sample)
