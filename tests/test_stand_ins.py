"""Tests that weighted pair counts exactly match the full join, even at floating-point boundaries."""

import math
import random
import sys

from countercheck import rules
from countercheck.operators import summary
from countercheck.operators.reconciliation import Reconciliation
from tests.support import assert_rows_equal, make_df

THRESHOLDS = (-2, 0, 1, 1000)


def neighbours(value: float) -> list[float]:
    """Return the value and the three adjacent doubles on either side of it."""
    values = [value]
    for _ in range(3):
        values += [
            math.nextafter(min(values), -math.inf),
            math.nextafter(max(values), math.inf),
        ]
    return values


def test_weighted_counts_match_actual_pairs_at_every_boundary(large):
    rng = random.Random(0)
    old_values = [
        0.0,
        1.0,
        100.0,
        -100.0,
        1000.0,
        5e-324,
        1e-310,
        1e307,
        -1e307,
        sys.float_info.max,
    ]
    old_values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 18) for _ in range(30)]
    boundaries = [
        old - old / 100 * edge
        for old in old_values
        for edge in rules.BAND_EDGES.values()
    ]
    boundaries += [
        old - threshold for old in old_values for threshold in THRESHOLDS
    ] + [-1.1e-16, -1.2e-16]
    new_values = {
        value
        for boundary in boundaries
        for value in neighbours(boundary)
        if math.isfinite(value)
    }

    def make_fact_df(table_name: str, values):
        facts = [*map(repr, values), None, "N/A", "NaN", "Infinity", "-Infinity", "1e2"]
        return make_df(
            large,
            table_name,
            [(date, "gauge", fact) for fact in facts for date in "ab"],
        )

    def count_by_outcome(pairs_df):
        outcome_exprs = [
            "band",
            "deviation = 0",
            *(f"difference > {threshold}" for threshold in THRESHOLDS),
        ]
        outcomes_df = pairs_df.selectExpr(
            f"struct({', '.join(outcome_exprs)}) AS outcome", "weight"
        )
        return {
            row
            for row in outcomes_df.groupBy("outcome").sum("weight").collect()
            if row[1]
        }

    reconciliation = Reconciliation(
        make_fact_df("kpi_baseline", old_values),
        make_fact_df("kpi_candidate", new_values),
        make_df(large, "report_kpis", []),
    )
    all_pairs_df = reconciliation.pairs().selectExpr("*", "1 AS weight")
    assert count_by_outcome(
        reconciliation.weighted_pairs(THRESHOLDS)
    ) == count_by_outcome(all_pairs_df)


def test_counts_billions_of_pairs_without_materializing_them(spark):
    def make_single_kpi_df(num_rows: int, fact_expr: str):
        return spark.range(num_rows).selectExpr(
            "string(id) AS kpi_date", "'gauge' AS kpi", fact_expr
        )

    baseline_df = make_single_kpi_df(50_000, "'100000' AS fact1")
    candidate_df = make_single_kpi_df(100_000, "string(id) AS fact2")
    pairs_df = Reconciliation(
        baseline_df, candidate_df, baseline_df.limit(1)
    ).weighted_pairs()
    candidates_per_band = {
        "y1": 10,
        "y2": 40,
        "y3": 50,
        "r1": 900,
        "r2": 4000,
        "r3": 95_000,
    }
    counts_df = (
        summary.band_shares(pairs_df)
        .filter("pair_count > 0")
        .select("band", "pair_count")
    )
    assert_rows_equal(
        counts_df,
        [(band, count * 50_000) for band, count in candidates_per_band.items()],
    )
