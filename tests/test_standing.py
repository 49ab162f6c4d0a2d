"""Tests that checks based on a KPI's min and max facts match a check of every fact pair."""

import itertools
import math

from countercheck.operators.same_date import UNIT_FACTORS, find_unit_scale_mismatches
from countercheck.operators.standing import compute_kpi_health
from tests.support import assert_rows_equal, make_df


def make_two_fact_kpis(spark, old_facts: list[str], new_facts: list[str]):
    """Build one KPI per combination of up to two old and two new facts; return the tables and pairs."""
    combinations = (
        itertools.combinations_with_replacement(facts, 2)
        for facts in (old_facts, new_facts)
    )
    facts_by_kpi = {str(sides): sides for sides in itertools.product(*combinations)}
    tables = [
        make_df(
            spark,
            table_name,
            [
                ("d", kpi, fact)
                for kpi in facts_by_kpi
                for fact in facts_by_kpi[kpi][side]
            ],
        )
        for side, table_name in enumerate(("kpi_baseline", "kpi_candidate"))
    ]
    pairs_by_kpi = {
        kpi: [(float(old), float(new)) for old, new in set(itertools.product(*sides))]
        for kpi, sides in facts_by_kpi.items()
    }
    return tables, pairs_by_kpi


def test_kpi_is_red_if_any_pair_is_red(spark):
    facts = [
        "NaN",
        "Infinity",
        "-Infinity",
        "0",
        "0.5",
        "-1",
        "-500",
        "9990",
        "9989",
        "10000",
    ]
    tables, pairs_by_kpi = make_two_fact_kpis(spark, facts, facts)

    def exceeds(value: float, threshold: float) -> bool:
        return math.isnan(value) or value > threshold

    def is_red(old: float, new: float) -> bool:
        return (
            old != 0 and exceeds(old - new, 1) and exceeds((old - new) * 100 / old, 0.1)
        )

    expected = [
        (kpi, any(itertools.starmap(is_red, pairs_by_kpi[kpi]))) for kpi in pairs_by_kpi
    ]
    assert_rows_equal(compute_kpi_health(*tables).select("kpi", "red"), expected)


def test_unit_scale_mismatch_requires_all_ratios_to_match_factor(spark):
    old_facts = ["2", "2.0", "2.03", "-2", "0"]
    new_facts = ["200", "202", "-2", "-200", "0.02", "NaN"]
    tables, pairs_by_kpi = make_two_fact_kpis(spark, old_facts, new_facts)
    expected = []
    for kpi, factor in itertools.product(pairs_by_kpi, UNIT_FACTORS):
        ratios = [
            new / old for old, new in pairs_by_kpi[kpi] if old and math.isfinite(new)
        ]
        if ratios and all(0.99 <= ratio / factor <= 1.01 for ratio in ratios):
            expected.append((kpi, factor, len(ratios)))
    assert_rows_equal(find_unit_scale_mismatches(*tables), expected)
