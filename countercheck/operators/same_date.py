"""Compare baseline and candidate facts that share the same KPI and date string."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts, names
from countercheck.operators.attention import PAIR_TEXT_COLUMNS, is_on_red_list
from countercheck.operators.frames import (
    KPI_DATE_KEY,
    union_fact_tables,
    distinct_kpis,
    with_measures,
    with_numeric_facts,
)
from countercheck.scale import skew
from countercheck.scale.ordered import add_running_columns
from countercheck.scale.scratch import materialize

# Percent vs. fraction and thousands vs. units, each in both directions, plus a sign flip.
UNIT_FACTORS = (100.0, 1000.0, 0.01, 0.001, -1.0)


def reconcile_by_date(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
) -> DataFrame:
    """Full outer join the distinct baseline and candidate rows on KPI and date.

    `presence` is `both`, `baseline_only` or `candidate_only`.
    """
    old_df = baseline.select(*KPI_DATE_KEY, "fact1")
    new_df = candidate.select(*KPI_DATE_KEY, "fact2")
    (
        old_key_dist,
        new_key_dist,
        old_row_dist,
        new_row_dist,
        old_kpi_dist,
        new_kpi_dist,
    ) = skew.measure_key_distributions(
        (old_df, KPI_DATE_KEY),
        (new_df, KPI_DATE_KEY),
        (old_df, old_df.columns),
        (new_df, new_df.columns),
        (old_df, ["kpi"]),
        (new_df, ["kpi"]),
        many_to_many=True,
    )
    # Classify each side before the join to avoid shuffling the joined pairs.
    critical_kpis = distinct_kpis(report_kpis, "listed")
    joined_df = skew.Grid(old_key_dist, new_key_dist).full_join_distinct(
        skew.salted_lookup_join(
            old_row_dist.without_hot_copies(old_df),
            critical_kpis.toDF("kpi", "old_listed"),
            old_kpi_dist,
        ),
        skew.salted_lookup_join(
            new_row_dist.without_hot_copies(new_df),
            critical_kpis.toDF("kpi", "new_listed"),
            new_kpi_dist,
        ),
    )
    compared_df = with_measures(with_numeric_facts(joined_df))
    return compared_df.withColumn(
        "status", facts.criticality_status("old_listed OR new_listed")
    ).selectExpr(
        *rules.RESULT_COLUMNS,
        """CASE WHEN in_right IS NULL THEN 'baseline_only'
                WHEN in_left IS NULL THEN 'candidate_only'
                ELSE 'both' END AS presence""",
    )


def find_red_pairs(
    baseline: DataFrame,
    candidate: DataFrame,
    ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> DataFrame:
    """Return the red pairs joined on KPI and date, with their band. Inputs must be deduplicated."""
    joined_df = skew.Grid.measure(baseline, candidate, KPI_DATE_KEY).join(
        baseline, candidate
    )
    red_df = with_measures(with_numeric_facts(joined_df)).filter(
        is_on_red_list(ignore_threshold)
    )
    return red_df.select(*PAIR_TEXT_COLUMNS, "deviation", "difference", "band")


def find_unit_scale_mismatches(
    baseline: DataFrame, candidate: DataFrame, factors: Sequence[float] = UNIT_FACTORS
) -> DataFrame:
    """Find KPIs whose candidate facts all equal the baseline times one of `factors`, within 1%.

    A date's ratios are bounded by the ratios of each side's min and max, so only those are checked
    instead of all combinations. A side with mixed signs gives ratios of both signs and matches no
    factor.
    """
    distinct_facts_df = (
        union_fact_tables(baseline, candidate, finite=True)
        .filter("kpi_date IS NOT NULL")
        .groupBy(*KPI_DATE_KEY, "fact1", "fact2")
        .agg(F.expr("nullif(max(old), 0) AS old"), F.expr("nullif(max(new), 0) AS new"))
    )
    date_stats_df = distinct_facts_df.groupBy(*KPI_DATE_KEY).agg(
        *(
            F.expr(f"{agg_func}({side}) AS {agg_func}_{side}")
            for agg_func in ("count", "min", "max")
            for side in ("old", "new")
        )
    )
    ratio_bounds_sql = (
        "min_new / min_old, min_new / max_old, max_new / min_old, max_new / max_old"
    )
    kpi_stats_df = date_stats_df.groupBy("kpi").agg(
        F.expr(f"min(least({ratio_bounds_sql})) AS lowest_ratio"),
        F.expr(f"max(greatest({ratio_bounds_sql})) AS highest_ratio"),
        F.expr("sum(count_old * count_new) AS comparisons"),
    )

    def match_factor(factor: float) -> Column:
        tolerance_sql = f"/ {factor}D BETWEEN 0.99D AND 1.01D"
        return F.expr(
            f"if(lowest_ratio {tolerance_sql} AND highest_ratio {tolerance_sql}, {factor}D, NULL)"
        )

    matched_factor = F.coalesce(*map(match_factor, factors)).alias("factor")
    return kpi_stats_df.select("kpi", matched_factor, "comparisons").filter(
        "factor IS NOT NULL"
    )


def shortfall_pareto(
    baseline: DataFrame,
    candidate: DataFrame,
    ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> DataFrame:
    """Rank each family's KPIs by their largest red shortfall, with the cumulative percentage.

    A date's max baseline fact and min candidate fact give its largest shortfall, and that pair is
    red if any pair on that date is.
    """
    shortfalls_df = materialize(
        union_fact_tables(baseline, candidate, finite=True)
        .filter("kpi_date IS NOT NULL")
        .groupBy(*KPI_DATE_KEY)
        .agg(F.expr("max(old) AS old"), F.expr("min(new) AS new"))
        .filter(facts.is_red("old", "new", ignore_threshold))
        .groupBy("kpi")
        .agg(F.expr("max(old - new) AS shortfall"))
        .withColumn("family", names.kpi_family("kpi"))
    )
    family_dist = skew.measure(shortfalls_df, ["family"])
    ranked_df = add_running_columns(
        shortfalls_df, family_dist, [F.desc("shortfall"), "kpi"], sums=["shortfall"]
    )
    return ranked_df.select(
        "kpi",
        "family",
        "shortfall",
        F.expr("position AS shortfall_rank"),
        facts.percentage("running_shortfall", "total_shortfall").alias(
            "cumulative_pct"
        ),
    )
