"""Daily comparisons for the parallel run, with one value per KPI, day and system.

All operators build on `daily_values`. It aggregates map-side before the shuffle and returns at
most one row per KPI and calendar day, so per-KPI window partitions stay small even for a gauge
that is sampled throughout the day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from countercheck import rules
from countercheck.functions import days, facts
from countercheck.operators.frames import (
    union_fact_tables,
    distinct_kpis,
    with_measures,
)

SCORECARD_COUNTS = (
    "matched_kpis",
    "baseline_only_kpis",
    "candidate_only_kpis",
    "red_kpis",
)


def kpi_day_window() -> WindowSpec:
    """Return a window partitioned by KPI and ordered by day."""
    return Window.partitionBy("kpi").orderBy("kpi_day")


def daily_values(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Aggregate both systems to one row per KPI and valid `kpi_day` present in either.

    `old` and `new` hold each system's single distinct finite value, or null if it has none or its
    values conflict. `in_old` and `in_new` indicate whether the system has any row for that day.
    """
    return (
        union_fact_tables(baseline, candidate, finite=True)
        .withColumn("kpi_day", days.parse_date("kpi_date"))
        .filter("kpi_day IS NOT NULL")
        .groupBy("kpi", "kpi_day")
        .agg(
            F.expr("if(min(old) = max(old), min(old), NULL) AS old"),
            F.expr("if(min(new) = max(new), min(new), NULL) AS new"),
            F.expr("max(is_old) AS in_old"),
            F.expr("NOT min(is_old) AS in_new"),
        )
    )


def matched_days(
    daily_df: DataFrame, ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Return the days with a value in both systems, adding deviation, difference, band and `red`."""
    matched_df = daily_df.select("kpi", "kpi_day", "old", "new").dropna()
    return with_measures(matched_df).withColumn(
        "red", facts.is_red("old", "new", ignore_threshold)
    )


def build_scorecard(daily_df: DataFrame, report_kpis: DataFrame) -> DataFrame:
    """Count matched, baseline-only, candidate-only and red KPIs per day and status.

    Groups without any usable value are omitted.
    """
    return (
        daily_df.filter("old IS NOT NULL OR new IS NOT NULL")
        .join(distinct_kpis(report_kpis, "listed"), "kpi", "left")
        .groupBy("kpi_day", facts.criticality_status("listed").alias("status"))
        .agg(
            F.expr("count_if(old IS NOT NULL AND new IS NOT NULL) AS matched_kpis"),
            F.expr("count_if(old IS NOT NULL AND new IS NULL) AS baseline_only_kpis"),
            F.expr("count_if(old IS NULL AND new IS NOT NULL) AS candidate_only_kpis"),
            F.count_if(facts.is_red("old", "new")).alias("red_kpis"),
        )
    )


def compare_as_of(daily_df: DataFrame) -> DataFrame:
    """Compare each baseline value with the latest candidate value on or before that day.

    Both systems share one time series per KPI, so forward-filling the candidate value avoids a
    non-equi join.
    """
    candidate_record = F.when(F.isnotnull("new"), F.struct("kpi_day", "new"))
    filled_df = daily_df.withColumn(
        "latest", F.last(candidate_record, ignorenulls=True).over(kpi_day_window())
    )
    return filled_df.filter("old IS NOT NULL").select(
        "kpi",
        "kpi_day",
        F.col("old").alias("baseline_value"),
        F.col("latest.kpi_day").alias("candidate_day"),
        F.col("latest.new").alias("candidate_value"),
        F.datediff("kpi_day", "latest.kpi_day").alias("age_days"),
        facts.deviation("old", "latest.new").alias("deviation"),
    )


def compare_monthly_totals(
    daily_df: DataFrame, ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Compare each KPI's monthly totals over its matched days.

    The `finding` is `shortfall` if the totals are red, `timing` if there are red days but they
    cancel out, and otherwise `clear`.
    """
    totals_df = (
        matched_days(daily_df, ignore_threshold)
        .groupBy("kpi", F.trunc("kpi_day", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS matched_days"),
            F.expr("count_if(red) AS red_days"),
            F.expr("sum(old) AS baseline_total"),
            F.expr("sum(new) AS candidate_total"),
        )
    )
    finding = (
        F.when(
            facts.is_red("baseline_total", "candidate_total", ignore_threshold),
            "shortfall",
        )
        .when(F.col("red_days") > 0, "timing")
        .otherwise("clear")
    )
    return totals_df.withColumn("finding", finding)


def find_red_streaks(
    daily_df: DataFrame,
    min_days: int = 3,
    ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive red days.

    A streak is `ongoing` if the KPI has no later matched day.
    """
    last_matched_day = F.max("kpi_day").over(Window.partitionBy("kpi"))
    # Gaps and islands: day minus row number is constant within a streak, so it serves as its ID.
    streak_id = F.unix_date("kpi_day") - F.row_number().over(kpi_day_window())
    return (
        matched_days(daily_df, ignore_threshold)
        .withColumn("last_matched", last_matched_day)
        .filter("red")
        .withColumn("run", streak_id)
        .groupBy("kpi", "run")
        .agg(
            F.expr("min(kpi_day) AS first_day"),
            F.expr("max(kpi_day) AS last_day"),
            F.expr("count(*) AS day_count"),
            F.expr("max(deviation) AS worst_deviation"),
            F.expr("bool_or(kpi_day = last_matched) AS ongoing"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def band_transitions(daily_df: DataFrame) -> DataFrame:
    """Count KPIs per day and band transition, relative to each KPI's previous matched day."""
    transitions_df = matched_days(daily_df).select(
        "kpi_day",
        F.lag("band").over(kpi_day_window()).alias("from_band"),
        F.col("band").alias("to_band"),
    )
    return (
        transitions_df.dropna()
        .groupBy(*transitions_df.columns)
        .agg(F.expr("count(*) AS kpi_count"))
    )


def find_candidate_gaps(daily_df: DataFrame) -> DataFrame:
    """Find ranges of baseline days that the candidate must backfill for KPIs it otherwise exports.

    Days missing from the baseline neither count towards a gap nor end it. `resumed` indicates
    whether the candidate has the KPI on any later day.
    """
    annotated_df = daily_df.withColumns(
        {
            "last_delivered": F.expr(
                "max(if(in_new, kpi_day, NULL)) OVER (PARTITION BY kpi)"
            ),
            "shared_days_so_far": F.count_if(F.expr("in_old AND in_new")).over(
                kpi_day_window()
            ),
        }
    )
    return (
        annotated_df.filter("NOT in_new AND last_delivered IS NOT NULL")
        .groupBy("kpi", "shared_days_so_far")
        .agg(
            F.expr("min(kpi_day) AS first_day"),
            F.expr("max(kpi_day) AS last_day"),
            F.expr("count(*) AS missing_days"),
            F.expr("bool_and(last_delivered > kpi_day) AS resumed"),
        )
        .drop("shared_days_so_far")
    )
