"""Per-KPI migration health and its impact on reports and segments."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts, names
from countercheck.operators.frames import (
    union_fact_tables,
    union_by_name,
    pad_missing_groups,
)
from countercheck.scale import skew
from countercheck.scale.scratch import materialize

OLD_MIN_MAX_EXPRS = ("min(nullif(old, 0)) AS min_old", "max(nullif(old, 0)) AS max_old")
NEW_MIN_MAX_EXPRS = ("min(new) AS min_new", "max(new) AS max_new")


def compute_kpi_health(
    baseline: DataFrame,
    candidate: DataFrame,
    report_kpis: DataFrame | None = None,
    ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> DataFrame:
    """Return one row per KPI with `in_baseline`, `in_candidate`, `lost` and `red` flags.

    A `listed` flag is added if `report_kpis` is given.

    A KPI is red if any pair of its baseline and candidate facts would be on a red list. Difference
    and deviation increase with the old value and decrease with the new one, so checking each side's
    min and max is enough. This takes one aggregation and no join, however many rows a KPI has.
    """
    combined_df = union_fact_tables(baseline, candidate)
    flags = {"in_baseline": "is_old", "in_candidate": "NOT is_old"}
    if report_kpis is not None:
        combined_df = union_by_name(
            combined_df,
            report_kpis.filter("kpi IS NOT NULL").selectExpr("kpi", "true AS listed"),
        )
        flags["listed"] = "listed"

    kpi_stats_df = combined_df.groupBy("kpi").agg(
        *(
            F.expr(f"bool_or({condition}) IS TRUE AS {flag}")
            for flag, condition in flags.items()
        ),
        *map(F.expr, OLD_MIN_MAX_EXPRS + NEW_MIN_MAX_EXPRS),
    )
    is_lost = F.expr("in_baseline AND NOT in_candidate AS lost")
    return kpi_stats_df.select(
        "kpi", *flags, is_lost, is_red_by_min_max(ignore_threshold).alias("red")
    )


def is_red_by_min_max(
    ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> Column:
    """Return whether any pair is red, given the `OLD_MIN_MAX_EXPRS` and `NEW_MIN_MAX_EXPRS` columns."""
    return (
        facts.is_red("max_old", "min_new", ignore_threshold)
        # NaN is also red. It comes from a NaN fact, which sorts highest, or -Infinity on both sides.
        | facts.is_red("max_old", "max_new", ignore_threshold)
        | facts.is_red("min_old", "min_new", ignore_threshold)
    )


def report_readiness(kpi_health_df: DataFrame, report_kpis: DataFrame) -> DataFrame:
    """Count lost, unchecked and red KPIs per report. A report is `ready` if none are lost or red."""
    dependencies_df = report_kpis.select("report_id", "kpi").dropna()
    baseline_health_df = kpi_health_df.filter("in_baseline").select(
        "kpi", "lost", "red"
    )
    counts_df = (
        skew.salted_lookup_join(
            dependencies_df.distinct(),
            baseline_health_df,
            skew.measure(dependencies_df, ["kpi"]),
        )
        .groupBy("report_id")
        .agg(
            F.expr("count(*) AS kpi_count"),
            F.expr("count_if(lost) AS lost_kpis"),
            F.expr("count_if(lost IS NULL) AS unchecked_kpis"),
            F.expr("count_if(red) AS red_kpis"),
        )
    )
    return counts_df.withColumn("ready", F.expr("lost_kpis = 0 AND red_kpis = 0"))


def report_blockers(kpi_health_df: DataFrame, report_kpis: DataFrame) -> DataFrame:
    """For each lost or red KPI, count the reports it blocks and those where it is the only blocker."""
    dependencies_df = report_kpis.select("report_id", "kpi").dropna()
    failing_kpis_df = kpi_health_df.filter("lost OR red").select("kpi", "lost")
    blockers_df = materialize(
        skew.distinct_lookup_join(dependencies_df, failing_kpis_df, ["kpi"], "inner")
    )
    blocker_counts_df = blockers_df.groupBy("report_id").agg(
        F.min("kpi").alias("kpi"), F.expr("count(*) AS n")
    )
    return (
        union_by_name(
            blockers_df,
            blocker_counts_df.filter("n = 1").selectExpr("kpi", "true AS frees"),
        )
        .groupBy("kpi")
        .agg(
            F.expr("if(bool_or(lost), 'lost', 'red') AS problem"),
            F.expr("count(report_id) AS blocked_reports"),
            F.expr("count(frees) AS freed_reports"),
        )
    )


def migration_rollup(kpi_health_df: DataFrame) -> DataFrame:
    """Roll up lost and red baseline KPI counts by domain, metric and market.

    `depth` is the number of dimensions a row is grouped by. The grand total, at depth 0, is always
    included.
    """
    levels = names.DIMENSIONS[:3]
    kpis_df = kpi_health_df.filter("in_baseline").withColumns(
        names.parse_dimensions("kpi")
    )
    depth = F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    counts = {
        "kpi_count": F.count("kpi"),
        "lost_kpis": F.count_if("lost"),
        "red_kpis": F.count_if("red"),
        "critical_red_kpis": F.expr("count_if(red AND listed)"),
    }
    return (
        pad_missing_groups(kpis_df, kpi_domain=[names.OTHER])
        .rollup(*levels)
        .agg(depth, *(count.alias(name) for name, count in counts.items()))
        .filter("depth = 0 OR kpi_count > 0")
        .select("depth", *levels, *counts)
    )


def red_segments(
    kpi_health_df: DataFrame, min_kpis: int = 20, min_lift: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Find combinations of domain, metric, market and channel where red KPIs are overrepresented.

    `lift` is a segment's share of red KPIs divided by the share among all KPIs that have a
    structured name and exist in both systems. The threshold check uses integer arithmetic, so a
    segment exactly at `min_lift` is kept.
    """
    counts_df = (
        kpi_health_df.filter(
            F.expr("in_baseline AND in_candidate") & names.is_structured_name("kpi")
        )
        .withColumns(names.parse_dimensions("kpi"))
        .groupBy(*names.DIMENSIONS)
        .agg(F.expr("count(*) AS kpis"), F.expr("count_if(red) AS reds"))
    )
    population = counts_df.selectExpr(
        "struct(sum(kpis) AS kpis, sum(reds) AS reds)"
    ).scalar()
    segments_df = (
        counts_df.cube(*names.DIMENSIONS)
        .agg(F.expr("sum(kpis) AS kpi_count"), F.expr("sum(reds) AS red_kpis"))
        .filter(
            F.coalesce(*names.DIMENSIONS).isNotNull() & (F.col("kpi_count") >= min_kpis)
        )
        .withColumn("population", population)
    )
    observed = F.expr("cast(red_kpis AS decimal(19)) * population.kpis")
    expected = F.expr("cast(kpi_count AS decimal(19)) * population.reds")
    meets_min_lift = (observed > 0) & (
        observed * min_lift.denominator >= expected * min_lift.numerator
    )
    lift = F.try_divide(observed.cast("double"), expected.cast("double")).alias("lift")
    return segments_df.filter(meets_min_lift).select(
        *names.DIMENSIONS, "kpi_count", "red_kpis", lift
    )
