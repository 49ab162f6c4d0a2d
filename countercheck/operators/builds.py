"""Detect changes between consecutive builds of the candidate system.

`builds` holds a full period-end export for each `build_no`. `initial_export` precedes all builds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.frames import union_by_name
from countercheck.operators.standing import (
    NEW_MIN_MAX_EXPRS,
    OLD_MIN_MAX_EXPRS,
    is_red_by_min_max,
)


def collect_build_numbers(builds: DataFrame) -> list[int]:
    """Collect the build numbers in ascending order. There are few, regardless of the KPI count."""
    return sorted(
        row.build_no for row in builds.select("build_no").dropna().distinct().collect()
    )


def kpi_hash() -> Column:
    """Return the KPI name hash used by `find_changed_kpi_hashes`. A few names may collide."""
    return F.xxhash64(F.hash("kpi"))


def find_changed_kpi_hashes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `kpi_hash` of all changed KPIs and a few false positives, without shuffling strings.

    The checksum adds the 56-bit row hashes of one export and subtracts those of the other. A key is
    returned unless they cancel out, including when only duplicates differ or the sum overflows.
    """
    # xxhash64 skips nulls, so hash explicit null flags as well.
    row_hash = "xxhash64(kpi, isnull(kpi_date), kpi_date, isnull(fact2), fact2) >> 8"
    rows = union_by_name(
        before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))
    )
    grouped = rows.filter("kpi IS NOT NULL").groupBy(F.hash("kpi").alias("name"))
    checksums = grouped.agg(F.expr(f"try_sum(sign * ({row_hash})) AS balance"))
    return checksums.filter("balance IS DISTINCT FROM 0").select(F.xxhash64("name"))


def find_changed_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the KPIs whose set of dates and facts differs between two exports, compared as strings."""
    rows = union_by_name(
        before.withColumn("later", F.lit(False)), after.withColumn("later", F.lit(True))
    )
    grouped = rows.filter("kpi IS NOT NULL").groupBy("kpi", "kpi_date", "fact2")
    unmatched = grouped.agg(F.expr("min(later) = max(later) AS differs")).filter(
        "differs"
    )
    return unmatched.select("kpi").distinct()


def compare_builds(
    baseline: DataFrame,
    initial_export: DataFrame,
    report_kpis: DataFrame,
    builds: DataFrame,
    ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> DataFrame:
    """Return, per build, the baseline KPIs that are red or changed state since the previous build.

    A state is `lost`, `undetermined`, `red` or `clear`, and the `outcome` is `stayed_red`, `fixed`,
    `broke` or `unresolved`. Each export is aggregated to its min and max per KPI, which avoids a
    row-level join.
    """
    listed_kpis = report_kpis.selectExpr("kpi", "true AS listed")
    baseline_stats = (
        union_by_name(
            baseline.select("kpi", facts.parse_number("fact1").alias("old")),
            listed_kpis,
        )
        .filter("kpi IS NOT NULL")
        .groupBy("kpi")
        .agg(
            *map(F.expr, OLD_MIN_MAX_EXPRS),
            facts.criticality_status("bool_or(listed)").alias("status"),
            F.expr("bool_or(listed IS NULL) AS in_baseline"),
        )
        .filter("in_baseline")
    )
    candidate_stats = (
        union_by_name(initial_export, builds.filter("build_no IS NOT NULL"))
        .withColumn("new", facts.parse_number("fact2"))
        .groupBy("kpi", F.struct("build_no").alias("export"))
        .agg(*map(F.expr, NEW_MIN_MAX_EXPRS), F.lit(True).alias("delivered"))
    )
    build_numbers = F.lit([None, *collect_build_numbers(builds)]).cast("array<bigint>")
    export_keys = F.transform(
        build_numbers, lambda build_no: F.struct(build_no.alias("build_no"))
    )
    state = (
        F.when(F.isnull("delivered"), "lost")
        .when(F.isnull("max_old") | F.isnull("min_new"), "undetermined")
        .when(is_red_by_min_max(ignore_threshold), "red")
        .otherwise("clear")
    )
    return (
        baseline_stats.withColumn("export", F.explode(export_keys))
        .join(candidate_stats, ["kpi", "export"], "left")
        .select(
            "export.build_no",
            "kpi",
            "status",
            F.lag(state)
            .over(Window.partitionBy("kpi").orderBy("export"))
            .alias("state_before"),
            state.alias("state_after"),
        )
        .filter(
            "build_no IS NOT NULL AND (state_after = 'red' OR state_after <> state_before)"
        )
        .selectExpr(
            "*",
            """CASE WHEN state_before = state_after THEN 'stayed_red'
                    WHEN state_after = 'clear' THEN 'fixed'
                    WHEN state_before = 'clear' THEN 'broke'
                    ELSE 'unresolved' END AS outcome""",
        )
    )
