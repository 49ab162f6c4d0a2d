"""Helpers for unioning DataFrames, so that a single aggregation can replace several joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck.functions import facts

KPI_DATE_KEY = ["kpi", "kpi_date"]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_fact_tables(
    baseline: DataFrame, candidate: DataFrame, finite: bool = False
) -> DataFrame:
    """Union both fact tables as (kpi, kpi_date, fact1, fact2, is_old, old, new), dropping null KPIs.

    `old` and `new` are the facts parsed as numbers. If `finite` is set, non-finite numbers become
    null. In each row, the other system's raw and parsed facts are null.
    """
    df = union_by_name(
        baseline.selectExpr("kpi", "kpi_date", "fact1", "true AS is_old"),
        candidate.selectExpr("kpi", "kpi_date", "fact2", "false AS is_old"),
    )
    df = with_numeric_facts(df.filter("kpi IS NOT NULL"))
    if finite:
        return df.withColumns(
            {"old": facts.finite_or_null("old"), "new": facts.finite_or_null("new")}
        )
    return df


def with_numeric_facts(df: DataFrame) -> DataFrame:
    """Add `old` and `new` by parsing `fact1` and `fact2` as numbers."""
    return df.withColumns(
        {"old": facts.parse_number("fact1"), "new": facts.parse_number("fact2")}
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add `deviation`, `difference` and `band`, computed from the numeric columns `old` and `new`."""
    measures = {
        "deviation": facts.deviation("old", "new"),
        "difference": facts.difference("old", "new"),
    }
    return df.withColumns(measures).withColumn("band", facts.severity_band("deviation"))


def pad_missing_groups(df: DataFrame, **group_values: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per combination of `group_values`, so empty groups still appear."""
    groups_df = df.sparkSession.range(1, numPartitions=1).select()
    for name, values in group_values.items():
        groups_df = groups_df.withColumn(name, F.explode(F.lit(list(values))))
    return union_by_name(df, groups_df)


def distinct_kpis(df: DataFrame, flag_col: str, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null KPIs, with `flag_col` true to mark matches in an outer join."""
    return (
        df.filter("kpi IS NOT NULL")
        .selectExpr(*scope, "kpi", f"true AS {flag_col}")
        .distinct()
    )


def set_digest(*columns: str) -> Column:
    """Aggregate distinct rows to an order-independent 128-bit digest, skipping rows with a null."""
    all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    hashes = (
        F.when(all_non_null, F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)
    )
    return F.array(*map(F.bit_xor, hashes))
