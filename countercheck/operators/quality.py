"""Data quality checks that run on each export individually, before any comparison."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.functions import days, facts
from countercheck.operators.frames import union_by_name, pad_missing_groups


def _union_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    def to_common_schema(table_name: str, df: DataFrame) -> DataFrame:
        fact = F.col("fact1" if "fact1" in df.columns else "fact2")
        return df.select(
            F.lit(table_name).alias("table_name"), "kpi", "kpi_date", fact.alias("fact")
        )

    return union_by_name(
        *(to_common_schema(table_name, df) for table_name, df in exports.items())
    )


def profile_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each fact table for duplicates, null KPI names, invalid dates and unusable facts.

    Returns one row per table. Counts are aggregated per distinct raw row, then per KPI, then per
    table. Each level gives an exact distinct count, and duplicate rows are parsed only once.
    """
    metric_conditions = {
        "total_rows": F.lit(True),
        "null_kpis": F.isnull("kpi"),
        "bad_dates": days.parse_date("kpi_date").isNull(),
        "null_facts": F.isnull("fact"),
        "unparsable_facts": F.expr("fact IS NOT NULL AND value IS NULL"),
        "nonfinite_facts": ~facts.is_finite("value"),
        "zero_facts": F.expr("value = 0"),
        "negative_facts": facts.finite_or_null("value") < 0,
    }
    row_counts = (
        _union_exports(exports).groupBy("table_name", "kpi", "kpi_date", "fact").count()
    )
    kpi_metrics = (
        row_counts.withColumn("value", facts.parse_number("fact"))
        .groupBy("table_name", "kpi")
        .agg(
            F.expr("count(*) AS distinct_rows"),
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
    )
    distinct_rows, total_rows, *issue_counts = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("distinct_rows", *metric_conditions)
    )
    return (
        pad_missing_groups(kpi_metrics, table_name=list(exports))
        .groupBy("table_name")
        .agg(
            total_rows, distinct_rows, F.expr("count(kpi) AS kpi_count"), *issue_counts
        )
    )


def conflicting_facts(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Find KPIs and dates with conflicting finite values within a table, ignoring number format."""
    key_cols = ["table_name", "kpi", "kpi_date"]
    return (
        _union_exports(exports)
        .dropna(subset=key_cols)
        .withColumn("value", facts.parse_number("fact"))
        .withColumn("value", facts.finite_or_null("value"))
        .groupBy(*key_cols)
        .agg(
            F.expr("count(DISTINCT value) AS value_count"),
            F.expr("count(value) AS row_count"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
        )
        .filter("value_count > 1")
    )
