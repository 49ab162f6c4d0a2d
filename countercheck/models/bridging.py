"""Bridging factors that rescale candidate values to the baseline, so history stays comparable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck.operators.daily import matched_days


def fit_bridging_factors(
    values: DataFrame, min_days: int = 14, tolerance: float = 0.001
) -> DataFrame:
    """Fit old = `factor` * new by least squares over each KPI's matched days.

    `close_before` and `close_after` count the days within `tolerance` of the baseline value before
    and after applying the factor. `values` is the output of `daily.daily_values`.
    """
    kpi_window = Window.partitionBy("kpi")
    # Normalised weights give the same ratio as the raw values, whose squares could overflow.
    weight = F.try_divide("new", F.max(F.abs("new")).over(kpi_window))
    factor = F.try_divide(
        F.sum(F.expr("weight * old")).over(kpi_window),
        F.sum(F.expr("weight * new")).over(kpi_window),
    )

    def count_days_within_tolerance(estimate: str) -> Column:
        return F.count_if(F.expr(f"abs(old - {estimate})") <= tolerance * F.abs("old"))

    fitted = (
        matched_days(values).withColumn("weight", weight).withColumn("factor", factor)
    )
    return (
        fitted.groupBy("kpi")
        .agg(
            F.expr("count(*) AS matched_days"),
            F.max("factor").alias("factor"),
            count_days_within_tolerance("new").alias("close_before"),
            count_days_within_tolerance("factor * new").alias("close_after"),
        )
        .filter((F.col("matched_days") >= min_days) & F.isnotnull("factor"))
    )
