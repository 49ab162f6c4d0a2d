"""Forecast the values the baseline system would have reported after the cutover."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countercheck.operators.daily import kpi_day_window, daily_values


def forecast_baseline(
    baseline: DataFrame,
    candidate: DataFrame,
    cutover: datetime.date,
    horizon_days: int = 7,
    min_days: int = 28,
    half_life: float = 56.0,
) -> DataFrame:
    """Forecast each KPI with at least `min_days` of history and join the daily candidate values.

    Each KPI's model has a level per weekday plus a linear trend, fitted by weighted least squares
    to the baseline values before `cutover`. Weights decay by half every `half_life` observations.
    The fit has a closed form in per-weekday sums, so all KPIs are fitted by ordinary aggregation.
    A weekday without history falls back to the mean level.
    """
    days_since_cutover = F.datediff("kpi_day", F.lit(cutover))
    old_values = daily_values(baseline, candidate.limit(0)).withColumn(
        "t", days_since_cutover
    )
    new_values = daily_values(baseline.limit(0), candidate)
    models = _fit_trend_models(
        old_values.filter("t < 0 AND old IS NOT NULL"), half_life
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    forecast_expr = (
        "unit * (coalesce(try_element_at(levels, t % 7), mean_level) + slope * t)"
    )
    forecasts = (
        models.filter(F.col("days") >= min_days)
        .withColumn("t", day_offsets)
        .withColumn("kpi_day", F.date_add(F.lit(cutover), "t"))
        .selectExpr("kpi", "kpi_day", f"{forecast_expr} AS expected")
    )
    actuals = new_values.filter(days_since_cutover.between(0, horizon_days - 1))
    return forecasts.join(
        actuals.selectExpr("kpi", "kpi_day", "new AS candidate_value"),
        ["kpi", "kpi_day"],
        "left",
    )


def _fit_trend_models(history: DataFrame, half_life: float) -> DataFrame:
    """Return one row per KPI with its `slope` and weekday `levels` at t = 0, in multiples of `unit`."""
    full_window = kpi_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age_in_rows = F.count("*").over(full_window) - F.row_number().over(kpi_day_window())
    weighted = history.withColumns(
        {
            "w": F.pow(0.5, age_in_rows / half_life),
            "unit": F.max(F.abs("old")).over(full_window),
        }
    ).withColumn("y", F.expr("coalesce(try_divide(old, unit), 0)"))

    weekday_stats = weighted.groupBy("kpi", F.expr("pmod(t, 7) AS weekday")).agg(
        F.expr("count(*) AS days"),
        F.expr("max(unit) AS unit"),
        F.expr("sum(w) AS w"),
        *(
            F.expr(f"try_divide(sum(w * {term}), sum(w)) AS {name}")
            for name, term in {"t": "t", "y": "y", "tt": "t * t", "ty": "t * y"}.items()
        ),
    )
    kpi_window = Window.partitionBy("kpi")
    covariance = F.sum(F.expr("w * (ty - t * y)")).over(kpi_window)
    slope = F.try_divide(covariance, F.sum(F.expr("w * (tt - t * t)")).over(kpi_window))
    return (
        weekday_stats.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
        .withColumn("level", F.expr("y - slope * t"))
        .groupBy("kpi")
        .agg(
            F.expr("sum(days) AS days"),
            F.expr("max(unit) AS unit"),
            F.expr("max(slope) AS slope"),
            F.expr("avg(level) AS mean_level"),
            F.expr("map_from_entries(collect_list(struct(weekday, level))) AS levels"),
        )
    )
