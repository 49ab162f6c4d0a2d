"""Per-KPI time series diagnostics. Each function takes the output of `daily.daily_values`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.daily import kpi_day_window, matched_days

_TIE_TOLERANCE = 1e-9


def get_finite_deviations(daily_df: DataFrame) -> DataFrame:
    """Return (kpi, kpi_day, deviation) for the matched days with a finite deviation."""
    matched_df = matched_days(daily_df)
    return matched_df.filter(facts.is_finite("deviation")).select(
        "kpi", "kpi_day", "deviation"
    )


def detect_date_shifts(
    daily_df: DataFrame,
    max_shift: int = 3,
    min_days: int = 7,
    min_agreement_pct: int = 90,
) -> DataFrame:
    """Detect KPIs whose candidate values match but are booked `shift_days` late (early if negative).

    The best shift has the most days that agree within the red threshold. Ties go to the smaller
    absolute shift, then to the later one. All shifts are evaluated in one sorted pass.
    """
    shifts = {
        f"new_{i}": shift for i, shift in enumerate(range(-max_shift, max_shift + 1))
    }
    day_window = Window.partitionBy("kpi").orderBy("day_number")
    shifted_df = daily_df.withColumn("day_number", F.unix_date("kpi_day")).withColumns(
        {
            shifted_col: F.max("new").over(day_window.rangeBetween(days, days))
            for shifted_col, days in shifts.items()
        }
    )

    def score_shift(shifted_col: str, days: int) -> Column:
        deviation = facts.deviation_sql("old", shifted_col)
        return F.expr(
            f"""struct(count_if(abs({deviation}) <= {rules.RED_THRESHOLD}D) AS agreeing_days,
                       {-abs(days)} AS nearness, {days} AS shift_days,
                       count({deviation}) AS compared_days)"""
        )

    scores = F.array(
        [score_shift(shifted_col, days) for shifted_col, days in shifts.items()]
    )
    return (
        shifted_df.groupBy("kpi")
        .agg(F.array_max(scores).alias("best"))
        .select("kpi", "best.shift_days", "best.compared_days", "best.agreeing_days")
        .filter(f"shift_days <> 0 AND agreeing_days >= {min_days}")
        .filter(f"agreeing_days * 100 >= compared_days * {min_agreement_pct}")
    )


def detect_anomalies(
    daily_df: DataFrame, min_days: int = 14, mad_multiplier: float = 5.0
) -> DataFrame:
    """Detect days whose deviation is an outlier, using the median absolute deviation (MAD).

    A day is flagged if its distance from the KPI's exact median exceeds both the red threshold and
    `mad_multiplier` times the MAD (`spread`). Both statistics are robust to the outliers themselves.
    """
    kpi_window = Window.partitionBy("kpi")
    distance = F.expr("abs(deviation - usual_deviation)")
    kpi_stats = {"days": F.count("*"), "usual_deviation": F.median("deviation")}
    return (
        get_finite_deviations(daily_df)
        .withColumns(
            {name: agg_expr.over(kpi_window) for name, agg_expr in kpi_stats.items()}
        )
        .filter(F.col("days") >= min_days)
        .withColumn("spread", F.median(distance).over(kpi_window))
        .filter(
            (distance > rules.RED_THRESHOLD)
            & (distance > F.col("spread") * mad_multiplier)
        )
        .drop("days")
    )


def detect_change_points(daily_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Detect the day each KPI's mean absolute deviation shifted by more than the red threshold.

    Among splits with at least `min_days` on each side, selects the one that minimizes the sum of
    squared errors around the two means. Ties go to the earliest. Forward and backward running
    variances score all splits at once. Values are normalized first so their squares cannot overflow.
    """
    kpi_window = Window.partitionBy("kpi")
    before_window = kpi_day_window().rowsBetween(Window.unboundedPreceding, -1)
    after_window = kpi_window.orderBy(F.desc("kpi_day")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    abs_deviations_df = get_finite_deviations(daily_df).withColumn(
        "size", F.abs("deviation")
    )
    splits_df = (
        abs_deviations_df.withColumn(
            "scaled", F.try_divide("size", F.max("size").over(kpi_window))
        )
        .select(
            "kpi",
            F.col("kpi_day").alias("change_day"),
            F.count("*").over(before_window).alias("days_before"),
            F.count("*").over(after_window).alias("days_after"),
            F.avg("size").over(before_window).alias("mean_before"),
            F.avg("size").over(after_window).alias("mean_after"),
            F.var_pop("scaled").over(before_window).alias("variance_before"),
            F.var_pop("scaled").over(after_window).alias("variance_after"),
        )
        .filter(F.least("days_before", "days_after") >= min_days)
        .withColumn(
            "cost",
            F.expr("days_before * variance_before + days_after * variance_after"),
        )
    )
    is_min_cost = F.col("cost") <= F.min("cost").over(kpi_window) * (1 + _TIE_TOLERANCE)
    is_earliest = F.col("change_day") == F.min("change_day").over(kpi_window)
    return (
        splits_df.withColumn("tied", is_min_cost)
        .filter("tied")
        .withColumn("earliest", is_earliest)
        .filter(
            F.col("earliest")
            & (F.expr("abs(mean_after - mean_before)") > rules.RED_THRESHOLD)
        )
        .select(
            "kpi",
            "change_day",
            "days_before",
            "days_after",
            "mean_before",
            "mean_after",
        )
    )


def detect_weekday_faults(
    daily_df: DataFrame, min_days: int = 4, min_red_pct: int = 80
) -> DataFrame:
    """Detect KPIs that are red on specific `weekdays`, such as `Sat,Sun`, but rarely on the others.

    A weekday is faulty if it has at least `min_days` matched days and at least `min_red_pct` percent
    of them are red. The other weekdays combined must also have at least `min_days` matched days, of
    which at least `min_red_pct` percent are not red.
    """
    weekday_stats_df = (
        matched_days(daily_df)
        .groupBy(
            "kpi",
            F.expr("weekday(kpi_day) AS place"),
            F.expr("dayname(kpi_day) AS name"),
        )
        .agg(F.expr("count(*) AS days"), F.expr("count_if(red) AS reds"))
        .withColumn(
            "faulty",
            F.expr(f"days >= {min_days} AND reds * 100 >= days * {min_red_pct}"),
        )
    )
    faulty_weekdays_sql = (
        "sort_array(collect_list(struct(place, name)) FILTER (WHERE faulty))"
    )
    return (
        weekday_stats_df.groupBy("kpi")
        .agg(
            F.expr(f"array_join({faulty_weekdays_sql}.name, ',') AS weekdays"),
            F.expr("sum(days) FILTER (WHERE faulty) AS matched_days"),
            F.expr("sum(reds) FILTER (WHERE faulty) AS red_days"),
            F.expr("sum(days) FILTER (WHERE NOT faulty) AS other_days"),
            F.expr("sum(reds) FILTER (WHERE NOT faulty) AS other_red_days"),
        )
        .filter(f"red_days > 0 AND other_days >= {min_days}")
        .filter(f"other_red_days * 100 <= other_days * {100 - min_red_pct}")
    )


def detect_late_bookings(daily_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Detect red days whose shortfall is offset by a next-day surplus, within relative `tolerance`.

    No data is lost on these days: the candidate system just has a different daily cutoff time.
    """
    next_row = F.lead(F.struct("kpi_day", "difference")).over(kpi_day_window())
    return (
        matched_days(daily_df)
        .withColumn("next", next_row)
        .filter("red AND datediff(next.kpi_day, kpi_day) = 1")
        .selectExpr(
            "kpi",
            "kpi_day",
            "difference AS shortfall",
            "-next.difference AS next_day_surplus",
        )
        .filter(
            F.expr("abs(shortfall - next_day_surplus)")
            <= tolerance * F.col("shortfall")
        )
    )
