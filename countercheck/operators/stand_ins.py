"""Count the pairs of KPIs that are hot in both systems without running the many-to-many join.

For a fixed old value, a pair's band changes at only a few breakpoints as the new value increases.
For example, with an old value of 100, all new values from 95 up to 99 are in band r2. All new
values from one breakpoint up to the next have the same outcome as the breakpoint itself, so a single
weighted pair can represent them. The weights come from sorting the breakpoints together with the
new values. This takes m + n rows instead of m * n, and the counts are exact.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.frames import union_by_name, with_measures
from countercheck.scale.ordered import scan_in_pieces
from countercheck.scale.scratch import materialize

_MAX_FLOAT = sys.float_info.max
# Lower bound of each value class in Spark's sort order: unparsable, -Infinity, finite, Infinity, NaN.
_VALUE_CLASS_BOUNDS = (None, -math.inf, -_MAX_FLOAT, math.inf, math.nan)
# Rounding can move a breakpoint up to two ULPs from its exact value. This many half ULPs cover that.
_HALF_STEPS = 5


def build_representative_pairs(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = (),
) -> DataFrame:
    """Return representative pairs with measures, whose `weight` sums to each KPI's pair count.

    Counts are exact for every band, for zero deviations, and for differences above each of
    `thresholds`.
    """
    old_grouped = old_df.groupBy(
        *keys, "status", facts.parse_number("fact1").alias("old")
    )
    new_grouped = new_df.groupBy(*keys, facts.parse_number("fact2").alias("new"))
    breakpoints_df = _find_breakpoints(
        old_grouped.agg(F.expr("count(*) AS old_rows")), thresholds
    )
    combined_df = materialize(
        union_by_name(
            breakpoints_df.selectExpr("*", "0L AS new_rows"),
            new_grouped.agg(F.expr("count(*) AS new_rows")),
        )
    )

    # A descending running sum counts rows at or above a breakpoint; subtract the next one's count.
    descending_order = [F.desc_nulls_last("new"), F.desc("new_rows"), "old"]
    ascending_window = Window.partitionBy(*keys, "old").orderBy("new")
    return with_measures(
        scan_in_pieces(combined_df, keys, descending_order, sums=["new_rows"])
        .filter("new_rows = 0")
        .withColumn(
            "beyond", F.lead("running_new_rows", default=0).over(ascending_window)
        )
        .withColumn("weight", F.expr("old_rows * (running_new_rows - beyond)"))
    )


def _find_breakpoints(
    old_values_df: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return one row per `old` value and `new` value at which the comparison outcome changes.

    Candidate breakpoints are evaluated with the same formulas as actual pairs, so the results are
    bit-for-bit identical.
    """
    deviation = facts.deviation_sql("old", "new")
    threshold_checks = (f"old - new > {float(threshold)}D" for threshold in thresholds)
    outcome = f"struct({', '.join([facts.severity_band_sql(deviation), f'{deviation} = 0', *threshold_checks])})"
    is_breakpoint = "outcomes[i] IS DISTINCT FROM get(outcomes, i - 1)"
    return (
        old_values_df.withColumn(
            "suspects", _candidate_breakpoints(F.col("old"), thresholds)
        )
        .withColumn("outcomes", F.expr(f"transform(suspects, new -> {outcome})"))
        .withColumn(
            "new", F.expr(f"explode(filter(suspects, (suspect, i) -> {is_breakpoint}))")
        )
        .drop("suspects", "outcomes")
    )


def _candidate_breakpoints(old: Column, thresholds: Sequence[float]) -> Column:
    """Return a sorted array of all new values at which the outcome against `old` might change."""
    # A shortfall above 1/100 of the largest double overflows and falls into the worst band.
    estimates = [
        old
        - F.sign(old) * F.least(F.abs(old) * (band_edge / 100), F.lit(_MAX_FLOAT / 100))
        for band_edge in rules.BAND_EDGES.values()
    ]
    # Due to rounding, a difference exceeds a threshold starting halfway to the next double.
    estimates += [
        old - threshold - (math.nextafter(threshold, math.inf) - threshold) / 2
        for threshold in thresholds
    ]

    def get_neighboring_doubles(estimate: Column) -> Column:
        half_step = F.greatest(F.abs(estimate) * (math.ulp(1) / 2), F.lit(math.ulp(0)))
        steps = F.sequence(F.lit(-_HALF_STEPS), F.lit(_HALF_STEPS))
        return F.transform(steps, lambda step: estimate + step * half_step)

    neighbors = F.flatten(F.transform(F.array(estimates), get_neighboring_doubles))
    return F.sort_array(F.concat(F.lit(list(_VALUE_CLASS_BOUNDS)), neighbors))
