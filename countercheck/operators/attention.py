"""Find the pairs that need review, including discrepancies that the red lists do not flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.frames import pad_missing_groups
from countercheck.operators.reconciliation import Reconciliation
from countercheck.operators.summary import count_pairs_where
from countercheck.scale.ordered import top_n_per_group

PAIR_TEXT_COLUMNS = ("kpi_date", "kpi", "fact1", "fact2")
PREVIEW_ROWS = 100_000
SWEEP_THRESHOLDS = (0, 1, 10, 100, 1000)


def is_on_red_list(ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD) -> Column:
    """Return whether a pair is in a red band and its difference exceeds `ignore_threshold`."""
    return (F.col("deviation") > rules.RED_THRESHOLD) & (
        F.col("difference") > ignore_threshold
    )


def red_lists(
    pairs: DataFrame, ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Return the records of the six red lists, each list identified by `status` and `band`."""
    return pairs.filter(is_on_red_list(ignore_threshold)).select(
        *rules.RESULT_COLUMNS, "band"
    )


def preview_red_lists(
    red_pairs: DataFrame, rows_per_list: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top records of each red list by deviation, with a deterministic `list_rank`."""
    sort_order = [F.desc("deviation"), *PAIR_TEXT_COLUMNS]
    # Bucket the deviation in steps of one percent. Infinity and NaN share the first bucket.
    bucket = F.expr("-floor(100 * ln(least(deviation, 1e308)))")
    ranked = top_n_per_group(
        red_pairs, ["status", "band"], sort_order, rows_per_list, bucket
    )
    return ranked.withColumnRenamed("position", "list_rank")


def threshold_sweep(
    reconciliation: Reconciliation, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the pairs and KPIs that each red list would contain at each ignore threshold.

    Pairs are counted per KPI for all thresholds at once, so extra thresholds shuffle no extra rows.
    """
    red_pairs = reconciliation.weighted_pairs(thresholds).filter(
        F.col("deviation") > rules.RED_THRESHOLD
    )
    threshold_by_column = {
        f"above_{i}": threshold for i, threshold in enumerate(thresholds)
    }
    per_kpi = red_pairs.groupBy("status", "band", "kpi").agg(
        *(
            count_pairs_where(f"difference > {limit}", name)
            for name, limit in threshold_by_column.items()
        )
    )
    count_structs = [
        F.expr(
            f"""struct({limit} AS ignore_threshold, coalesce(sum({name}), 0) AS pair_count,
                       count_if({name} > 0) AS kpi_count)"""
        )
        for name, limit in threshold_by_column.items()
    ]
    return (
        pad_missing_groups(per_kpi, status=rules.STATUSES, band=rules.RED_BANDS)
        .groupBy("status", "band")
        .agg(F.array(count_structs).alias("outcomes"))
        .select("status", "band", F.inline("outcomes"))
    )


def find_undetermined_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs with a null deviation and the `reason`. They count as present but have no band."""
    reason = F.expr("""CASE WHEN fact1 IS NULL THEN 'baseline_null'
                WHEN old IS NULL THEN 'baseline_unparsable'
                WHEN fact2 IS NULL THEN 'candidate_null'
                WHEN new IS NULL THEN 'candidate_unparsable'
                WHEN new = 0 THEN 'both_zero'
                ELSE 'baseline_zero' END AS reason""")
    return pairs.filter("deviation IS NULL").select(
        *PAIR_TEXT_COLUMNS, "status", reason
    )


def find_unflagged_discrepancies(
    pairs: DataFrame, ignore_threshold: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Return large discrepancies the red lists miss because the deviation or difference is negative.

    Either the candidate value is too high, or it is too low against a negative baseline.
    """
    is_large = (F.abs("deviation") > rules.RED_THRESHOLD) & (
        F.abs("difference") > ignore_threshold
    )
    both_finite = facts.is_finite("old") & facts.is_finite("new")
    return pairs.filter(
        both_finite & is_large & F.expr("deviation < 0 OR difference < 0")
    ).selectExpr(
        *rules.RESULT_COLUMNS,
        "if(difference < 0, 'overstated', 'negative_baseline') AS reason",
    )
