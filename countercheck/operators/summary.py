"""Row counts and percentages per status. Each result is computed in a single aggregation.

`pairs` is `Reconciliation.weighted_pairs` and `ledger` is `Reconciliation.weighted_ledger`.
Unweighted pairs and ledgers also work if a `weight` column of 1 is added.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.frames import union_by_name, pad_missing_groups

_POSITIVE_BANDS = (*rules.YELLOW_BANDS, *rules.RED_BANDS)


def summarize(ledger: DataFrame) -> DataFrame:
    """Return row counts and the percentage of pairs in each band for both statuses.

    Percentages are NaN when there are no pairs. Pairs with a null deviation count only toward the
    denominator, so the percentages may sum to less than 100.
    """
    return _aggregate_counts(pad_missing_groups(ledger, status=rules.STATUSES)).select(
        "status",
        "baseline_rows",
        "present_rows",
        "absent_rows",
        _band_pct_column("nonpositive", ["ok"]),
        _band_pct_column("positive", _POSITIVE_BANDS),
        *(_band_pct_column(band, [band]) for band in _POSITIVE_BANDS),
    )


def summarize_by_comparison(ledger: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return row counts and yellow and red percentages per comparison and status.

    `comparisons` holds distinct values of the reconciliation's scope columns. Each comparison is
    reported for both statuses, even if it has no ledger rows.
    """
    scope_columns = comparisons.columns
    expected_groups = comparisons.withColumn(
        "status", F.explode(F.lit(list(rules.STATUSES)))
    )
    counts = _aggregate_counts(union_by_name(ledger, expected_groups), scope_columns)
    return counts.join(comparisons, scope_columns, "left_semi").select(
        *scope_columns,
        "status",
        "baseline_rows",
        "present_rows",
        "absent_rows",
        _band_pct_column("yellow", rules.YELLOW_BANDS),
        _band_pct_column("red", rules.RED_BANDS),
    )


def sign_split(pairs: DataFrame) -> DataFrame:
    """Count pairs with a positive, non-positive, zero or undetermined deviation per status.

    `positive_floor` is the positive count clamped to a minimum of 1 to avoid division by zero.
    """
    counts = (
        pad_missing_groups(pairs, status=rules.STATUSES)
        .groupBy("status")
        .agg(count_pairs_where("deviation = 0", "zero_rows"), *_band_count_columns())
    )
    positive_count_sql = _band_sum_sql(_POSITIVE_BANDS)
    return counts.select(
        "status",
        "present_rows",
        F.expr("ok_rows AS nonpositive_rows"),
        "zero_rows",
        F.expr(f"{positive_count_sql} AS positive_rows"),
        F.expr(f"{_band_sum_sql([rules.NO_BAND])} AS undetermined_rows"),
        F.expr(f"greatest({positive_count_sql}, 1) AS positive_floor"),
        _band_pct_column("nonpositive", ["ok"]),
        _band_pct_column("positive", _POSITIVE_BANDS),
    )


def band_shares(pairs: DataFrame) -> DataFrame:
    """Return the pair count and percentage for every status and band, including empty groups."""
    map_entries = ", ".join(f"'{band}', {band}_rows" for band in rules.BANDS)
    return (
        pad_missing_groups(pairs, status=rules.STATUSES)
        .groupBy("status")
        .agg(*_band_count_columns())
        .selectExpr(
            "status",
            "present_rows",
            f"explode(map({map_entries})) AS (band, pair_count)",
        )
        .withColumn("share_pct", facts.percentage("pair_count", "present_rows"))
        .drop("present_rows")
    )


def count_pairs_where(condition: str, alias: str) -> Column:
    """Return an aggregate column named `alias`: the weighted count of pairs matching a SQL filter."""
    return F.expr(f"coalesce(sum(weight) FILTER (WHERE {condition}), 0) AS {alias}")


def _aggregate_counts(
    ledger: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    return ledger.groupBy(*scope_columns, "status").agg(
        F.expr("count_if(counted) AS baseline_rows"),
        F.expr("count_if(absent) AS absent_rows"),
        *_band_count_columns(),
    )


def _band_count_columns() -> list[Column]:
    counts = [
        count_pairs_where(f"band = '{band}'", f"{band}_rows") for band in rules.BANDS
    ]
    return [count_pairs_where("band IS NOT NULL", "present_rows"), *counts]


def _band_sum_sql(bands: Iterable[str]) -> str:
    return " + ".join(f"{band}_rows" for band in bands)


def _band_pct_column(prefix: str, bands: Iterable[str]) -> Column:
    return facts.percentage(_band_sum_sql(bands), "present_rows").alias(f"{prefix}_pct")
