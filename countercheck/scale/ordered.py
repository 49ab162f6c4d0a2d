"""Window functions over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck.scale import skew
from countercheck.scale.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
# Rank each group in a single task if its candidate row count is at most this multiple of the limit.
_MAX_OVERFETCH_FACTOR = 16


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    tier: Column,
) -> DataFrame:
    """Return the first `limit` rows per group with a 1-based `position`. Assumes few groups.

    `tier` must be numeric, have a bounded range and be non-decreasing along `order`. Row counts per
    tier identify the tiers that contain the top rows, and only those are shuffled and ranked, once.
    """
    tiered = materialize(rows.withColumn("tier", tier))
    running_count = F.sum("count").over(Window.partitionBy(*group).orderBy("tier"))
    tier_counts = (
        tiered.groupBy(*group, "tier").count().withColumn("so_far", running_count)
    )
    top_tiers = tier_counts.filter(F.col("so_far") - F.col("count") < limit)
    cutoffs = top_tiers.groupBy(*group).agg(F.max("tier"), F.max("so_far")).collect()

    is_candidate = F.lit(False)
    for *group_values, max_tier, _ in cutoffs:
        in_group = F.struct(*group) == F.struct(*map(F.lit, group_values))
        is_candidate |= in_group & (F.col("tier") <= max_tier)
    has_many_ties = any(
        candidate_count > _MAX_OVERFETCH_FACTOR * limit
        for *_, candidate_count in cutoffs
    )
    scan_fn = scan_in_pieces if has_many_ties else _scan
    ranked = scan_fn(
        tiered.filter(is_candidate).drop("tier"), list(group), order, (), ()
    )
    top_rows = ranked.filter(F.col("position") <= limit)
    return top_rows.withColumn("position", F.col("position").cast("int"))


def add_running_columns(
    rows: DataFrame,
    distribution: skew.KeyDistribution,
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers, running sums and lead values within each group of `distribution.keys`.

    Adds `position` (1-based), `running_<c>` and `total_<c>` for each column in `sums`, and
    `next_<c>` for each column in `leads`. `order` must have no ties, and the group, sum and lead
    columns must be non-null. Hot keys use `scan_in_pieces`; all others use a plain window.
    """
    group = list(distribution.keys)
    if not distribution.has_hot_keys:
        return _scan(rows, group, order, sums, leads)
    regular_rows = _scan(rows.filter(~distribution.is_hot()), group, order, sums, leads)
    hot_rows = scan_in_pieces(
        rows.filter(distribution.is_hot()), group, order, sums, leads
    )
    return regular_rows.unionByName(hot_rows)


def scan_in_pieces(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Add the same columns as `add_running_columns` for groups that are known to be large.

    Uses a two-phase prefix sum: the groups are range-partitioned, scanned in parallel and then
    adjusted using one summary row per group and partition.
    """
    partition_keys = [*group, "piece"]
    partitioned = rows.repartitionByRange(*group, *order).withColumns(
        {"piece": F.spark_partition_id(), "rows": F.lit(1)}
    )
    # Range bounds differ between evaluations, so both uses below must read one materialized result.
    scanned = materialize(
        _scan(partitioned, partition_keys, order, ["rows", *sums], leads)
    )

    window = Window.partitionBy(*group).orderBy("piece")
    preceding_window = window.rowsBetween(_START, -1)
    full_window = window.rowsBetween(_START, _END)
    partition_offsets = scanned.filter("position = 1").select(
        *partition_keys,
        *(
            F.coalesce(F.sum(f"total_{name}").over(preceding_window), F.lit(0)).alias(
                f"earlier_{name}"
            )
            for name in ("rows", *sums)
        ),
        *(
            F.sum(f"total_{name}").over(full_window).alias(f"whole_{name}")
            for name in sums
        ),
        *(F.lead(name).over(window).alias(f"beyond_{name}") for name in leads),
    )

    adjusted_columns = {"position": F.expr("earlier_rows + position")}
    for name in sums:
        adjusted_columns[f"running_{name}"] = F.expr(f"earlier_{name} + running_{name}")
        adjusted_columns[f"total_{name}"] = F.col(f"whole_{name}")
    for name in leads:
        adjusted_columns[f"next_{name}"] = F.coalesce(f"next_{name}", f"beyond_{name}")
    return (
        scanned.join(partition_offsets, partition_keys)
        .withColumns(adjusted_columns)
        .select(*rows.columns, *adjusted_columns)
    )


def _scan(
    rows: DataFrame,
    group: list[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
    leads: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    window_columns = {"position": F.row_number().over(window).cast("bigint")}
    for name in sums:
        window_columns[f"running_{name}"] = F.sum(name).over(
            window.rowsBetween(_START, 0)
        )
        window_columns[f"total_{name}"] = F.sum(name).over(
            window.rowsBetween(_START, _END)
        )
    for name in leads:
        window_columns[f"next_{name}"] = F.lead(name).over(window)
    return rows.withColumns(window_columns)
