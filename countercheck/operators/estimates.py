"""Sketches and samples for quick estimates before a full comparison and for manual review."""

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts, names
from countercheck.operators.attention import PAIR_TEXT_COLUMNS
from countercheck.operators.frames import union_by_name, pad_missing_groups
from countercheck.operators.standing import compute_kpi_health

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^15 registers give a standard error near 0.6 percent in at most 32 KiB per sketch.
_SKETCH_BITS = 15
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000


def estimate_kpi_coverage(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Estimate the distinct KPI count per domain for each system and for their union.

    The row with a null domain is the grand total. Only HyperLogLog sketches are shuffled;
    `either_kpis` and the total are computed by merging them.
    """
    hashed_df = union_by_name(
        baseline.selectExpr("kpi", "xxhash64(kpi) AS old"),
        candidate.selectExpr("kpi", "xxhash64(kpi) AS new"),
    )
    domain_sketches = (
        hashed_df.where("kpi IS NOT NULL")
        .groupBy(names.parse_dimensions("kpi")["kpi_domain"].alias("kpi_domain"))
        .agg(
            *(
                F.hll_sketch_agg(side, _SKETCH_BITS).alias(side)
                for side in ("old", "new")
            )
        )
    )
    total_sketches = domain_sketches.agg(
        *(F.hll_union_agg(side).alias(side) for side in ("old", "new"))
    )
    return union_by_name(domain_sketches, total_sketches).select(
        "kpi_domain",
        F.hll_sketch_estimate("old").alias("baseline_kpis"),
        F.hll_sketch_estimate("new").alias("candidate_kpis"),
        F.hll_sketch_estimate(F.hll_union("old", "new")).alias("either_kpis"),
    )


def estimate_deviation_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite deviations per status, using a mergeable sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        pairs.where(facts.is_finite("deviation"))
        .groupBy("status")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.percentile_approx("deviation", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return quantiles_df.select(
        "status", "pair_count", exploded_estimates.alias("pct_point", "estimate")
    ).select("status", "pct_point", "pair_count", "estimate")


def sampled_red_share(
    baseline: DataFrame,
    candidate: DataFrame,
    report_kpis: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate the percentage of red KPIs per status from a sample of the KPIs in both systems.

    Sampling is based on a hash of the KPI name, so every table selects the same KPIs and is
    filtered before any shuffle.
    """
    in_sample = _uniform_hash(seed, "kpi") < fraction
    sampled_dfs = (df.where(in_sample) for df in (baseline, candidate, report_kpis))
    health_df = compute_kpi_health(*sampled_dfs).where("in_baseline AND in_candidate")
    status_df = health_df.select(
        facts.criticality_status("listed").alias("status"), "red"
    )
    return (
        pad_missing_groups(status_df, status=rules.STATUSES)
        .groupBy("status")
        .agg(F.expr("count(red) AS sampled_kpis"), F.expr("count_if(red) AS red_kpis"))
        .withColumn("red_pct", F.expr("try_divide(100 * red_kpis, sampled_kpis)"))
    )


def sample_for_review(
    pairs: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of pairs, stratified by status and band and independent of row order.

    Uses bottom-k sampling on each pair's hash (`lot`). `pairs` is evaluated only once: each task
    counts its own pairs and emits only the lowest `per_stratum` hashes of each stratum.
    """
    stratum_cols = ["status", "band"]
    # xxhash64 skips nulls, so add null flags to distinguish pairs that differ only in null position.
    sample_key = _uniform_hash(
        seed, *PAIR_TEXT_COLUMNS, *(F.isnull(name) for name in PAIR_TEXT_COLUMNS)
    )
    keyed_df = pairs.select(
        *PAIR_TEXT_COLUMNS,
        *stratum_cols,
        sample_key.alias("lot"),
        F.expr("1L AS pairs")
    )

    def sample_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reservoir = []
        for batch in batches:
            pdf = pd.concat([*reservoir, batch]).sort_values("lot", ignore_index=True)
            strata = pdf.groupby(stratum_cols)
            rank = strata.cumcount()
            pdf["pairs"] = strata["pairs"].transform("sum").where(rank == 0, 0)
            reservoir = [pdf[rank < per_stratum]]
        yield from reservoir

    stratum_window = Window.partitionBy(*stratum_cols)
    return (
        keyed_df.mapInPandas(sample_partition, keyed_df.schema)
        .withColumn("stratum_pairs", F.sum("pairs").over(stratum_window))
        .withColumn(
            "draw",
            F.row_number().over(stratum_window.orderBy("lot", *PAIR_TEXT_COLUMNS)),
        )
        .where(F.col("draw") <= per_stratum)
        .select(*PAIR_TEXT_COLUMNS, *stratum_cols, "stratum_pairs")
    )


def _uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic value uniformly distributed between 0 and 1."""
    return F.xxhash64(F.lit(seed), *cols) / 2.0**64 + 0.5
