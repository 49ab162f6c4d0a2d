"""Resolve large groups of near-duplicates by comparing each set with a single pivot set.

Two sets that contain a and b of a pivot's p shingles share at least a + b - p shingles. Sets that
are close enough to the pivot therefore form a clique, whose links can be counted without pairwise
comparisons. The result is correct for any pivot; a better pivot only gives a larger clique.

See `jaccard_join` for the definitions of home, host and guest.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck.scale import skew
from countercheck.scale.scratch import materialize, release

# A host is hot, and is searched for a clique, if its home sets fill more than this many chunks.
_HOT_HOST_CHUNKS = 2


def resolve_cliques(
    candidates: DataFrame,
    assignments: DataFrame,
    host_distribution: skew.KeyDistribution,
    chunk_weight: int,
    threshold: Fraction,
) -> tuple[DataFrame, DataFrame]:
    """Return (digest, links, root) within cliques, and `assignments` with a `resident` flag.

    `resident` marks the sets that must still be compared with every set on their host: those
    outside the host's clique or, if it has no clique, its home sets. `host_distribution` is the
    key distribution of `assignments` by host.
    """
    hot_hosts = materialize(
        assignments.groupBy("host")
        .agg(
            F.expr("sum(if(at_home, weight, 0)) AS home_weight"),
            F.expr("sum(if(at_home, 0, weight)) AS guest_weight"),
        )
        .filter(F.col("home_weight") > _HOT_HOST_CHUNKS * chunk_weight)
    )
    if hot_hosts.isEmpty():
        release(hot_hosts)
        empty_links = assignments.limit(0).selectExpr(
            "digest", "0L AS links", "digest AS root"
        )
        return empty_links, assignments.withColumn("resident", F.col("at_home"))

    hot_sets = skew.salted_lookup_join(
        assignments, hot_hosts, host_distribution, "inner"
    ).join(candidates, "digest")
    members = materialize(
        skew.salted_lookup_join(
            hot_sets,
            _compute_pivots(hot_sets, chunk_weight),
            host_distribution,
            "inner",
        )
        .filter(_is_close_to_pivot(threshold))
        .select("digest", "host", "at_home", "weight", "copies", "guest_weight")
    )
    # Skip cliques that weigh no more than the host's guest sets: using them would not reduce the
    # total weight of the resident sets left to compare.
    cliques = materialize(
        members.groupBy("host")
        .agg(
            F.expr("sum(weight) > max(guest_weight) AS pays"),
            F.expr("sum(copies) AS all_copies"),
            F.expr("sum(if(at_home, copies, 0)) AS home_copies"),
            F.expr("min(digest) AS root"),
        )
        .filter("pays")
    )
    links = skew.salted_lookup_join(
        members, cliques, host_distribution, "inner"
    ).selectExpr(
        "digest", "if(at_home, all_copies - copies, home_copies) AS links", "root"
    )
    with_membership = skew.salted_lookup_join(
        assignments, cliques, host_distribution
    ).join(
        members.selectExpr("digest", "host", "true AS member"),
        ["digest", "host"],
        "left",
    )
    is_resident = F.expr("if(pays, member IS NULL, at_home) AS resident")
    results = materialize(links), materialize(
        with_membership.select(*assignments.columns, is_resident)
    )
    release(hot_hosts, members, cliques)
    return results


def decode_shingles(prefixes: pa.Array, suffixes: pa.Array) -> list[np.ndarray]:
    """Rebuild each candidate set's shared shingles from its prefix and binary-encoded suffix."""
    parts = zip(prefixes.to_numpy(zero_copy_only=False), suffixes.to_pylist())
    return [
        np.append(prefix, np.frombuffer(suffix, np.int64)) for prefix, suffix in parts
    ]


def _compute_pivots(hot_sets: DataFrame, chunk_weight: int) -> DataFrame:
    """Return (host, pivot): the shingles in a majority of a one-chunk sample of its home sets."""

    def build_pivot(table: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(decode_shingles(table["prefix"], table["rest"]))
        shingles, counts = np.unique(all_shingles, return_counts=True)
        pivot = shingles[2 * counts > len(table)].tobytes()
        return pa.table({"host": table["host"][:1], "pivot": [pivot]})

    in_first_chunk = (
        f"at_home AND pmod(xxhash64(digest), home_weight div {chunk_weight}) = 0"
    )
    by_host = (
        hot_sets.filter(in_first_chunk).select("host", "prefix", "rest").groupBy("host")
    )
    return by_host.applyInArrow(build_pivot, "host long, pivot binary")


def _is_close_to_pivot(threshold: Fraction) -> Column:
    """Test whether a set overlaps the pivot enough to be similar to any other set that passes.

    Each set must account for its own half of the overlap that a pair needs to reach `threshold`.
    """

    @F.arrow_udf("long")
    def count_overlap(
        prefixes: pa.Array, suffixes: pa.Array, pivots: pa.Array
    ) -> pa.Array:
        pairs = zip(decode_shingles(prefixes, suffixes), pivots.to_pylist())
        counts = [
            np.isin(shingles, np.frombuffer(pivot, np.int64), True).sum()
            for shingles, pivot in pairs
        ]
        return pa.array(counts, pa.int64())

    overlap_bound = 2 * count_overlap("prefix", "rest", "pivot") - F.expr(
        "length(`pivot`) div 8"
    )
    return (
        threshold.numerator + threshold.denominator
    ) * overlap_bound >= 2 * threshold.numerator * F.col("size")
