"""Iterative graph algorithms over links between KPI names, with no depth limit.

Each loop runs to convergence, materializing its state on shared storage after every iteration and
releasing superseded state. Hot keys are detected again before every join, since a traversal can
create new ones.
"""

import itertools
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.scale import skew
from countercheck.scale.scratch import materialize, release

# A search compacts its per-iteration tables once it has this many, to keep query plans small.
_MOST_PASS_TABLES = 8


class Edges(NamedTuple):
    """A materialized edge table (source, target, ...) and an upper bound on its row count."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, rows: DataFrame) -> "Edges":
        materialized = materialize(rows)
        return cls(materialized, materialized.count())

    def load(self, endpoint: str) -> skew.KeyDistribution:
        """Measure the key distribution of the edges on the `endpoint` column."""
        return skew.measure(self.rows, [endpoint], at_most=self.size)


class ContractedGraph(NamedTuple):
    """A directed graph in which every node with in-degree 1 is contracted into its anchor.

    `members` (node, anchor, depth) maps each node with an incoming edge to its anchor. A junction
    (in-degree above 1) is its own anchor at depth 0. `edges` (source, target, length) connect
    anchors to junctions.
    """

    members: DataFrame
    edges: Edges


def resolve_chains(edges: Edges) -> DataFrame:
    """Resolve each source to the end of its chain. `edges` must have at most one edge per source.

    Returns (source, target, hops) with the terminal node as `target`. Target and hops are null for
    nodes in or leading into a cycle. Pointer jumping doubles the distance in each iteration, so a
    chain of n edges takes about log2(n) iterations.
    """
    unresolved = edges.rows.selectExpr(
        "source", "target", "1L AS hops", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    for iteration in itertools.count(1):
        successors = reduce(DataFrame.union, resolved, unresolved).selectExpr(
            "source AS target", "struct(target, hops, arrived) AS onward"
        )
        distribution = skew.measure(unresolved, ["target"], at_most=edges.size)
        jumps = materialize(
            skew.salted_lookup_join(unresolved, successors, distribution).selectExpr(
                "source",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.arrived, true) AS arrived",
            )
        )
        resolved.append(jumps.filter("arrived"))
        unresolved = jumps.filter("NOT arrived")
        # Chains of up to 2^iteration - 1 hops are now resolved, and any longer chain has a suffix of
        # exactly that length. If there is none, every unresolved node is in or leads into a cycle.
        if resolved[-1].filter(f"hops = {2**iteration - 1}").isEmpty():
            break
    return reduce(DataFrame.union, resolved, unresolved).selectExpr(
        "source",
        "if(arrived, target, NULL) AS target",
        "if(arrived, hops, NULL) AS hops",
    )


def contract_trees(edges: Edges) -> ContractedGraph:
    """Contract the chains and trees in `edges`, which must be distinct.

    A search on the result visits only junctions, so long chains add no iterations and a hub's whole
    subtree counts as one node. Cycles with no incoming edge are dropped.
    """
    incoming_aggs = F.expr("min(source) AS source"), F.expr("count(*) AS ways")
    in_degrees = materialize(edges.rows.groupBy("target").agg(*incoming_aggs))
    parent_edges = in_degrees.filter("ways = 1").selectExpr(
        "target AS source", "source AS target"
    )
    chains = resolve_chains(Edges(parent_edges, edges.size))
    junctions = in_degrees.filter("ways > 1").select("target")
    members = chains.filter("target IS NOT NULL").union(
        junctions.selectExpr("target AS source", "target", "0L AS hops")
    )

    junction_edges = skew.salted_lookup_join(
        edges.rows, junctions, edges.load("target"), "left_semi"
    )
    anchors = chains.selectExpr("source", "struct(target, hops) AS above")
    contracted_edges = (
        skew.salted_lookup_join(junction_edges, anchors, edges.load("source"))
        .selectExpr(
            "if(above IS NULL, source, above.target) AS source",
            "target",
            "coalesce(above.hops, 0) + 1 AS length",
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )
    return ContractedGraph(
        members.toDF("node", "anchor", "depth"), Edges.store(contracted_edges)
    )


def shortest_paths(seeds: DataFrame, edges: Edges, per_origin: bool) -> DataFrame:
    """Find shortest paths from `seeds` (origin, node, distance) over `edges` (source, target, length).

    If `per_origin`, returns the minimum distance for each origin and reachable node. Otherwise
    returns the nearest origin for each node, breaking ties by code point order.
    """
    group_keys = ["origin", "node"] if per_origin else ["node"]
    columns = ["distance", "origin", "node", "fresh"]

    def select_best_paths(*tables: DataFrame) -> DataFrame:
        """Keep the best path per group. Known paths win ties, so only improvements stay `fresh`."""
        paths = reduce(DataFrame.union, tables).groupBy(*group_keys)
        return paths.agg(F.min(F.struct(*columns)).alias("best")).select("best.*")

    known_paths: list[DataFrame] = []
    new_paths = seeds.withColumn("fresh", F.lit(True)).select(columns)
    while True:
        improved = (
            select_best_paths(new_paths, *known_paths)
            .filter("fresh")
            .withColumn("fresh", F.lit(False))
        )
        improved = materialize(improved)
        if len(known_paths) == _MOST_PASS_TABLES:
            compacted = materialize(select_best_paths(*known_paths))
            release(*known_paths)
            known_paths = [compacted]
        known_paths.append(improved)
        frontier = improved.selectExpr("distance", "origin", "node AS source")
        grid = skew.Grid.measure(frontier, edges.rows, ["source"])
        if grid.left_load.rows == 0:
            return select_best_paths(*known_paths).select("origin", "node", "distance")
        new_paths = grid.join(frontier, edges.rows).selectExpr(
            "distance + length AS distance", "origin", "target AS node", "true AS fresh"
        )


def connected_components(edges: Edges, min_slice_rows: int = 0) -> DataFrame:
    """Label each node of undirected `edges` with the smallest name in its connected component.

    Returns (node, component) for all nodes except the smallest of each component. In each iteration
    every node takes its smallest neighbour as parent, parent pointers are shortcut by one level and
    the other edges are moved to the parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components"). The edge count never grows, and the iteration count is polylogarithmic.
    """
    ordered_endpoints = (
        "greatest(source, target) AS high",
        "least(source, target) AS low",
    )
    current_edges = edges.rows.filter("source <> target").selectExpr(*ordered_endpoints)
    while True:
        parents = current_edges.groupBy("high").agg(F.min("low"))
        with_parents = current_edges.select("high", "low")
        for endpoint in ("high", "low"):
            distribution = skew.measure(
                current_edges, [endpoint], edges.size, min_slice_rows
            )
            with_parents = skew.salted_lookup_join(
                with_parents, parents.toDF(endpoint, f"{endpoint}_hook"), distribution
            )
        previous_edges = current_edges
        current_edges = materialize(
            with_parents.selectExpr(
                "if(low = high_hook, high, high_hook) AS source",
                "coalesce(low_hook, low) AS target",
                "low <> high_hook OR low_hook IS NOT NULL AS moved",
            )
            .filter("source <> target")
            .selectExpr(*ordered_endpoints, "moved")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        release(previous_edges)
        if current_edges.filter("moved").isEmpty():
            return current_edges.selectExpr("high AS node", "low AS component")
