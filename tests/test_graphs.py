"""Tests for graph traversals, checked against plain Python reference implementations."""

import itertools
import random

import pytest

from countercheck.operators import lineage
from countercheck.scale import graphs
from countercheck.scale.scratch import materialize
from tests.support import assert_rows_equal, make_df


def store_edges(spark, edges) -> graphs.Edges:
    return graphs.Edges.store(make_df(spark, "source string, target string", edges))


def path(prefix: str, num_edges: int) -> list[tuple[str, str]]:
    return list(itertools.pairwise(f"{prefix}{n}" for n in range(num_edges + 1)))


@pytest.mark.parametrize("length", [0, 1, 3, 4, 70])
def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark, length):
    successors = dict([*path("chain", length), *path("loop", 6), ("loop6", "loop3")])

    def resolve_chain(node: str) -> tuple:
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    chains = graphs.resolve_chains(store_edges(spark, successors.items()))
    assert_rows_equal(chains, [(node, *resolve_chain(node)) for node in successors])


def test_connected_components_are_labeled_by_minimum_node(large):
    rng = random.Random(1)
    nodes = rng.sample([f"n{n}" for n in range(200)], 200)
    path_edges = itertools.pairwise(nodes[:80])
    star_edges = ((nodes[80], node) for node in nodes[81:140])
    edges = [
        *path_edges,
        *star_edges,
        *(rng.choices(nodes[140:], k=2) for _ in range(40)),
    ]

    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(graphs.connected_components(store_edges(large, edges)), expected)


def test_criticality_propagates_through_deep_lineage(spark):
    inherited_df = lineage.find_inherited_criticality(
        make_df(spark, "report_kpis", [("step0",)]),
        make_df(spark, "kpi_lineage", [*path("step", 200), ("step100", "step150")]),
        make_df(spark, "kpi_candidate", [("d", "step200")]),
    )
    expected = [
        (f"step{n}", n if n < 150 else n - 49, "step0", n == 200) for n in range(1, 201)
    ]
    assert_rows_equal(inherited_df, expected)


def test_root_cause_search_avoids_row_explosion_at_hub_node(spark):
    size = 20_000
    root_edges = spark.range(size).selectExpr(
        "'hub' AS kpi", "'root' || id AS input_kpi"
    )
    leaf_edges = spark.range(size).selectExpr(
        "'leaf' || id AS kpi", "'hub' AS input_kpi"
    )
    lineage_df = root_edges.union(leaf_edges)
    kpis = lineage_df.selectExpr("explode(array(kpi, input_kpi)) AS kpi").distinct()
    kpi_status = kpis.selectExpr("kpi", "true AS red", "kpi = 'leaf0' AS listed")
    root_causes = lineage.find_red_root_causes(kpi_status, lineage_df).drop("root_kpi")
    assert_rows_equal(
        root_causes.groupBy(root_causes.columns).count(), [(size + 1, 1, 2, size)]
    )


def test_materialized_rows_scale_linearly_with_edges_when_roots_share_hubs(
    spark, monkeypatch
):
    size, row_counts = 1000, []
    hubs = spark.range(size).selectExpr(
        "id", "explode(array('hub', 'other hub')) AS hub"
    )
    root_edges = hubs.selectExpr("hub AS kpi", "'root' || id AS input_kpi")
    lineage_df = root_edges.union(hubs.selectExpr("'leaf' || id", "hub"))
    kpis = lineage_df.selectExpr("explode(array(kpi, input_kpi)) AS kpi").distinct()

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    root_causes = lineage.find_red_root_causes(
        kpis.selectExpr("kpi", "true AS red", "false AS listed"), lineage_df
    )
    assert_rows_equal(
        root_causes.groupBy(root_causes.columns[1:]).count(), [(size + 2, 0, 2, size)]
    )
    assert sum(row_counts) < 3 * lineage_df.count()


def test_shortest_paths_finds_shorter_paths_in_later_iterations(spark):
    weighted_edges = [(*edge, 1) for edge in path("n", 11)] + [
        ("n0", f"n{n}", 2 * n) for n in (5, 10)
    ]
    edges = graphs.Edges.store(
        make_df(spark, "source string, target string, length bigint", weighted_edges)
    )
    start_nodes = make_df(
        spark, "origin string, node string, distance bigint", [("n0", "n0", 0)]
    )
    paths = graphs.shortest_paths(start_nodes, edges, per_origin=True)
    assert_rows_equal(paths, [("n0", f"n{n}", n) for n in range(12)])
