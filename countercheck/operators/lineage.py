"""Lineage analysis of reconciliation results, based on the formula dependencies between KPIs.

A `lineage` row (kpi, input_kpi) means that `kpi` is computed from `input_kpi`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.operators.frames import set_digest, union_by_name
from countercheck.scale import graphs, skew
from countercheck.scale.scratch import materialize


def find_inherited_criticality(
    report_kpis: DataFrame, lineage: DataFrame, candidate: DataFrame
) -> DataFrame:
    """Find the unlisted KPIs that reports transitively depend on, and whether they were migrated.

    `needed_by` is the nearest listed KPI, `distance` hops away. Ties are broken by name.
    """
    listed_kpis = report_kpis.select("kpi").distinct()
    dependencies = lineage.filter("kpi <> input_kpi").selectExpr(
        "kpi AS source", "input_kpi AS target"
    )
    # Drop edges into listed KPIs: the path from the nearest listed KPI never passes through another.
    dependencies = skew.distinct_lookup_join(
        dependencies, listed_kpis.toDF("target"), ["target"], "left_anti"
    )
    members, edges = graphs.contract_trees(graphs.Edges.store(dependencies))

    first_hops = skew.salted_lookup_join(
        edges.rows, listed_kpis.toDF("source"), edges.load("source"), "left_semi"
    )
    initial_frontier = first_hops.selectExpr(
        "source AS origin", "target AS node", "length AS distance"
    )
    anchor_distances = graphs.shortest_paths(
        initial_frontier, edges, per_origin=False
    ).union(listed_kpis.selectExpr("kpi AS origin", "kpi AS node", "0L AS distance"))
    anchor_distances = anchor_distances.withColumnRenamed("node", "anchor")
    upstream_kpis = skew.salted_lookup_join(
        members, anchor_distances, skew.measure(members, ["anchor"]), "inner"
    )
    candidate_kpis = candidate.selectExpr("kpi AS node", "true AS delivered").distinct()
    return upstream_kpis.join(candidate_kpis, "node", "left").selectExpr(
        "node AS kpi",
        "int(distance + depth) AS distance",
        "origin AS needed_by",
        "delivered IS NOT NULL AS in_candidate",
    )


def group_red_incidents(kpi_health: DataFrame, lineage: DataFrame) -> DataFrame:
    """Group red KPIs into incidents by connected component, each named after its first KPI."""
    red_nodes = materialize(kpi_health.filter("red").selectExpr("kpi AS node"))
    components = graphs.connected_components(_build_red_edges(red_nodes, lineage))
    members = red_nodes.join(components, "node", "left").selectExpr(
        "node AS kpi", "coalesce(component, node) AS incident"
    )
    other_members = components.selectExpr("component AS incident")
    incident_distribution = skew.measure(other_members, ["incident"])
    members_with_counts = skew.salted_lookup_join(
        members, other_members.groupBy("incident").count(), incident_distribution
    )
    return members_with_counts.selectExpr(
        "kpi", "incident", "coalesce(count, 0) + 1 AS incident_size"
    )


def find_red_root_causes(kpi_health: DataFrame, lineage: DataFrame) -> DataFrame:
    """Find red KPIs with no red input, and count the downstream red KPIs that each may explain.

    Enumerating every (root, descendant) pair would be quadratic when many roots feed one hub.
    Instead, each tree is aggregated once at its anchor, and roots with the same outgoing edges to
    junctions share one traversal. See `graphs.ContractedGraph` for these terms.
    """
    red_nodes = materialize(
        kpi_health.filter("red").selectExpr("kpi AS node", "listed")
    )
    red_edges = _build_red_edges(red_nodes, lineage)
    roots = red_nodes.join(
        red_edges.rows.selectExpr("target AS node").distinct(), "node", "left_anti"
    )
    roots = roots.selectExpr("node AS root_kpi")
    graph = graphs.contract_trees(red_edges)
    tree_totals = (
        graph.members.join(red_nodes, "node")
        .groupBy("anchor")
        .agg(
            F.expr("count(*) AS kpis"),
            F.expr("count_if(listed) AS critical"),
            F.expr("max(depth) AS depth"),
        )
    )
    root_tree_totals = tree_totals.withColumnRenamed("anchor", "root_kpi")
    reachable_tree_totals = _aggregate_reachable_trees(roots, graph.edges, tree_totals)
    return (
        union_by_name(
            roots.withColumn("is_root", F.lit(True)),
            root_tree_totals,
            reachable_tree_totals,
        )
        .groupBy("root_kpi")
        .agg(
            F.expr("coalesce(sum(kpis), 0) AS explained_kpis"),
            F.expr("coalesce(sum(critical), 0) AS explained_critical"),
            F.expr("int(coalesce(max(depth), 0)) AS depth"),
            F.max("is_root").alias("is_root"),
        )
        .filter("is_root")
        .drop("is_root")
    )


def _build_red_edges(red_nodes: DataFrame, lineage: DataFrame) -> graphs.Edges:
    """Build the distinct edges from each red input to the red KPIs computed from it."""
    edges_df = lineage.filter("kpi <> input_kpi").selectExpr(
        "input_kpi AS source", "kpi AS target"
    )
    edge_distribution, *endpoint_distributions = skew.measure_key_distributions(
        (edges_df, ["source", "target"]), (edges_df, ["source"]), (edges_df, ["target"])
    )
    edges_df = edge_distribution.without_hot_copies(edges_df)
    for distribution in endpoint_distributions:
        edges_df = skew.salted_lookup_join(
            edges_df,
            red_nodes.select("node").toDF(*distribution.keys),
            distribution,
            "left_semi",
        )
    return graphs.Edges.store(edges_df.distinct())


def _aggregate_reachable_trees(
    roots: DataFrame, edges: graphs.Edges, tree_totals: DataFrame
) -> DataFrame:
    """Aggregate (kpis, critical, depth) per root over the trees at all reachable junctions.

    Each traversal is keyed by `origin`, a 128-bit digest of the root's outgoing edges, with their
    lengths taken relative to the shortest one.
    """
    source_distribution = edges.load("source")
    min_lengths = edges.rows.groupBy("source").agg(F.min("length").alias("lead_in"))
    root_min_lengths = min_lengths.join(roots.toDF("source"), "source")
    root_edges = skew.salted_lookup_join(
        edges.rows, root_min_lengths, source_distribution, "inner"
    ).selectExpr("source", "lead_in", "target AS node", "length - lead_in AS distance")
    root_digests = materialize(
        root_edges.groupBy("source", "lead_in").agg(
            set_digest("node", "distance").alias("origin")
        )
    )
    initial_frontier = skew.salted_lookup_join(
        root_edges,
        root_digests.select("source", "origin"),
        source_distribution,
        "inner",
    )
    reachable = graphs.shortest_paths(initial_frontier, edges, per_origin=True)
    reachable = reachable.withColumnRenamed("node", "anchor")

    anchor_distribution, origin_distribution = skew.measure_key_distributions(
        (reachable, ["anchor"]), (root_digests, ["origin"])
    )
    origin_totals = (
        skew.salted_lookup_join(reachable, tree_totals, anchor_distribution, "inner")
        .groupBy("origin")
        .agg(
            F.expr("sum(kpis) AS kpis"),
            F.expr("sum(critical) AS critical"),
            F.expr("max(distance + depth) AS depth"),
        )
    )
    return skew.salted_lookup_join(
        root_digests, origin_totals, origin_distribution, "inner"
    ).selectExpr("source AS root_kpi", "kpis", "critical", "lead_in + depth AS depth")
