"""Iterative graph algorithms built from joins and aggregations.

Every iteration is checkpointed to shared storage, so plans stay short and a lost executor costs at most one
iteration. The convergence metric is observed during that write and needs no separate job. When an algorithm
finishes, its result is materialized and the intermediate checkpoints are released.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.session import Store, materialize, passing_steps


def _store_step(
    store: Store, frame: DataFrame, figure: Column
) -> tuple[DataFrame, float]:
    """Checkpoint `frame` and return it with the observed value of the aggregate `figure` (0 if there are no rows)."""
    observation = Observation()
    stored = store(frame.observe(observation, figure.alias("figure")))
    return stored, observation.get["figure"] or 0


def find_tree_roots(edges: DataFrame, store_result: Store = materialize) -> DataFrame:
    """Resolve edges (`node`, `parent`), one per node, to (`node`, `root`, `depth`), with nulls for cyclic ancestry.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the distance
    covered. A chain has nodes at every depth, so once an iteration resolves no new node, only cycles remain.
    """
    resolved_metric = F.count_if("at_root")
    initial_columns = {
        "ancestor": F.col("parent"),
        "depth": F.lit(1).cast("long"),
        "at_root": F.lit(False),
    }
    with passing_steps(edges.sparkSession) as store:
        paths = store(
            edges.withColumns(initial_columns).select("node", *initial_columns)
        )
        prev_resolved_count, resolved_count = -1, 0
        while resolved_count > prev_resolved_count:
            ancestor_paths = paths.select(
                F.col("node").alias("ancestor"),
                F.struct(*paths.columns).alias("onward"),
            )
            extended = join_dimension(
                paths.filter(~F.col("at_root")), ancestor_paths, ["ancestor"], "left"
            ).select(
                "node",
                F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
                (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
                F.coalesce("onward.at_root", F.lit(True)).alias("at_root"),
            )
            prev_resolved_count = resolved_count
            paths, resolved_count = _store_step(
                store, union_by_name(paths.filter("at_root"), extended), resolved_metric
            )
        root, depth = (
            F.when(F.col("at_root"), F.col(name)) for name in ("ancestor", "depth")
        )
        return store_result(
            paths.select("node", root.alias("root"), depth.alias("depth"))
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _relabel(frame: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader (component representative), if it has one."""
    joined = join_dimension(
        frame, leaders.withColumnRenamed("node", column), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (`node`, `component`) from undirected edges (`node`, `other`); a component's ID is one of its nodes.

    Uses randomised contraction: every node merges into the lowest-hashed of itself and its neighbours. The hash is
    salted per iteration, so any graph, even a long chain, shrinks by a steady fraction of its nodes each time.
    """
    with passing_steps(edges.sparkSession) as store:
        edges = store(edges)
        leader_mappings: list[DataFrame] = []
        edges_remaining = True
        while edges_remaining:
            hashed_node, hashed_neighbour = (
                F.struct(
                    F.xxhash64(name, F.lit(len(leader_mappings))).alias("lot"),
                    F.col(name).alias("name"),
                )
                for name in ("node", "other")
            )
            leader = F.min(F.least(hashed_node, hashed_neighbour))["name"]
            leaders = store(
                _symmetrize_edges(edges).groupBy("node").agg(leader.alias("leader"))
            )
            leader_mappings.append(leaders)
            contracted = (
                _relabel(_relabel(edges, "node", leaders), "other", leaders)
                .filter(F.col("node") != F.col("other"))
                .select(
                    F.least("node", "other").alias("node"),
                    F.greatest("node", "other").alias("other"),
                )
                .distinct()
            )
            edges, edges_remaining = _store_step(store, contracted, F.count("*"))

        leaders = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            relabelled = _relabel(
                mapping.withColumnRenamed("leader", "component"), "component", leaders
            )
            leaders = relabelled.withColumnRenamed("component", "leader")
        return materialize(leaders.select("node", F.col("leader").alias("component")))


def _member_node(column: str) -> Column:
    return F.struct(
        F.col(column).alias("member"), F.lit(None).cast("string").alias("hub")
    )


def _edge_length(edge: str) -> Column:
    """Return the edge length: 2 between two members, and 1 between a member and a group's hub node."""
    return F.when(
        F.isnull(f"{edge}.node.hub") & F.isnull(f"{edge}.other.hub"), 2
    ).otherwise(1)


def _build_group_edges(memberships: DataFrame) -> DataFrame:
    """Build bidirectional edges: none for singleton groups, a direct edge for pairs, and a hub for larger groups."""
    groups = memberships.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
    )
    pairs = groups.filter(F.col("size") == 2).select(
        _member_node("first").alias("node"), _member_node("last").alias("other")
    )
    hub = F.struct(
        F.when(F.lit(False), F.col("node")).alias("member"),
        F.col("group").cast("string").alias("hub"),
    )
    large_group_members = join_dimension(
        memberships, groups.filter(F.col("size") > 2), ["group"], "left_semi"
    )
    spokes = large_group_members.select(
        _member_node("node").alias("node"), hub.alias("other")
    )
    return _symmetrize_edges(
        union_by_name(pairs, spokes).filter(F.col("node") != F.col("other")).distinct()
    )


def _build_shortcut_edges(
    edges: DataFrame, terminals: DataFrame, store: Store
) -> DataFrame:
    """Build shortcut edges (`node`, `other`, `length`) to every node from the far end of each chain it lies on.

    A chain passes through member nodes of degree 2, excluding those in `terminals`.
    """
    chain_nodes = (
        edges.filter(F.isnull("other.hub"))
        .groupBy("other")
        .agg(
            F.count("*").alias("degree"),
            F.min("node").alias("first"),
            F.max("node").alias("last"),
        )
        .filter(F.col("degree") == 2)
        .join(terminals.select(F.col("node").alias("other")), "other", "left_anti")
    )
    edge = F.struct("node", "other").alias("node")
    next_node = F.when(F.col("node") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )
    next_edge = F.struct(F.col("other").alias("node"), next_node.alias("other")).alias(
        "parent"
    )
    last_edges = find_tree_roots(
        join_dimension(edges, chain_nodes, ["other"]).select(edge, next_edge), store
    )
    remaining_length = F.zeroifnull(2 * (F.col("depth") - 1) + _edge_length("root"))
    return join_dimension(edges.select(edge), last_edges, ["node"], "left").select(
        F.coalesce("root.other", "node.other").alias("node"),
        F.col("node.node").alias("other"),
        (_edge_length("node") + remaining_length).alias("length"),
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find shortest paths from `sources` (`node`), where nodes that share a group in (`node`, `group`) are adjacent.

    Returns (`node`, `hops`, `source`), breaking ties by the smallest source. Paths go through group hubs, which
    avoids generating all member pairs. Chains are first contracted by pointer jumping, so the search takes one
    iteration per branching point on a path instead of one per hop.
    """
    with passing_steps(memberships.sparkSession) as store:
        path = F.struct(
            F.lit(0).cast("long").alias("length"), F.col("node").alias("source")
        )
        seeds = sources.select(
            path.alias("way"),
            _member_node("node").alias("node"),
            F.lit(True).alias("improved"),
        )
        best_paths, frontier_size = _store_step(store, seeds, F.count("*"))
        shortcuts = store(
            _build_shortcut_edges(
                store(_build_group_edges(memberships)), best_paths, store
            )
        )
        extended_path = F.col("way").withField(
            "length", F.col("way.length") + F.col("length")
        )
        while frontier_size:
            candidates = join_dimension(
                shortcuts, best_paths.filter("improved"), ["node"]
            ).select(
                F.col("other").alias("node"), extended_path.alias("way"), "improved"
            )
            visited = best_paths.withColumn("improved", F.lit(False))
            relaxed = (
                union_by_name(visited, candidates)
                .groupBy("node")
                .agg(F.min(F.struct("way", "improved")).alias("chosen"))
            )
            best_paths, frontier_size = _store_step(
                store, relaxed.select("node", "chosen.*"), F.count_if("improved")
            )
        hops = (F.col("way.length") / 2).cast("int")
        members = best_paths.filter(F.isnull("node.hub"))
        return materialize(
            members.select(
                F.col("node.member").alias("node"), hops.alias("hops"), "way.source"
            )
        )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over distinct weighted edges (`node`, `target`, `weight`), starting from uniform scores.

    Returns (`node`, `score`, `weight_in`, `weight_out`). The scores of dangling nodes (those with no outgoing
    edges) are redistributed across all nodes.
    """
    with passing_steps(edges.sparkSession) as store:
        edges = store(edges)
        endpoints = union_by_name(
            edges.select("node", F.col("weight").alias("weight_out")),
            edges.select(
                F.col("target").alias("node"), F.col("weight").alias("weight_in")
            ),
        )
        totals = [
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("weight_in", "weight_out")
        ]
        nodes, node_count = _store_step(
            store, endpoints.groupBy("node").agg(*totals), F.count("*")
        )
        damped_weight = damping * F.col("weight") / F.col("weight_out")
        # Zero-weight self-loops keep nodes without incoming edges in every iteration.
        transitions = store(
            union_by_name(
                join_dimension(edges, nodes, ["node"]).select(
                    "node", "target", damped_weight.alias("share")
                ),
                nodes.select(
                    "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
                ),
            )
        )

        # Scores sum to 1, so any mass not propagated along an edge is redistributed uniformly.
        uniform_score = 1 / max(node_count, 1)
        scores = nodes.select("node", F.lit(uniform_score).alias("score"))
        for _ in range(iterations):
            inflow = (
                join_dimension(transitions, scores, ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
            )
            inflow, propagated_mass = _store_step(store, inflow, F.sum("inflow"))
            scores = inflow.select(
                "node",
                (F.col("inflow") + (1 - propagated_mass) * uniform_score).alias(
                    "score"
                ),
            )
        return materialize(scores.join(nodes, "node"))
