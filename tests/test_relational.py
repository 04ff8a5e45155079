"""Tests for the generic join, ranking and graph operators against brute-force results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators.baskets import frequently_bought_together
from shopstream.operators.relational import graphs, joins
from shopstream.operators.relational.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
    find_tree_roots,
)
from shopstream.operators.relational.ranking import with_position_and_neighbours
from shopstream.operators.relational.runs import with_run_number
from shopstream.operators.relational.temporal import (
    as_of_join,
    join_max_within_tolerance,
    interval_join,
    anti_join_within_tolerance,
)
from tests.rows import values


@pytest.fixture(scope="module")
def timed(spark):
    """Return fact rows for every key and timestamp, plus sparse versions to join, as lists and as DataFrames."""
    rng = random.Random(1)
    facts = list(itertools.product(("hot", "rare", "none", None), range(-40, 40)))
    versions = [
        (rng.choice(("hot", "hot", "hot", "rare", None)), rng.randrange(-30, 30), n)
        for n in range(30)
    ]
    versions += [(key, ts, value + 100) for key, ts, value in versions[:5]] + versions[
        5:8
    ]
    dfs = (
        spark.createDataFrame(facts, "key string, t long"),
        spark.createDataFrame(versions, "key string, t long, v int"),
    )
    return facts, [row for row in versions if row[0]], *dfs


# These thresholds mark all keys, only the hot key, and no keys as skewed, respectively.
PARAMETRIZE_SKEW_THRESHOLD = pytest.mark.parametrize("most", [0, 12, 100])


@PARAMETRIZE_SKEW_THRESHOLD
@pytest.mark.parametrize("period", [1, 7, 1000])
def test_as_of_join_matches_latest_version_for_any_period(timed, period, most):
    facts, versions, *dfs = timed
    expected = {
        (key, t): max(
            ((ts, v) for k, ts, v in versions if k == key and ts <= t),
            default=(None, None),
        )[1]
        for key, t in facts
    }
    joined_rows = values(as_of_join(*dfs, "key", "t", "v", period, most))
    assert (
        len(joined_rows) == len(facts)
        and {(key, t): v for key, t, v in joined_rows} == expected
    )


def test_as_of_join_result_is_unchanged_when_skewed_keys_exceed_list_limit(
    timed, monkeypatch
):
    *_, facts_df, versions_df = timed
    expected = values(as_of_join(facts_df, versions_df, "key", "t", "v", 7, most=12))
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    assert (
        values(as_of_join(facts_df, versions_df, "key", "t", "v", 7, most=12))
        == expected
    )


@pytest.mark.parametrize("tolerance", [0, 2, 9])
def test_joins_match_rows_within_inclusive_tolerance(timed, tolerance):
    facts, versions, *dfs = timed
    matches = {
        (key, t): [v for k, ts, v in versions if k == key and abs(ts - t) <= tolerance]
        for key, t in facts
    }
    expected = sorted(
        (*fact, max(candidates)) for fact, candidates in matches.items() if candidates
    )
    assert (
        values(join_max_within_tolerance(*dfs, "key", "t", "v", tolerance)) == expected
    )
    unmatched = values(anti_join_within_tolerance(*dfs, "key", "t", tolerance))
    assert len(unmatched) + len(expected) == len(facts) and not any(
        matches[fact] for fact in unmatched
    )


@PARAMETRIZE_SKEW_THRESHOLD
@pytest.mark.parametrize("tolerance", [0, 4])
def test_interval_join_returns_max_match_for_any_skew_threshold(timed, most, tolerance):
    facts, versions, *dfs = timed
    matches = {
        (key, t): [v for k, ts, v in versions if k == key and abs(ts - t) <= tolerance]
        for key, t in facts
    }
    expected = sorted(
        (*fact, max(candidates)) for fact, candidates in matches.items() if candidates
    )
    assert values(interval_join(*dfs, "key", "t", "v", tolerance, most)) == expected


def test_join_dimension_matches_keys_of_different_types(spark):
    facts_df, dim_df = (
        spark.range(5).select(F.col("id").cast(dtype)) for dtype in ("int", "bigint")
    )
    assert joins.join_dimension(facts_df, dim_df, ["id"]).count() == 5


@pytest.mark.parametrize(
    ("join", "width"), [(as_of_join, 1000), (interval_join, 10**6)]
)
def test_key_skewed_on_both_sides_avoids_join_explosion(spark, join, width):
    size = 200_000
    facts_df = spark.range(size).select(
        F.lit("hot").alias("key"), F.col("id").alias("t")
    )
    joined_df = join(
        facts_df, facts_df.withColumn("v", F.col("t")), "key", "t", "v", width
    )
    expected = F.col("t") if join is as_of_join else F.lit(size - 1)
    assert values(
        joined_df.agg(F.count("*"), F.count_if(F.col("v") == expected).alias("right"))
    ) == [(size, size)]


def test_positions_and_neighbours_span_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {"a": 1, "hot": 200, "z": 3}
    rows = [(key, n, 2) for key, size in sizes.items() for n in range(size)]
    df = with_position_and_neighbours(
        spark.createDataFrame(rows, "key string, n int, w int"),
        ["key"],
        ["n"],
        weight="w",
    )
    expected = [
        (key, n, 2 * n, n - 1 if n else None, n + 1 if n + 1 < sizes[key] else None)
        for key, n, _ in rows
    ]
    assert values(df, "key", "n", "rows_before", "previous.n", "next.n") == expected


def test_nested_interval_does_not_end_run(spark):
    spans_df = spark.createDataFrame(
        [("k", 0, 100), ("k", 10, 20), ("k", 105, 105), ("k", 111, 111)],
        "k string, a int, z int",
    )
    assert values(with_run_number(spans_df, ["k"], "a", "z", 5), "a", "run_no") == [
        (0, 1),
        (10, 1),
        (105, 1),
        (111, 2),
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 300])
def test_find_tree_roots_resolves_chains_and_returns_null_for_cycles(spark, length):
    chain = [(n + 1, n) for n in range(length)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    roots = find_tree_roots(
        spark.createDataFrame(chain + cycles, "node int, parent int")
    )
    assert values(roots) == sorted((node, None, None) for node, _ in cycles) + [
        (node, 0, node) for node, _ in chain
    ]


def test_connected_components_of_long_chain_star_and_single_node(spark):
    edges = (
        [(n, n + 1) for n in range(499)]
        + [(500, n) for n in range(501, 700)]
        + [(700, 700)]
    )
    nodes_by_component = {}
    for node, component in values(
        connected_components(spark.createDataFrame(edges, "node int, other int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(500)),
        list(range(500, 700)),
        [700],
    ]


def test_find_nearest_sources_breaks_ties_by_smallest_source(spark):
    chain = [
        (node, group)
        for group, pair in enumerate(itertools.pairwise("zbcda"))
        for node in pair
    ]
    memberships_df = spark.createDataFrame(
        [*chain, ("c", 9), ("e", 9), ("x", 10)], "node string, group int"
    )
    df = find_nearest_sources(
        memberships_df, spark.createDataFrame([("z",), ("a",)], "node string")
    )
    assert values(df) == [
        ("a", 0, "a"),
        ("b", 1, "z"),
        ("c", 2, "a"),
        ("d", 1, "a"),
        ("e", 3, "a"),
        ("z", 0, "z"),
    ]


def test_find_nearest_sources_converges_in_few_steps_on_long_chain(spark, monkeypatch):
    steps, store_step = [], graphs._store_step
    monkeypatch.setattr(
        graphs, "_store_step", lambda *args: steps.append(1) or store_step(*args)
    )
    chain = [
        (node, f"{edge}{suffix}")
        for edge in range(1000)
        for suffix in "ab"
        for node in (edge, edge + 1)
    ]
    singleton_groups = [(node, str(node)) for node in range(1001)]
    memberships_df = spark.createDataFrame(
        chain + singleton_groups, "node int, group string"
    )
    df = find_nearest_sources(memberships_df, spark.createDataFrame([(0,)], "node int"))
    assert values(df) == [(node, node, 0) for node in range(1001)]
    assert len(steps) < 20


def test_find_nearest_sources_matches_brute_force_on_chains_cycles_and_large_groups(
    spark,
):
    rng, sources = random.Random(4), (7, 50, 51, 120)
    groups = [
        rng.sample(range(150), rng.choice((1, 2, 2, 2, 2, 2, 5))) for _ in range(110)
    ]
    groups += [[7, 200], [200, 201], [201, 7], [300, 301], [301, 302], [302, 300]]
    expected = {node: (0, node) for node in sources}
    for _, group in itertools.product(range(150), groups):
        if known_paths := [expected[node] for node in group if node in expected]:
            candidate = (min(known_paths)[0] + 1, min(known_paths)[1])
            expected |= {
                node: min(expected.get(node, candidate), candidate) for node in group
            }
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    sources_df = spark.createDataFrame([(node,) for node in sources], "node int")
    df = find_nearest_sources(
        spark.createDataFrame(memberships, "node int, group int"), sources_df
    )
    assert values(df) == sorted(
        (node, *shortest_path) for node, shortest_path in expected.items()
    )


def test_single_page_rank_iteration_matches_hand_computed_scores(spark):
    edges_df = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 1), ("b", "b", 5)],
        "node string, target string, weight long",
    )
    dangling_share = 1 / 9
    contributions = [
        dangling_share,
        dangling_share + 1 / 4 + 1 / 3,
        dangling_share + 1 / 12,
    ]
    scores = [
        score
        for _, score in values(
            page_rank(edges_df, iterations=1, damping=0.85), "node", "score"
        )
    ]
    assert scores == pytest.approx(
        [0.05 + 0.85 * contribution for contribution in contributions]
    )


def test_co_occurrence_counts_are_exact_for_baskets_exceeding_tile_size(spark):
    baskets = {
        "huge": range(400),
        "large": range(200, 500),
        "small": (0, 1, 250, 499),
        "other": (0, 499, 777),
    }
    items = [(key, f"{n:03d}") for key in baskets for n in baskets[key]]
    lines_df = spark.createDataFrame(items, "order_id string, sku_id string")
    orders_by_sku = {
        f"{n:03d}": {key for key in baskets if n in baskets[key]} for n in range(800)
    }
    pairs = [
        (a, b, len(orders_by_sku[a] & orders_by_sku[b]))
        for a, b in itertools.permutations(orders_by_sku, 2)
    ]
    expected = [(a, b, pair_count) for a, b, pair_count in pairs if pair_count > 1]
    assert (
        values(
            frequently_bought_together(lines_df), "sku_id", "other_sku_id", "together"
        )
        == expected
    )
