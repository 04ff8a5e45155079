"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import jaccard, minhash, queries
from shopstream.llm.jaccard import drop_near_duplicates, similarity_classes
from shopstream.llm.minhash import Similarity
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)


def shingle_set(text):
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_clusters(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        (doc_id, cluster_id, count)
        for (doc_id, _), cluster_id, count in zip(rows, cluster_ids, link_counts)
    )


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(7)
    base_text = generator.words(200)
    passage = generator.words(80)
    chain_words = generator.words(400).split()
    threshold_words = generator.words(104).split()
    texts = [
        *(generator.reworded(base_text, i % 7) for i in range(90)),
        *[base_text] * 20,
        base_text.replace(" ", "\n "),
        *(f"{generator.words(size)} {passage}" for size in range(5, 45)),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)),
        *(" ".join(threshold_words[:size]) for size in (104, 84)),
        " ".join(threshold_words[21:]),
        *(generator.words(100) for _ in range(30)),
    ]
    generator.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("cell_texts", [400, 9])
def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(
    spark, rows, cell_texts
):
    assert collect_sorted_tuples(
        similarity_classes(create_df(spark, rows), cell_texts=cell_texts)
    ) == expected_clusters(rows)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    assignment_counts = []
    original_assign = jaccard._seats

    def count_assignments(*args):
        assignment_counts.append(original_assign(*args).count())
        return original_assign(*args)

    monkeypatch.setattr(jaccard, "_seats", count_assignments)
    text = F.concat_ws(" ", F.lit(TextGenerator(8).words(100)), "id")
    result_df = similarity_classes(
        spark.range(5_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert collect_sorted_tuples(result_df.groupBy("class_id", "n_links").count()) == [
        (0, 4_999, 5_000)
    ]
    assert assignment_counts == [0]


def test_keeps_one_row_per_cluster(spark):
    generator = TextGenerator(8)
    text = generator.words(200)
    other_text = generator.words(200)
    rows = [
        (5, text),
        (3, generator.reworded(text, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (10, None),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(create_df(spark, rows))
    ) == sort_rows([rows[1], rows[3], *rows[5:]])


def test_min_matches_is_smallest_count_whose_posterior_meets_tolerance():
    similarity = Similarity(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)
    min_matches = minhash.fewest_matches(64, similarity)
    densities = [
        grid**matches * (1 - grid) ** (64 - matches)
        for matches in (min_matches - 1, min_matches)
    ]
    posterior_below_min, posterior_at_min = (
        density[grid >= 0.8].sum() / density.sum() for density in densities
    )
    assert posterior_below_min < 1e-3 <= posterior_at_min


def test_pruning_keeps_threshold_pairs_and_drops_dissimilar_pairs():
    generator = TextGenerator(9)
    similarity = Similarity()
    for _ in range(200):
        words = generator.words(104).split()
        shingle_sets = minhash.shingles(
            pa.array([" ".join(words[:size]) for size in (104, 84, 30)]), 5
        )
        candidate_mask = minhash.prune_candidates(
            minhash.signatures(shingle_sets, similarity.values),
            np.triu(np.ones((3, 3), bool), 1),
            similarity,
        )
        assert np.argwhere(candidate_mask).tolist() == [[0, 1]]


def test_query_matches_brute_force(spark, small_dir, small_rows):
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, small_dir)
    ) == expected_clusters(small_rows)
