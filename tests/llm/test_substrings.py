"""Tests for substring deduplication against a brute-force comparison of all word windows."""

import hashlib
import math

import pytest

from shopstream.llm import queries
from shopstream.llm.substrings import RepeatRule, remove_repeats
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)


def expected_retained_words(rows, window_size):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in ranked_docs:
        for i in range(len(words) - window_size + 1):
            window = tuple(words[i : i + window_size])
            min_rank_by_window[window] = min(min_rank_by_window.get(window, rank), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = [
            i
            for i in range(len(words) - window_size + 1)
            if min_rank_by_window[tuple(words[i : i + window_size])] < rank
        ]
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + window_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, rule):
    result_rows = remove_repeats(create_df(spark, rows), rule).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_retained_words(rows, rule.min_words))
    assert all(
        sum(end - start for start, end in row.repeats) == row.n_removed
        for row in result_rows
    )


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    generator = TextGenerator(1)
    passage = generator.words(70)
    base_text = generator.words(400)
    repeated_phrase = generator.words(7)
    suffix = generator.words(20)
    texts = [
        *(
            f"{generator.words(n)} {passage} {suffix if n % 2 else ''} {generator.words(30)}"
            for n in range(30)
        ),
        *(generator.reworded(base_text, i % 9) for i in range(25)),
        *(
            f"{generator.words(3)} {' '.join(passage.split()[:size])} {generator.words(3)}"
            for size in (49, 50, 51)
        ),
        *(f"{repeated_phrase} " * n_repeats for n_repeats in (40, 8, 60)),
        f"{passage} {generator.words(9)} {passage}\t{generator.words(9)} {passage}",
        "same " * 60,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], RepeatRule()
    )


@pytest.mark.parametrize("rule", [RepeatRule(9, 2), RepeatRule(6, 6)])
def test_handles_frequent_anchor_collisions_in_two_word_vocabulary(spark, rule):
    generator = TextGenerator(2)
    rows = [
        (
            generator.randrange(60),
            " ".join(generator.choices("ab", k=generator.randrange(40))),
        )
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, rows, rule)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "a b c d"), (2, " x\n\na  b\tc y\r\nb c d "), (3, None)]
    result_df = remove_repeats(create_df(spark, rows), RepeatRule(3, 2))
    assert collect_sorted_tuples(result_df, "doc_id", "text", "repeats") == [
        (1, "a b c d", []),
        (2, " x\n\ny\r\n", [(1, 4), (5, 8)]),
        (3, None, []),
    ]


def test_query_returns_sha256_of_retained_words(spark, small_dir, small_rows):
    expected = [
        (*id_and_counts, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for *id_and_counts, words in expected_retained_words(small_rows, 50)
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, small_dir)
    ) == sort_rows(expected)
