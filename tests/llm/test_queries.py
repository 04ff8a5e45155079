"""Tests that queries match their reference SQL and tolerate shuffle output loss, as caused by a lost executor."""

import pytest

from shopstream.llm import queries, statements
from tests.comparison import assert_matches_sql
from tests.llm.texts import collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.repeated_passages, statements.REPEATED_PASSAGES_SQL, id="passages"
        ),
        pytest.param(
            queries.near_duplicate_classes,
            statements.NEAR_DUPLICATE_CLASSES_SQL,
            id="classes",
        ),
    ],
)
def test_query_matches_reference_sql_despite_shuffle_loss(
    spark, sample_dir, losing_shuffle_output, query, statement
):
    assert assert_matches_sql(query(spark, sample_dir), sample_dir, statement) > 0
    assert losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.stored_tokens, queries.archived_pages, queries.best_matches]
)
def test_file_writing_query_is_unaffected_by_shuffle_loss(
    spark, small_dir, request, query
):
    expected = collect_sorted_tuples(query(spark, small_dir))
    failures = request.getfixturevalue("losing_shuffle_output")
    assert collect_sorted_tuples(query(spark, small_dir)) == expected
    assert failures
