"""Tests that source mixing meets its targets, both overall and in every prefix of the output."""

from collections import Counter

import pytest

from shopstream.llm import queries
from shopstream.llm.mixing import MixConfig, mix_report, mixed_documents
from tests.llm.texts import (
    create_df,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)

SOURCE_SCHEMA = "doc_id long, text string, source string"


def make_corpus(**doc_counts):
    """Build the given number of ten-word documents per source, using a null source for the `none` key."""
    sources = [
        None if source == "none" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def sum_by_source(report, column):
    totals = Counter()
    for row in report:
        totals[row.source] += row[column]
    return totals


def test_redistributes_excess_budget_from_capped_sources(spark):
    # B, a, b and null have weights 3, 1, 2 and 3. B is capped immediately, b only after receiving part of B's excess.
    docs_df = create_df(spark, make_corpus(a=400, B=10, b=190, none=400), SOURCE_SCHEMA)
    report = mix_report(docs_df, queries.TRAINING_MIX).collect()
    targets = {"B": 200, "b": 3800, "a": 3000, None: 8000}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sum_by_source(report, "taken") == pytest.approx(targets, abs=10)
    assert {row.taken for row in report if row.source == "a"} == {0, 10}


def test_prefixes_preserve_source_proportions_and_epochs_do_not_overlap(spark):
    docs_df = create_df(
        spark, make_corpus(big=600, small=100, unwanted=20), SOURCE_SCHEMA
    )
    mixed_rows = mixed_documents(
        docs_df, MixConfig({"big": 3, "small": 1}, budget_share=1.0)
    ).collect()
    assert len(mixed_rows) == 720
    for end in range(0, 721, 20):
        assert sum(row.source == "small" for row in mixed_rows[:end]) == pytest.approx(
            end / 4, abs=1
        )
    small_doc_ids = [row.doc_id for row in mixed_rows if row.source == "small"]
    assert sorted(small_doc_ids[:100]) == list(range(600, 700)) != small_doc_ids[:100]


def test_report_includes_every_edge_case_row_and_is_independent_of_partitioning(spark):
    rows = [
        *make_corpus(a=200, b=900),
        *(
            (doc_id, text, None if text else "empty")
            for doc_id, text in make_edge_case_rows(5000)
        ),
    ]
    docs_df = create_df(spark, rows, SOURCE_SCHEMA)
    report_df = mix_report(docs_df, queries.TRAINING_MIX)
    assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
        mix_report(
            create_df(spark, rows[::-1], SOURCE_SCHEMA).repartition(5),
            queries.TRAINING_MIX,
        )
    )
    assert Counter(collect_sorted_tuples(report_df, "doc_id", "size")) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )

    expected_occurrences = Counter()
    for row in report_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        expected_occurrences[row.doc_id] += row.taken // max(row.size, 1)
    assert (
        Counter(
            row.doc_id
            for row in mixed_documents(docs_df, queries.TRAINING_MIX).collect()
        )
        == expected_occurrences
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    report_df = mix_report(
        create_df(spark, make_corpus(a=3, b=5), SOURCE_SCHEMA),
        MixConfig(budget_share=9, max_epochs=3),
    )
    assert collect_sorted_tuples(report_df, "taken") == [(30,)] * 8


def test_query_meets_each_target_within_one_document(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in report}
    max_doc_size = max(row.size for row in report)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in report))
    assert sum_by_source(report, "size") == {
        row.source: row.source_size for row in report
    }
    assert sum_by_source(report, "taken") == pytest.approx(targets, abs=max_doc_size)
