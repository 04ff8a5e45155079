"""Tests for quality metrics against a pure-Python reference, and for filtering synthetic low-quality text."""

import base64
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from shopstream.llm import quality, queries
from shopstream.llm.quality import assess_quality, fit_lower_limits, filter_by_quality
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LANGUAGE_SCHEMA = "doc_id long, text string, lang string"


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark, small_rows):
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    boundary_texts = [
        "a b\na b\n \n \na b\r\n#<>",
        "a a a a",
        TextGenerator(1).words(49),
        TextGenerator(1).words(50),
        half_repeated,
    ]
    rows = [*small_rows, *make_edge_case_rows(), *enumerate(boundary_texts, 2000)]
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in rows]
    assert collect_sorted_tuples(
        assess_quality(create_df(spark, rows)), "doc_id", *COUNT_COLUMNS
    ) == sort_rows(expected)


def test_reports_rejection_reason_for_each_kind_of_low_quality_text(spark):
    generator = TextGenerator(4)

    def make_noise(n_words):
        return " ".join(
            base64.b85encode(generator.randbytes(40)).decode() for _ in range(n_words)
        )

    def make_table(n_rows):
        return " ".join(f"{'=' * 60}{i}" for i in range(n_rows))

    expected_reasons = {
        generator.words(55): None,
        generator.prose(20): None,
        generator.prose(2000): None,
        generator.words(10): "too short",
        "buy it now " * 100: "repeated words",
        make_table(200): "repetitive",
        make_noise(100): "incompressible",
        f"{generator.prose(100)} {make_table(200)}": "odd chunks",
    }
    docs_df = create_df(spark, enumerate(expected_reasons))
    result_rows = assess_quality(docs_df).collect()
    assert [row.reason for row in sorted(result_rows)] == list(
        expected_reasons.values()
    )
    for row in result_rows:
        assert row.compression_ratio == len(
            zstandard.compress(row.text.encode())
        ) / len(row.text.encode())
    assert collect_sorted_tuples(filter_by_quality(docs_df)) == sort_rows(
        list(enumerate(expected_reasons))[:3]
    )


def test_documents_labelled_good_are_kept(spark, sample_dir):
    good_labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 1"
    )
    assessed_df = queries.quality_verdicts(spark, sample_dir).join(
        good_labels_df, "doc_id", "left_semi"
    )
    assert (
        np.mean([row.kept for row in assessed_df.collect() if not row.base_failed])
        > 0.99
    )


def test_fitted_limits_reject_low_quality_documents_that_pass_base_rules(
    spark, large_sample_dir
):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    assessed_df = (
        queries.quality_verdicts(spark, large_sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        assessed_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[0] < 0.6 and pass_rate_by_label[1] > 0.998


def truncate_to_bytes(text, max_bytes=2400):
    return text.encode()[:max_bytes].decode(errors="ignore")


def make_symbol_heavy_text(generator):
    # Synthetic test data: prose with symbols after every word.
    return truncate_to_bytes(generator.words(500).replace(" ", "$$$ | "))


def make_symbol_padded_text(generator, n_words):
    # Synthetic test data: symbols are appended to each word so that word n-grams do not repeat at any text length.
    return generator.words(n_words).replace(" ", "$$$&&& ")


def collect_rejections(spark, rows):
    docs_df = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LANGUAGE_SCHEMA
    )
    return collect_sorted_tuples(
        assess_quality(docs_df, limits=fit_lower_limits(docs_df)).filter("NOT kept"),
        "doc_id",
        "reason",
    )


def test_limits_are_fitted_per_language_and_size(spark):
    generator = TextGenerator(5)
    baseline_rows = [
        (truncate_to_bytes(generator.words(500)), lang)
        for lang in ("aa", None)
        for _ in range(40)
    ]
    compressible_rows = [(make_symbol_heavy_text(generator), "bb") for _ in range(25)]
    sparse_group_rows = [
        (make_symbol_heavy_text(generator), "cc"),
        (truncate_to_bytes(make_symbol_heavy_text(generator), 1200), "aa"),
    ]
    rows = [
        (make_symbol_heavy_text(generator), "aa"),
        (make_symbol_heavy_text(generator), None),
        *baseline_rows,
        *compressible_rows,
        *sparse_group_rows,
    ]
    assert collect_rejections(spark, rows) == [
        (0, "repetitive"),
        (1, "repetitive"),
        (len(rows) - 1, "repetitive"),
    ]


def test_long_text_in_sparse_size_bucket_falls_back_to_nearest_sizes(spark):
    generator = TextGenerator(7)
    texts = [
        make_symbol_padded_text(generator, 4000),
        generator.words(8000),
        *(truncate_to_bytes(generator.words(500)) for _ in range(40)),
    ]
    assert collect_rejections(spark, [(text, "aa") for text in texts]) == [
        (0, "repetitive")
    ]


@pytest.mark.parametrize("n_others", [8, 40])
def test_rare_language_falls_back_to_limits_across_all_languages(spark, n_others):
    generator = TextGenerator(8)
    rare_language_rows = [
        (make_symbol_heavy_text(generator), "cc"),
        (truncate_to_bytes(generator.words(500)), "cc"),
    ]
    other_rows = [
        (truncate_to_bytes(generator.words(500)), "aa") for _ in range(n_others)
    ]
    assert collect_rejections(spark, [*rare_language_rows, *other_rows]) == [
        (0, "repetitive")
    ]


def test_duplicates_do_not_skew_fitted_limits(spark):
    generator = TextGenerator(6)
    low_quality_text = make_symbol_heavy_text(generator)
    duplicates = [low_quality_text] * 100 + [
        generator.reworded(low_quality_text, 1) for _ in range(100)
    ]
    rows = [
        (text, "aa")
        for text in (
            *duplicates,
            *(truncate_to_bytes(generator.words(500)) for _ in range(40)),
        )
    ]
    assert collect_rejections(spark, rows) == sort_rows(
        (doc_id, "repetitive") for doc_id in range(len(duplicates))
    )


def test_chunk_ratios_detect_low_quality_text_missed_by_document_ratio(spark):
    generator = TextGenerator(9)
    # Synthetic test data: random codes compress less than prose but stay within the fixed compression ratio limits.
    codes = " ".join(
        base64.b32encode(generator.randbytes(10)).decode() for _ in range(500)
    )
    balanced_text = (
        truncate_to_bytes(make_symbol_heavy_text(generator), 2048)
        + truncate_to_bytes(codes, 2048)
        + truncate_to_bytes(generator.words(1000), 4096)
    )
    text_with_codes = truncate_to_bytes(
        generator.words(1000), 4096
    ) + truncate_to_bytes(codes, 3500)
    text_with_hex_key = f"{generator.words(150)} {generator.randbytes(32).hex()}"
    texts = [
        balanced_text,
        text_with_codes,
        text_with_hex_key,
        *(generator.words(1300) for _ in range(40)),
    ]
    assert (
        collect_sorted_tuples(
            assess_quality(create_df(spark, enumerate(texts))).filter("NOT kept")
        )
        == []
    )
    assert collect_rejections(spark, [(text, "aa") for text in texts]) == [
        (0, "odd chunks"),
        (1, "odd chunks"),
    ]


def test_chunks_of_one_large_document_do_not_skew_fitted_limits(spark):
    generator = TextGenerator(10)
    texts = [
        make_symbol_padded_text(generator, 40_000),
        *(truncate_to_bytes(generator.words(500)) for _ in range(40)),
    ]
    assert collect_rejections(spark, [(text, "aa") for text in texts]) == [
        (0, "repetitive")
    ]


def test_fitted_limits_handle_edge_cases_conflicting_columns_and_empty_input(spark):
    conflicting_columns = dict.fromkeys(
        ("peers", "fitted_ratio", "row", "others", "size", "kept"), F.lit("theirs")
    )
    edge_case_df = create_df(spark, make_edge_case_rows()).withColumns(
        conflicting_columns
    )
    for docs_df in (edge_case_df, edge_case_df.limit(0)):
        filtered_df = filter_by_quality(docs_df, limits=fit_lower_limits(docs_df))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_sorted_tuples(
            filtered_df, "doc_id", "text"
        ) == collect_sorted_tuples(
            assess_quality(docs_df).filter("kept"), "doc_id", "text"
        )
        assert set(collect_sorted_tuples(filtered_df)) <= set(
            collect_sorted_tuples(docs_df)
        )


def test_fitting_and_filtering_each_need_one_python_worker_per_task(
    spark, small_dir, monkeypatch
):
    docs_df = queries.documents(spark, small_dir)
    result_dfs = [
        filter_by_quality(docs_df, limits=fit_lower_limits(docs_df)),
        queries.quality_verdicts(spark, small_dir),
    ]
    monkeypatch.setattr(quality, "materialize", lambda df: df)
    plans = [
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (fit_lower_limits(docs_df), *result_dfs)
    ]
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1, 1, 1]
