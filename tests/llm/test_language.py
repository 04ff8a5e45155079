"""Tests for language identification on held-out documents and edge cases."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import queries
from shopstream.llm.language import Ngrams, identify_languages, train_language_model
from tests.llm.texts import (
    TextGenerator,
    create_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (1, "the cat and the hat", "en"),
    (2, "ещё один кот", "ru"),
    (3, None, "de"),
    (4, "kein Etikett", None),
]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.documents(spark, sample_dir).select("doc_id", "lang").collect()
    )
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs_df = queries.documents(spark, small_dir).withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert ("xx",) not in collect_sorted_tuples(
        queries.predicted_languages(spark, str(tmp_path)), "lang_pred"
    )


def test_ngram_counts_are_independent_of_adjacent_rows_and_chunk_boundaries():
    def count_last_text_ngrams(texts):
        totals = Counter()
        for chunk in Ngrams().count(pa.array(texts)):
            totals.update(
                {
                    bucket: count
                    for row_index, bucket, count in zip(*chunk)
                    if row_index == len(texts) - 1
                }
            )
        return totals

    text = TextGenerator(3).prose(1200)
    assert count_last_text_ngrams([text]) == count_last_text_ngrams(
        ["ab", None, "c" * 777, text]
    )
    assert count_last_text_ngrams([text]).total() == 3 * (len(text) + 2)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    model = train_language_model(create_df(spark, EXAMPLES, LABELLED_SCHEMA))
    assert model.languages == ["en", "ru"]
    rows = [
        (1, "the hat " * 2_000 + "один кот " * 20_000),
        (2, "THE CAT"),
        *make_edge_case_rows(),
    ]
    predictions = identify_languages(create_df(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 2)
    } == {1: "ru", 2: "en"}
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in predictions
    )


def test_predicts_undetermined_without_labelled_text(spark):
    docs_df = create_df(spark, EXAMPLES[2:], LABELLED_SCHEMA)
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, train_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("und", 0.0)] * 2
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        train_language_model(
            create_df(spark, EXAMPLES, LABELLED_SCHEMA), Ngrams(bits=24)
        )
