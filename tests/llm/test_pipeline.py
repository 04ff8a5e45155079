"""End-to-end pipeline tests, plus operator contracts for empty tables and extra columns."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import queries
from shopstream.llm.language import identify_languages, train_language_model
from shopstream.llm.lines import remove_repeated_lines
from shopstream.llm.quality import assess_quality
from shopstream.llm.substrings import remove_repeats
from shopstream.session import materialize
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    create_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)

QUERIES = [
    queries.repeated_passages,
    queries.predicted_languages,
    queries.archived_pages,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.stored_tokens,
    queries.source_mix,
    queries.near_duplicate_classes,
    queries.best_matches,
    queries.deduplicated_lines,
    corpus_pipeline.run,
]

# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id version row size line lines node score kept n_words n_removed spans target start ids a.b".split()


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, rows):
    document_rows = [
        (
            doc_id,
            text,
            "en" if text else None,
            f"src{doc_id % 3}" if doc_id else None,
            len(text or ""),
        )
        for doc_id, text in rows
    ]
    return with_conflicting_columns(create_df(spark, document_rows, DOCUMENT_SCHEMA))


def test_each_stage_transforms_previous_stage_output(spark):
    generator = TextGenerator(14)
    footer = generator.words(12)
    long_line = generator.words(300)
    clean_docs = dict(enumerate(generator.prose(5) for _ in range(30)))
    dirty_docs = {
        40: "spam and eggs " * 50,
        41: f"{generator.prose(4)}\n{footer}",
        42: f"{generator.prose(4)}\n{footer}!",
        43: clean_docs[3],
        44: long_line,
        45: generator.reworded(long_line, 3),
    }
    docs_df = create_documents_df(
        spark, [*clean_docs.items(), *dirty_docs.items(), *make_edge_case_rows()]
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered_rows, line_deduped_rows, doc_deduped_rows, mixed_rows, pieces = (
        df.collect() for df in stage_dfs[1:]
    )

    def get_texts_by_id(rows):
        return {row.doc_id: row.text for row in rows if row.doc_id in range(100)}

    expected = clean_docs | dirty_docs
    del expected[40]
    assert get_texts_by_id(filtered_rows) == expected
    del expected[43]
    expected[42] = dirty_docs[42].rpartition("\n")[0]
    assert get_texts_by_id(line_deduped_rows) == expected
    del expected[45]
    assert get_texts_by_id(doc_deduped_rows) == expected
    assert len(set(doc_deduped_rows)) == len(doc_deduped_rows)
    assert (
        set(mixed_rows) <= set(doc_deduped_rows)
        and max(Counter(mixed_rows).values()) == 2
    )
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in mixed_rows
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed_rows
    )


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (remove_repeats, {"n_words", "n_removed"}),
        (remove_repeated_lines, {"n_removed"}),
        (assess_quality, {"n_words", "kept"}),
        (
            lambda docs_df: identify_languages(docs_df, train_language_model(docs_df)),
            {"score"},
        ),
    ],
    ids=["passages", "lines", "quality", "language"],
)
def test_extra_columns_pass_through_unless_overwritten_by_output_columns(
    spark, operator, replaced
):
    docs_df = create_documents_df(spark, [(1, "a few words"), (2, None)])
    result_df = operator(docs_df)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    for row in result_df.collect():
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == replaced


def test_empty_tables_with_extra_columns_return_empty_results(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pages_df = with_conflicting_columns(
        create_df(spark, [], "page_id long, url string, html string")
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(
                lambda query: collect_sorted_tuples(query(spark, str(tmp_path))),
                QUERIES,
            )
        ) == [[]] * len(QUERIES)
