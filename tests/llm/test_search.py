"""Tests for top-k search against brute-force BM25 scoring of every document."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from shopstream.llm import queries
from shopstream.llm.postings import SCORE_UNITS, Bm25Params, Searcher, Shard
from shopstream.llm.search import build_search_index, search
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def tokenize(text):
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(character.lower()[0] for character in text or "")
    )


def brute_force_top_k(rows, query_rows, k):
    docs = [(doc_id, Counter(tokenize(text))) for doc_id, text in rows]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in docs) / len(docs)

    def score_term(term, term_freqs, doc_length):
        idf = math.log(
            1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        saturation = (
            term_freqs[term]
            * 2.2
            / (term_freqs[term] + 1.2 * (0.25 + 0.75 * doc_length / mean_length))
        )
        return math.ceil(idf * saturation * SCORE_UNITS)

    for query_id, text in set(query_rows):
        query_terms, hits = set(tokenize(text)), []
        for doc_id, term_freqs in docs:
            doc_length = term_freqs.total()
            if score := sum(
                score_term(term, term_freqs, doc_length)
                for term in query_terms & term_freqs.keys()
            ):
                hits.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -score / SCORE_UNITS


def make_skewed_texts(generator, count):
    vocabulary = [generator.word() for _ in range(2000)]
    weights = [1 / rank for rank in range(1, 2001)]
    return [
        " ".join(generator.choices(vocabulary, weights, k=generator.randint(1, 120)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("partitions", "k"), [(1, 10), (19, 3)])
def test_sharded_search_matches_brute_force_on_ties_and_edge_cases(
    spark, tmp_path, partitions, k
):
    texts = make_skewed_texts(TextGenerator(10), 700)
    rows = [*enumerate(texts + [texts[0]] * 40), *make_edge_case_rows()]
    query_rows = [
        *rows[::25],
        *make_edge_case_rows(),
        (7000, "ONE, spaces!"),
        (7001, "unheardof"),
        (7002, texts[1].split()[0]),
    ]
    build_search_index(create_df(spark, rows).repartition(partitions), str(tmp_path))
    result_df = search(
        create_df(spark, query_rows, "query_id long, text string"),
        str(tmp_path),
        k,
        block_terms=4000,
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force_top_k(rows, query_rows, k)
    )


def test_merged_shards_equal_single_shard_built_from_all_texts():
    texts = pa.array(["", *make_skewed_texts(TextGenerator(11), 600), "a " * 300])
    doc_ids = np.arange(602)
    shards = [
        Shard.of(doc_ids[start:end], texts[start:end])
        for start, end in ((0, 1), (1, 200), (200, 400), (400, 602))
    ]
    assert all(map(np.array_equal, Shard.merge(shards), Shard.of(doc_ids, texts)))


def test_score_bounds_prune_most_documents_before_full_scoring():
    shard = Shard.of(
        np.arange(3000), pa.array(make_skewed_texts(TextGenerator(12), 3000))
    )
    idfs = np.log(1 + (3000.5 - shard.sizes) / (shard.sizes + 0.5))
    searcher = Searcher(shard, shard.terms, idfs, shard.lengths.mean(), Bm25Params())
    query = np.repeat(np.arange(len(shard.terms)), shard.sizes)[
        shard.docs == np.argmax(shard.lengths)
    ]
    pruned_top_k = searcher.top(query, 10)
    assert searcher.fully_scored < 300
    assert all(map(np.array_equal, pruned_top_k, searcher.top(query, 10, threshold=1)))


def test_best_matches_uses_every_fiftieth_document_as_query(
    spark, small_dir, small_rows
):
    query_rows = [row for row in small_rows if row[0] % 50 == 0]
    assert collect_sorted_tuples(queries.best_matches(spark, small_dir)) == sort_rows(
        brute_force_top_k(small_rows, query_rows, 10)
    )
