"""Relevance ranking of search hits, using Okapi BM25 with the searched day's sales as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.search import (
    HIT_COLUMNS,
    SEARCH_KEY,
    match_queries,
    get_valid_searches,
    paginate_requests,
    with_name_tokens,
)
from shopstream.session import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def score_product_names(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute the BM25 `score` of every product name that matches a search. Each sale counts as one document."""
    names = materialize(
        with_name_tokens(
            sales.groupBy("dt", "sku_name").agg(F.count("*").alias("sales"))
        )
    )
    names = names.withColumn("length", F.array_size("name_tokens")).filter(
        F.col("length") > 0
    )
    corpus_stats = names.groupBy("dt").agg(
        F.sum("sales").alias("documents"),
        (F.sum(F.col("sales") * F.col("length")) / F.sum("sales")).alias("mean_length"),
    )
    doc_freqs = (
        names.withColumn("token", F.explode(F.array_distinct("name_tokens")))
        .groupBy("dt", "token")
        .agg(F.sum("sales").alias("holders"))
    )
    idf = F.log1p(
        (F.col("documents") - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    )
    term_freq = F.array_size(
        F.filter("name_tokens", lambda token: token == F.col("token"))
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / F.col("mean_length")
    )
    # Decimal sums are order-independent, which keeps ties, and therefore pagination, deterministic across runs.
    term_score = (idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)).cast(
        "decimal(18,9)"
    )

    terms = match_queries(names, searches).withColumn(
        "token", F.explode(F.split("query", " "))
    )
    return (
        join_dimension(
            terms, join_dimension(doc_freqs, corpus_stats, ["dt"]), ["dt", "token"]
        )
        .groupBy(*SEARCH_KEY, "sku_name")
        .agg(F.sum(term_score).cast("double").alias("score"))
    )


def search_by_relevance(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of hits, sorted by descending score, then line ID. Invalid requests yield no rows."""
    requests = get_valid_searches(requests)
    sales = materialize(sales.select("dt", *HIT_COLUMNS))
    scores = materialize(score_product_names(sales, requests))
    hits = join_dimension(sales, scores, ["dt", "sku_name"]).withColumn(
        "shortfall", -F.col("score")
    )
    pages = paginate_requests(hits, requests, ["shortfall", "order_detail_id"])
    return pages.select("request_id", "hit_no", "score", *HIT_COLUMNS)
