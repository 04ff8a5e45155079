"""Search queries on the sales table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstream import serving
from shopstream.batch.sales import backfill_sales
from shopstream.operators import relevance, search
from shopstream.operators.dictionary import compare_dictionary_search
from shopstream.plans.support import (
    DEFAULT_DAY,
    DEFAULT_KEYWORD,
    format_for_export,
    new_warehouse,
    run,
)
from shopstream.sources.inputs import InputFolder
from shopstream.streaming.sales import keyword_watch_job


def _load_sales_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    return inputs.sales(), inputs.table("search_requests")


def sale_search(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    page_size: int = 5,
) -> DataFrame:
    """Search one day of stored sales and return the hit count, one page of hits, and age and gender shares."""
    search.validate_paging(page, page_size)
    return serving.sale_search(
        run(backfill_sales, spark, data_dir, days=[str(day)]),
        day,
        keyword,
        page,
        page_size,
    )


def search_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count and the age band and gender shares for each search request."""
    return search.search_shares(*_load_sales_and_requests(spark, data_dir))


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of hits for each search request. Rejected requests are published to a report."""
    sales, requests = _load_sales_and_requests(spark, data_dir)
    new_warehouse(spark).reports.publish(
        "refused_searches", search.get_rejected_requests(requests)
    )
    return format_for_export(search.get_search_pages(sales, requests))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits by buyer age and by gender for each search request, keeping the top buckets."""
    return search.search_facets(*_load_sales_and_requests(spark, data_dir))


def search_with_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search request's hit count under single-character and dictionary-based tokenization."""
    inputs = InputFolder(spark, data_dir)
    requests = inputs.table("search_requests")
    words = inputs.table("search_words")
    return compare_dictionary_search(inputs.matched_lines(), requests, words)


def search_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of hits for each search request, ranked by relevance."""
    return format_for_export(
        relevance.search_by_relevance(*_load_sales_and_requests(spark, data_dir))
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent products, product names, buyers and buyer levels per day."""
    return search.get_top_terms(
        InputFolder(spark, data_dir).sales(),
        ("sku_id", "sku_name", "user_id", "user_level"),
    )


def product_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer age and gender shares for each product."""
    return search.compute_product_audience(InputFolder(spark, data_dir).sales())


def stream_keyword_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming keyword job and return hourly hits and prices for every searched keyword."""
    keywords = InputFolder(spark, data_dir).table("search_requests")
    return format_for_export(
        run(keyword_watch_job, spark, data_dir, keywords=keywords).keyword_hits.read()
    )
