"""Pipeline steps that build a search response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import search
from shopstream.operators.sales import SALE_COLUMNS
from shopstream.plans.search import search_shares
from shopstream.plans.support import DEFAULT_KEYWORD, format_for_export
from shopstream.sources.inputs import InputFolder


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names that match each search request, with their sales on the requested date."""
    inputs = InputFolder(spark, data_dir)
    return search.match_product_names(
        inputs.matched_lines(), inputs.table("search_requests")
    )


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each search request before pagination."""
    inputs = InputFolder(spark, data_dir)
    return search.count_hits(inputs.matched_lines(), inputs.table("search_requests"))


def page_hits(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of the sales that match a keyword, across all dates."""
    hits = search.match_keyword(InputFolder(spark, data_dir).sales(), keyword)
    return format_for_export(
        search.paginate_hits(hits.select(*SALE_COLUMNS), page, page_size)
    )


def _compute_facet(spark: SparkSession, data_dir: str, facet: str) -> DataFrame:
    inputs = InputFolder(spark, data_dir)
    return search.search_facets(
        inputs.sales(), inputs.table("search_requests"), [facet]
    ).drop("facet")


def age_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits by buyer age for each search request, keeping the top 120 buckets."""
    return _compute_facet(spark, data_dir, "age")


def gender_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits by buyer gender for each search request, keeping the top two buckets."""
    return _compute_facet(spark, data_dir, "gender")


def age_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three age band shares for each search request, unpivoted for charting."""
    return search.unpivot_shares(search_shares(spark, data_dir), search.BY_AGE)


def gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two gender shares for each search request, unpivoted for charting."""
    return search.unpivot_shares(search_shares(spark, data_dir), search.BY_GENDER)
