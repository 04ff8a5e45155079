"""Keyword search over sales: a sale is a hit if its product name contains every token of the keyword.

Metrics count order lines, not buyers or units.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.numbers import percentage, integer_divide
from shopstream.functions.payloads import KEEP_NULLS
from shopstream.functions.text import tokens
from shopstream.functions.values import empty_to_null, non_empty
from shopstream.operators.orders import with_order_time
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.operators.relational.ranking import (
    with_position_and_neighbours,
    top_n_per_key,
)
from shopstream.operators.sales import SALE_COLUMNS
from shopstream.session import materialize

# Demographic breakdowns in a search response, with the display label of each share.
BY_AGE = "Buyers by age"
BY_GENDER = "Buyers by gender"
SHARE_LABELS = {
    BY_AGE: {
        "under_20": "Under 20",
        "age_20_29": "20 to 29",
        "age_30_plus": "30 and over",
    },
    BY_GENDER: {"male": "Male", "female": "Female"},
}
SHARE_COLUMNS = tuple(name for labels in SHARE_LABELS.values() for name in labels)

# Maximum number of buckets per facet; the largest are kept.
MAX_FACET_BUCKETS = {"age": 120, "gender": 2}

# Up to this rank, Spark applies a window group limit in each map task before the shuffle.
_SHALLOW_PAGING_LIMIT = 1000

HIT_COLUMNS = (
    "order_detail_id",
    "order_id",
    "user_id",
    "sku_id",
    "sku_name",
    "sku_price",
    "user_gender",
    "user_age",
    "user_level",
)

# Requests with the same date and token set share a search key and are evaluated once.
SEARCH_KEY = ("dt", "query")


def _audience_counts() -> list[Column]:
    age = F.col("user_age")
    gender = F.col("user_gender")
    conditions = (
        age < 20,
        age.between(20, 29),
        age >= 30,
        gender == "M",
        gender == "F",
    )
    return [
        F.count("*").alias("total"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in zip(SHARE_COLUMNS, conditions)
        ),
    ]


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total", *SHARE_COLUMNS)]


def _share_columns() -> list[Column]:
    return [percentage(name, "total").alias(name) for name in SHARE_COLUMNS]


def normalize_query(keyword_tokens: Column) -> Column:
    """Normalize a keyword for comparison: deduplicate and sort its tokens, then join them with spaces."""
    return F.array_join(F.sort_array(F.array_distinct(keyword_tokens)), " ")


def with_search_key(requests: DataFrame) -> DataFrame:
    """Add the `SEARCH_KEY` columns to logged requests."""
    return requests.withColumns(
        {"dt": F.col("search_date"), "query": normalize_query(tokens("keyword"))}
    )


def with_name_tokens(df: DataFrame) -> DataFrame:
    """Tokenize `sku_name` into a `name_tokens` column."""
    return df.withColumn("name_tokens", tokens("sku_name"))


def match_keyword(sales: DataFrame, keyword: str | None) -> DataFrame:
    """Return the sales that match a keyword. A keyword without tokens matches nothing."""
    query_tokens = tokens(F.lit(keyword).cast("string"))
    return sales.filter(
        (F.array_size(query_tokens) > 0)
        & (F.array_size(F.array_except(query_tokens, tokens("sku_name"))) == 0)
    )


def match_queries(
    tokenized: DataFrame, queries: DataFrame, within: Sequence[str] = ("dt",)
) -> DataFrame:
    """Join rows to every distinct `query` their `name_tokens` match, using `within` as additional join keys.

    A hit must contain every query token, so it is enough to join on the longest one and check the remaining
    tokens on the few resulting candidate pairs.
    """
    query_tokens = F.split("query", " ")
    longest = F.array_max(
        F.transform(
            query_tokens, lambda token: F.struct(F.length(token), token.alias("token"))
        )
    )
    keyed_queries = (
        queries.filter(non_empty("query"))
        .select(*within, "query")
        .distinct()
        .withColumns({"wanted": query_tokens, "token": longest["token"]})
    )
    postings = tokenized.withColumn("token", F.explode(F.array_distinct("name_tokens")))
    return (
        join_dimension(postings, keyed_queries, [*within, "token"])
        .filter(
            F.forall("wanted", lambda token: F.array_contains("name_tokens", token))
        )
        .drop("token", "wanted")
    )


def validate_paging(page: int, page_size: int) -> None:
    """Raise `ValueError` if the page or page size is less than 1."""
    if page < 1 or page_size < 1:
        raise ValueError(
            f"page and page size must be at least 1, not {page} and {page_size}"
        )


def paginate_hits(hits: DataFrame, page: int, page_size: int) -> DataFrame:
    """Return one page of hits, sorted by order line id. Page numbers are 1-based.

    Shallow pages only need each task's top hits. Deep pages use range-partitioned row numbering.
    """
    validate_paging(page, page_size)
    offset, end = (
        min(num_pages * page_size, sys.maxsize) for num_pages in (page - 1, page)
    )
    if end <= _SHALLOW_PAGING_LIMIT:
        return hits.orderBy("order_detail_id").offset(offset).limit(page_size)
    page_hits = with_position_and_neighbours(hits, [], ["order_detail_id"]).filter(
        F.col("rows_before").between(offset, end - 1)
    )
    return page_hits.select(*hits.columns).orderBy("order_detail_id")


def search_sales(
    sales: DataFrame, keyword: str | None, page: int = 1, page_size: int = 5
) -> DataFrame:
    """Run a search and return one row with the hit count, the page's ids, the shares and the JSON response."""
    hits = match_keyword(sales, keyword)
    page_hits = paginate_hits(hits, page, page_size).select(
        F.struct(*SALE_COLUMNS).alias("sale")
    )
    result = union_by_name(hits.agg(*_audience_counts()), page_hits).agg(
        *_summed_counts(), F.sort_array(F.collect_list("sale")).alias("detail")
    )
    breakdowns = [
        F.struct(
            F.lit(title).alias("title"),
            F.array(
                *(
                    F.struct(F.lit(label).alias("name"), F.col(name).alias("value"))
                    for name, label in labels.items()
                )
            ).alias("options"),
        )
        for title, labels in SHARE_LABELS.items()
    ]
    response = F.to_json(
        F.struct("total", "detail", F.array(*breakdowns).alias("stat")), KEEP_NULLS
    )
    return result.select("total", "detail", *_share_columns()).select(
        "total",
        F.array_join("detail.order_detail_id", ",").alias("page_ids"),
        *SHARE_COLUMNS,
        response.alias("response"),
    )


def match_product_names(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each matching `sku_name` per request, with its number of `hits` on the search date."""
    requests = with_search_key(requests)
    name_counts = with_name_tokens(
        sales.groupBy("dt", "sku_name").agg(F.count("*").alias("hits"))
    )
    return join_dimension(
        requests, match_queries(name_counts, requests), SEARCH_KEY
    ).select("request_id", "sku_name", "hits")


def count_hits(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `total` hit count per request. Buyer details are not required in `sales`."""
    requests = with_search_key(requests)
    name_counts = with_name_tokens(sales.groupBy("dt", "sku_name").count())
    totals = (
        match_queries(name_counts, requests)
        .groupBy(*SEARCH_KEY)
        .agg(F.sum("count").alias("total"))
    )
    return join_dimension(requests, totals, SEARCH_KEY, "left").select(
        "request_id", F.zeroifnull("total").alias("total")
    )


def search_shares(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the hit count and shares per request. Sales are pre-aggregated to match each name once per day."""
    requests = with_search_key(requests)
    name_counts = with_name_tokens(
        sales.groupBy("dt", "sku_name").agg(*_audience_counts())
    )
    totals = (
        match_queries(name_counts, requests).groupBy(*SEARCH_KEY).agg(*_summed_counts())
    )
    return join_dimension(requests, totals, SEARCH_KEY, "left").select(
        "request_id", F.zeroifnull("total").alias("total"), *_share_columns()
    )


def unpivot_shares(shares: DataFrame, title: str) -> DataFrame:
    """Unpivot one `SHARE_LABELS` group from `search_shares` into `name` and `value` rows for a pie chart."""
    share_cols = [
        F.col(name).alias(label) for name, label in SHARE_LABELS[title].items()
    ]
    return shares.select("request_id", *share_cols).unpivot(
        "request_id", None, "name", "value"
    )


def search_facets(
    sales: DataFrame,
    requests: DataFrame,
    facets: Sequence[str] = tuple(MAX_FACET_BUCKETS),
) -> DataFrame:
    """Return the top buyer age and gender buckets for each request, ranked by hit count."""
    requests = with_search_key(requests)
    name_counts = with_name_tokens(
        sales.groupBy("dt", "sku_name", "user_age", "user_gender").count()
    )
    is_age_facet = F.col("facet") == "age"
    buckets = (
        match_queries(name_counts, requests)
        .withColumn("facet", F.explode(F.lit(list(facets))))
        .groupBy(
            *SEARCH_KEY,
            "facet",
            F.when(is_age_facet, F.col("user_age")).alias("age"),
            F.when(~is_age_facet, F.col("user_gender")).alias("gender"),
        )
        .agg(F.sum("count").alias("hits"))
        .withColumn("bucket", F.coalesce(F.col("age").cast("string"), "gender"))
        .filter(F.isnotnull("bucket"))
    )
    top_buckets = top_n_per_key(
        buckets,
        [*SEARCH_KEY, "facet"],
        [F.desc("hits"), "age", "gender"],
        MAX_FACET_BUCKETS["age"],
    )
    top_buckets = top_buckets.filter(
        is_age_facet | (F.col("place") <= MAX_FACET_BUCKETS["gender"])
    )
    return join_dimension(requests, top_buckets, SEARCH_KEY).select(
        "request_id", "facet", "bucket", "hits", "place"
    )


def _has_valid_paging() -> Column:
    return F.coalesce(
        (F.col("start_page") >= 1) & (F.col("page_size") >= 1), F.lit(False)
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose page or page size is null or less than 1."""
    return requests.filter(~_has_valid_paging())


def get_valid_searches(requests: DataFrame) -> DataFrame:
    """Return the requests with valid paging, adding the `SEARCH_KEY` columns."""
    return with_search_key(requests.filter(_has_valid_paging()))


def paginate_requests(
    hits: DataFrame, requests: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign a 1-based `hit_no` within each search, sorted by `order_by`, and return each request's page.

    Most pages are shallow, so only the top hits of each search are shuffled. Range-partitioned numbering of
    all hits is limited to searches that request a deep page.
    """
    last_hit = F.col("start_page").cast("bigint") * F.col("page_size")
    is_deep = last_hit > _SHALLOW_PAGING_LIMIT
    shallow_depth, has_deep_pages = requests.agg(
        F.max(F.when(~is_deep, last_hit)), F.bool_or(is_deep)
    ).first()
    shallow_depth = shallow_depth or 1
    ranked = top_n_per_key(
        hits, SEARCH_KEY, order_by, shallow_depth, "hit_no"
    ).withColumn("hit_no", F.col("hit_no").cast("bigint"))
    if has_deep_pages:
        deep_hits = filter_by_keys(hits, requests.filter(is_deep), *SEARCH_KEY)
        deep_hits = with_position_and_neighbours(
            deep_hits, SEARCH_KEY, order_by
        ).withColumn("hit_no", F.col("rows_before") + 1)
        ranked = union_by_name(
            ranked,
            deep_hits.filter(F.col("hit_no") > shallow_depth).select(*ranked.columns),
        )
    paged = join_dimension(
        ranked, requests.select(*SEARCH_KEY, "page_size").distinct(), SEARCH_KEY
    )
    paged = paged.withColumn(
        "start_page", integer_divide(F.col("hit_no") - 1, F.col("page_size")) + 1
    )
    return paged.join(requests, [*SEARCH_KEY, "page_size", "start_page"])


def get_search_pages(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of hits, ranked by order line id. Rejected requests produce no rows."""
    requests = get_valid_searches(requests)
    sales = materialize(sales.select("dt", *HIT_COLUMNS))
    matched_names = match_queries(
        with_name_tokens(sales.select("dt", "sku_name").distinct()), requests
    )
    hits = join_dimension(
        sales,
        materialize(matched_names.select(*SEARCH_KEY, "sku_name")),
        ["dt", "sku_name"],
    )
    return paginate_requests(hits, requests, ["order_detail_id"]).select(
        "request_id", "hit_no", *HIT_COLUMNS
    )


def count_hourly_keyword_hits(
    sales: DataFrame, keywords: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count hits and sum their prices per hour for each distinct raw `keyword`.

    `weight` optionally names a column holding the number of times to count each sale.
    """
    weight_col = F.col(weight) if weight else F.lit(1)
    keywords = (
        keywords.select("keyword")
        .distinct()
        .withColumn("query", normalize_query(tokens("keyword")))
    )
    name_totals = (
        with_order_time(sales)
        .groupBy("dt", "create_hour", "sku_name")
        .agg(
            F.sum(weight_col).alias("hits"),
            F.sum(weight_col * F.col("sku_price")).alias("price_sum"),
        )
    )
    hourly_totals = (
        match_queries(with_name_tokens(name_totals), keywords, within=())
        .groupBy("query", "dt", "create_hour")
        .agg(F.sum("hits").alias("hits"), F.sum("price_sum").alias("price_sum"))
    )
    return join_dimension(hourly_totals, keywords, ["query"]).select(
        "keyword", "dt", "create_hour", "hits", "price_sum"
    )


def get_top_terms(
    sales: DataFrame, fields: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most frequent values per day and text field, breaking ties by value."""
    counts = (
        sales.unpivot("dt", list(fields), "field", "term")
        .filter(F.isnotnull("term"))
        .groupBy("dt", "field", "term")
        .agg(F.count("*").alias("hits"))
    )
    ranked = top_n_per_key(counts, ["dt", "field"], [F.desc("hits"), "term"], top_n)
    return ranked.select("dt", "field", "place", "term", "hits")


def compute_product_audience(sales: DataFrame) -> DataFrame:
    """Compute the sale count, distinct buyer count, and age and gender shares for each product."""
    return (
        sales.filter(non_empty("sku_id"))
        .groupBy("sku_id")
        .agg(
            *_audience_counts(),
            F.count_distinct(empty_to_null("user_id")).alias("buyers"),
        )
        .select("sku_id", "total", "buyers", *_share_columns())
    )
