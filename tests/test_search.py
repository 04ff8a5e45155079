"""Tests for keyword search, using hand-computed cases and sample data."""

import json

import pytest

from shopstream.operators.dictionary import compare_dictionary_search
from shopstream.operators.relevance import search_by_relevance
from shopstream.operators.search import (
    SHARE_COLUMNS,
    match_keyword,
    get_rejected_requests,
    get_search_pages,
    search_sales,
)
from shopstream.plans.search import sale_search
from shopstream.session import materialize
from tests.rows import line, order, user, values

DAY = "2024-01-15"


@pytest.fixture
def sold(given):
    """Return a factory that writes one sale per product name, with line IDs from 0, plus any extra tables."""

    def write_sales(*names, **tables):
        lines = [
            line(str(line_id), "o", DAY, sku_name=name)
            for line_id, name in enumerate(names)
        ]
        return given(order_info=[order("o", DAY)], order_detail=lines, **tables)

    return write_sales


def request(request_id, keyword, start_page=1, page_size=10):
    paging = {"start_page": start_page, "page_size": page_size}
    return {"request_id": request_id, "search_date": DAY, "keyword": keyword, **paging}


def test_match_keyword_requires_all_tokens_ignoring_order_and_case(sold):
    sales_df = materialize(
        sold("云岫Play 4GB+64GB 手机", "red widget", "cold bolt", None).sales()
    )
    expected = {
        "手机云岫": ["0"],
        "WIDGET red red": ["1"],
        "old": [],
        "red bolt": [],
        " + ": [],
        "": [],
        None: [],
    }
    assert {
        keyword: values(match_keyword(sales_df, keyword), "order_detail_id")
        for keyword in expected
    } == expected


def test_pages_are_disjoint_and_sorted_lexicographically_by_id(sold):
    sales_df = materialize(sold(*["cup"] * 11).sales())
    results = [
        search_sales(sales_df, "cup", page, page_size=5).first()
        for page in (1, 2, 3, 4)
    ]
    assert [result.page_ids for result in results] == [
        "0,1,10,2,3",
        "4,5,6,7,8",
        "9",
        "",
    ]
    assert {result.total for result in results} == {11}


def test_shallow_and_deep_pagination_are_consistent(sold):
    paging = [(1, 10), (100, 10), (101, 10), (2, 900), (121, 10)]
    requests = [
        request(request_id, "cup", *pair) for request_id, pair in enumerate(paging)
    ]
    inputs = sold(*["cup"] * 1200, search_requests=requests)
    hits = list(enumerate(sorted(map(str, range(1200))), start=1))
    expected = [
        (request_id, *hit)
        for request_id, (page, size) in enumerate(paging)
        for hit in hits[(page - 1) * size :][:size]
    ]
    pages_df = get_search_pages(inputs.sales(), inputs.table("search_requests"))
    assert values(pages_df, "request_id", "hit_no", "order_detail_id") == expected


@pytest.mark.parametrize("paging", [{"page": 0}, {"page": -1}, {"page_size": 0}])
def test_page_or_page_size_below_one_raises(spark, awkward_dir, paging):
    with pytest.raises(ValueError, match="at least 1"):
        sale_search(spark, awkward_dir, **paging)


def test_shares_include_unknown_genders_in_total(given):
    buyers = {
        "19": ("2004-06-01", "M"),
        "20": ("2003-06-01", "M"),
        "29": ("1994-06-01", "m"),
        "30": ("1993-06-01", None),
    }
    sales_df = given(
        order_info=[order(age, DAY, user_id=age) for age in buyers],
        order_detail=[line(age, age, DAY, sku_name="cup") for age in buyers],
        user_info=[
            user(age, 0, birthday=birthday, gender=gender)
            for age, (birthday, gender) in buyers.items()
        ],
    ).sales()
    assert values(search_sales(sales_df, "cup"), "total", *SHARE_COLUMNS) == [
        (4, 25.0, 50.0, 25.0, 50.0, 0.0)
    ]
    assert values(search_sales(sales_df, "mug"), "total", *SHARE_COLUMNS) == [
        (0, 0.0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_requests_with_invalid_pagination_are_rejected(given):
    paging = [(1, 1), (0, 5), (1, 0), (None, 5), (1, None), (-1, -1)]
    inputs = given(
        search_requests=[request(n, "cup", *pair) for n, pair in enumerate(paging)]
    )
    assert values(
        get_rejected_requests(inputs.table("search_requests")), "request_id"
    ) == [1, 2, 3, 4, 5]


def test_short_names_and_repeated_tokens_rank_first(sold):
    inputs = sold(
        "cup with a very long name",
        "cup",
        "red cup",
        "cup cup",
        "mug",
        search_requests=[request(1, "cup")],
    )
    ranked_df = search_by_relevance(inputs.sales(), inputs.table("search_requests"))
    names = [name for _, name in values(ranked_df, "hit_no", "sku_name")]
    assert names == ["cup cup", "cup", "red cup", "cup with a very long name"]


@pytest.mark.parametrize(
    ("words", "total"),
    [([], 3), (["手机"], 2), (["手机", "手机壳"], 1), ([" 手机", "手机x", ""], 3)],
)
def test_dictionary_search_matches_whole_words_only(sold, words, total):
    tables = {
        "search_requests": [request(1, "手机")],
        "search_words": [{"word": word} for word in words],
    }
    inputs = sold("新款手机", "手机壳", "机械手表", **tables)
    assert values(
        compare_dictionary_search(inputs.matched_lines(), *map(inputs.table, tables))
    ) == [(1, 3, total)]
