"""Tests for joining order lines to orders and buyers, using hand-computed cases."""

import pytest

from shopstream.operators.orders import outer_join_orders
from shopstream.operators.sales import with_buyer_at_sale, with_latest_buyer
from tests.rows import line, order, user, values


def test_line_matches_order_within_600_seconds_before_or_after(given):
    lines = [
        line(str(second), "o", second)
        for second in (399.999999, 400, 1000, 1600, 1600.000001)
    ]
    sales_df = given(order_info=[order("o", 1000)], order_detail=lines).sales()
    assert values(sales_df, "order_detail_id") == ["1000", "1600", "400"]


@pytest.mark.parametrize("sends", [3, 300], ids=["joined", "swept"])
def test_keeps_latest_matched_line_with_its_latest_matching_order(given, sends):
    orders = [order("o", second, order_status=str(second)) for second in range(sends)]
    lines = [
        line("l", "o", second, order_price=str(second)) for second in (0, -599, 5000)
    ]
    sales_df = given(order_info=orders, order_detail=lines * 2).sales()
    assert values(sales_df, "sku_price", "order_status") == [(-599, "1")]


@pytest.mark.parametrize("copies", [1, 100], ids=["compared", "merged"])
def test_buyer_is_joined_as_of_later_of_order_and_line_arrival(given, copies):
    versions = [
        user("u", second, user_level=level)
        for second, level in zip((-9000, 100, 100, 101), "1234")
    ]
    lines = [line("a", "o", 0), line("b", "o", 100)]
    inputs = given(
        order_info=[order("o", 50)], order_detail=lines, user_info=versions * copies
    )
    assert values(inputs.sales(), "order_detail_id", "user_level") == [
        ("a", "1"),
        ("b", "3"),
    ]
    assert values(
        with_latest_buyer(inputs.matched_lines(), inputs.user_messages()), "user_level"
    ) == ["4", "4"]


def test_sale_without_a_known_buyer_is_kept(given):
    inputs = given(
        order_info=[order("o", 0, user_id="")],
        order_detail=[line("l", "o", 0)],
        user_info=[user("", 0, gender="F")],
    )
    assert values(inputs.sales(), "user_gender", "user_age", "user_level") == [
        (None, 0, None)
    ]
    null_age_df = with_buyer_at_sale(
        inputs.matched_lines(), inputs.user_messages(), unknown_age=None
    )
    assert values(null_age_df, "user_age") == [None]


def test_outer_join_keeps_unmatched_orders_and_lines(given):
    lines = [
        line("near", "o", -0.0009),
        line("far", "o", 600.0001),
        line("stray", "lost", 0),
    ]
    inputs = given(order_info=[order("o", 0), order("empty", 0)], order_detail=lines)
    assert values(
        outer_join_orders(inputs.orders(), inputs.lines()),
        "order_id",
        "gap_ms",
        "status",
    ) == [
        ("empty", None, "no_line"),
        ("lost", None, "no_order"),
        ("o", 0, "matched"),
        ("o", 600000, "too_far"),
    ]
