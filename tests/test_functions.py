"""Tests for column expressions, using hand-computed cases. Phone numbers and invalid values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.functions.clock import (
    age_in_years,
    format_date,
    format_hour,
    time_ms,
    wall_clock_ms,
)
from shopstream.functions.numbers import floor_to_multiple, percentage
from shopstream.functions.text import mask_phone, tokens
from shopstream.functions.values import parse_amount, parse_date, parse_units, valid_ts
from tests.rows import to_epoch_millis


@pytest.fixture
def check(spark):
    """Provide a helper asserting that a single-column function maps each key of `cases` to its expected value."""

    def assert_cases(column_fn, cases, input_type="string"):
        row = (
            spark.range(1)
            .select(*(column_fn(F.lit(value).cast(input_type)) for value in cases))
            .first()
        )
        assert dict(zip(cases, row)) == cases

    return assert_cases


def test_parse_amount_requires_plain_number_with_at_most_two_decimals(check):
    valid = {
        "0": 0,
        "-35.5": Decimal("-35.50"),
        "99999999999999.99": Decimal("99999999999999.99"),
    }
    invalid = (
        "1.234",
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "1,299.00",
        "５",
        "100000000000000",
        "",
        None,
    )
    check(parse_amount, valid | dict.fromkeys(invalid))


def test_time_ms_requires_valid_utc_timestamp_in_strict_format(check):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    valid = {
        text: to_epoch_millis(text)
        for text in (
            "2024-02-29 23:59:59",
            "2024-03-10 02:30:00",
            "1500-01-01 00:00:00",
        )
    }
    invalid = (
        "2023-02-29 00:00:00",
        "2024-01-15 24:00:00",
        "2024-01-15 10:00:60",
        "2024-01-15T10:00:00",
    )
    check(
        time_ms,
        valid
        | dict.fromkeys(
            (*invalid, "2024-1-15 10:00:00", "0000-01-01 00:00:00", "2024-01-15", None)
        ),
    )


def test_parse_date_requires_valid_date_in_strict_format(check):
    check(
        parse_date,
        {
            "2000-02-29": date(2000, 2, 29),
            "1999-02-29": None,
            "2000-2-9": None,
            "2000-02-09 ": None,
        },
    )


def test_parse_units_requires_positive_integer_with_at_most_six_digits(check):
    check(
        parse_units,
        {"1": 1, "007": 7, "999999": 999999}
        | dict.fromkeys(("0", "-1", "0000001", "1.0", "two", None)),
    )


def test_valid_ts_accepts_only_1970_through_2099(check):
    check(
        valid_ts,
        {0: True, 4102444799999: True, -1: False, 4102444800000: False, None: False},
        "bigint",
    )


def test_mask_phone_masks_fourth_through_seventh_characters(check):
    check(
        mask_phone,
        {
            "10012345678": "100****5678",
            "10": "10****",
            "": "****",
            None: None,
            "😀" * 8: "😀😀😀****😀",
        },
    )


def test_tokenizes_into_han_characters_and_alphanumeric_runs(check):
    cases = {
        "云岫Play 4GB+64GB手机": ["云", "岫", "play", "4gb", "64gb", "手", "机"],
        "ＰＲＯ-CAFÉ": ["ｐｒｏ", "café"],
    }
    check(tokens, cases | {" ,+ ": [], None: None})


def test_dictionary_tokenization_uses_forward_maximum_matching(check):
    dictionary = F.lit(["手机", "手机壳", "机壳套"])
    check(
        lambda text: tokens(text, dictionary),
        {"手机壳套": ["手机壳", "套"], "新手机x": ["新", "手机", "x"]},
    )


def test_percentage_rounds_half_up(spark):
    cases = {
        (2, 3): 66.7,
        (1, 16): 6.3,
        (1, 2000): 0.1,
        (1, 2001): 0.0,
        (0, 0): 0.0,
        (5, 5): 100.0,
    }
    row = (
        spark.range(1)
        .select(*(percentage(F.lit(part), F.lit(total)) for part, total in cases))
        .first()
    )
    assert list(row) == list(cases.values())


def test_age_uses_365_day_years_and_truncates_toward_zero(check):
    cases = {"2004-01-20": 20, "2004-01-21": 19, "2024-06-01": 0, "2031-05-06": -7}
    check(
        lambda birthday: age_in_years(birthday, F.lit(date(2024, 1, 15))), cases, "date"
    )


def test_floor_rounds_negative_numbers_down(check):
    check(
        lambda value: floor_to_multiple(value, 5),
        {9: 5, 10: 10, 0: 0, -1: -5},
        "bigint",
    )


@pytest.mark.parametrize(
    ("zone", "cases"),
    [
        (
            "UTC",
            {
                "2024-01-15 23:59:59.999": "2024-01-15 23",
                "2024-01-16 00:00": "2024-01-16 00",
            },
        ),
        (
            "+08:00",
            {
                "2024-01-15 15:59:59.999": "2024-01-15 23",
                "2024-01-15 16:00": "2024-01-16 00",
            },
        ),
        (
            "Europe/Berlin",
            {"2024-01-15 23:00": "2024-01-16 00", "2024-07-15 23:00": "2024-07-16 01"},
        ),
    ],
)
def test_date_and_hour_use_given_time_zone_instead_of_session_zone(check, zone, cases):
    def format_date_and_hour(epoch_ms):
        return F.concat_ws(
            " ",
            format_date(wall_clock_ms(epoch_ms, zone)),
            format_hour(wall_clock_ms(epoch_ms, zone)),
        )

    check(
        format_date_and_hour,
        {to_epoch_millis(timestamp): expected for timestamp, expected in cases.items()},
        "bigint",
    )
