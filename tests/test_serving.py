"""Tests for dashboard queries against a populated warehouse, through the serving API and the CLI."""

import json
from datetime import UTC, date, datetime

import pytest

from shopstream import cli, serving
from shopstream.operators.alerts import CouponRule
from shopstream.plans.steps.orders import encode_results
from shopstream.sources.topics import FolderTopics, KafkaTopics
from shopstream.sources.warehouse import Warehouse
from tests.rows import append_input_files, launch, line, order, values

MARCH_FIRST = date(2024, 3, 1)


def run(spark, *args):
    cli.execute(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """Return a warehouse populated through the CLI with three days of data around a leap day."""
    base_dir = tmp_path_factory.mktemp("serving")
    timestamps = ("2024-02-01 12:00", "2024-02-29 23:59:59", "2024-03-01 00:00:01")
    source = append_input_files(
        base_dir / "input",
        startup_log=[launch("a", ts) for ts in (*timestamps, "2024-03-01 09:10")]
        + [launch("b", "2024-03-01 09:30")],
        order_info=[order(ts, ts, total_amount="0.10") for ts in timestamps],
        order_detail=[line(ts, ts, ts, sku_name="red cup") for ts in timestamps],
    )
    for job in (("stream", "dau"), ("stream", "orders"), ("batch", "sales")):
        run(spark, *job, "--source", source, "--output", base_dir / "warehouse")
    return Warehouse(spark, str(base_dir / "warehouse"))


def get_scanned_days(df):
    return {path.split("=")[-1].split("/")[0] for path in df.inputFiles()}


def test_daily_totals_are_computed_from_one_partition(filled):
    totals = serving.daily_totals(filled, MARCH_FIRST)
    assert values(totals, "position", "id", "value") == [
        (1, "dau", 2),
        (2, "new_mid", 1),
        (3, "order_amount", 0.1),
    ]
    assert get_scanned_days(totals) == {"2024-03-01"}


def test_report_date_defaults_to_today(spark, given, warehouse):
    now = datetime.now(UTC)
    inputs = given(
        startup_log=[launch("a", now), launch("b", "2024-03-01")],
        order_info=[order("o", now)],
    )
    run(
        spark,
        "stream",
        "live-dashboard",
        "--source",
        inputs.path,
        "--output",
        warehouse.root,
    )
    latest = serving.latest_figures(warehouse)
    assert values(latest, "report_date", "dau", "new_mid", "order_amount") == [
        (now.date(), 1, 1, 10)
    ]
    assert get_scanned_days(latest) == {str(now.date())}
    for result in (
        serving.daily_totals(warehouse),
        serving.hourly_comparison(warehouse, "dau"),
    ):
        assert set(values(result, "report_date")) == {now.date()}


def test_day_without_data_has_zero_devices_null_revenue_and_24_zero_filled_hours(
    filled,
):
    assert values(
        serving.daily_totals(filled, date(2020, 1, 1)), "position", "value"
    ) == [(1, 0), (2, 0), (3, None)]
    hourly = serving.hourly_comparison(filled, "order_amount", date(2020, 1, 1))
    assert values(hourly, "today", "yesterday") == [(0, 0)] * 24


def test_hourly_comparison_counts_first_launches_and_scans_only_two_days(filled):
    hourly = serving.hourly_comparison(filled, "dau", MARCH_FIRST)
    rows = values(hourly, "report_hour", "today", "yesterday")
    assert len(rows) == 24
    assert [row for row in rows if any(row[1:])] == [
        ("00", 1, 0),
        ("09", 1, 0),
        ("23", 0, 1),
    ]
    assert get_scanned_days(hourly) == {"2024-02-29", "2024-03-01"}


def test_returns_json_responses(filled):
    totals = json.loads(
        serving.daily_totals(filled, date(2020, 1, 1), as_json=True).first().response
    )
    assert {metric["id"]: metric["value"] for metric in totals} == {
        "dau": 0,
        "new_mid": 0,
        "order_amount": None,
    }
    hourly = json.loads(
        serving.hourly_comparison(filled, "dau", MARCH_FIRST, as_json=True)
        .first()
        .response
    )
    assert (
        hourly["today"]["09"],
        hourly["yesterday"]["09"],
        hourly["yesterday"]["23"],
    ) == (1, 0, 1)


def test_unknown_metric_raises(filled):
    with pytest.raises(ValueError, match="unknown metric"):
        serving.hourly_comparison(filled, "new_mid", MARCH_FIRST)


def test_search_scans_only_requested_day(filled):
    result = serving.sale_search(filled, MARCH_FIRST, "CUP")
    assert result.first().total == 1
    assert get_scanned_days(result) == {"2024-03-01"}


@pytest.mark.parametrize(
    ("page", "page_size", "ids"),
    [(500_000_000, 5, ""), (1, 10**20, "2024-03-01 00:00:01")],
)
def test_search_handles_large_page_numbers_and_sizes(filled, page, page_size, ids):
    assert values(
        serving.sale_search(filled, MARCH_FIRST, "cup", page, page_size),
        "total",
        "page_ids",
    ) == [(1, ids)]


def test_cli_limits_batch_size_and_copies_batches_to_sink(
    spark, given, warehouse, tmp_path
):
    given(order_info=[order("a", 0)])
    source = given(order_info=[order("b", 0)]).path
    sink_args = (
        "--sink",
        tmp_path / "copy",
        "--format",
        "csv",
        "--option",
        "header=true",
    )
    run(
        spark,
        "stream",
        "orders",
        "--source",
        source,
        "--output",
        warehouse.root,
        "--max-batch",
        1,
        *sink_args,
    )
    copied = spark.read.csv(str(tmp_path / "copy" / "orders"), header=True)
    assert values(copied, "id") == ["a", "b"] and values(copied, "batch_id") == [0, 1]


def test_cli_prints_search_result(spark, filled, capsys):
    run(
        spark,
        "ask",
        "search",
        "--warehouse",
        filled.root,
        "--day",
        MARCH_FIRST,
        "--keyword",
        "cup",
        "--page-size",
        1,
    )
    assert '"sku_name":"red cup"' in capsys.readouterr().out


def test_cli_saves_query_result(spark, awkward_dir, tmp_path):
    run(
        spark,
        "query",
        "dau_total",
        "--data-dir",
        awkward_dir,
        "--save",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "report_date",
        "dau",
        "new_mid",
    ]


def test_cli_saves_with_custom_format_and_options(spark, filled, tmp_path):
    sink_args = (
        "--save",
        tmp_path / "totals",
        "--format",
        "csv",
        "--option",
        "header=true",
        "--option",
        "sep==",
    )
    run(
        spark,
        "ask",
        "totals",
        "--warehouse",
        filled.root,
        "--day",
        MARCH_FIRST,
        *sink_args,
    )
    saved = spark.read.csv(str(tmp_path / "totals"), header=True, sep="=")
    assert values(saved, "id", "value") == [
        ("dau", "2.0"),
        ("new_mid", "1.0"),
        ("order_amount", "0.1"),
    ]


def test_cli_compacts_known_tables_only(spark, filled):
    before = values(filled.orders.read())
    run(
        spark,
        "batch",
        "compact",
        "--output",
        filled.root,
        "--table",
        "orders",
        "--days",
        MARCH_FIRST,
    )
    assert values(filled.orders.read()) == before
    with pytest.raises(ValueError, match="no table 'root'"):
        run(spark, "batch", "compact", "--output", filled.root, "--table", "root")


def test_tables_can_be_exported_and_queried_in_sql(spark, filled, tmp_path):
    run(
        spark,
        "batch",
        "export",
        "--warehouse",
        filled.root,
        "--table",
        "sales",
        "--save",
        tmp_path / "sales",
    )
    filled.create_views()
    exported = values(spark.read.parquet(str(tmp_path / "sales")))
    assert len(exported) == 3 and exported == values(spark.sql("SELECT * FROM sales"))


def test_source_type_is_resolved_from_prefix(spark):
    assert cli.open_source(spark, "kafka:one:9092,two:9092") == KafkaTopics(
        spark, "one:9092,two:9092"
    )
    assert cli.open_source(spark, "topics:hdfs:///shop/topics") == FolderTopics(
        spark, "hdfs:///shop/topics"
    )
    assert cli.open_source(spark, "hdfs:///shop/input") == "hdfs:///shop/input"
    assert cli.open_source(spark, "kafka:one:9092", "latest", 500) == KafkaTopics(
        spark, "one:9092", "latest", 500
    )


def test_cli_parses_and_validates_coupon_rule():
    args = ["stream", "alerts", "--source", "in", "--output", "out", "--rule"]
    assert cli.build_parser().parse_args([*args, "900,10,4"]).rule == CouponRule(
        900, 10, 4
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*args, "900,7,4"])
