"""Tests that backfills and streams store each key in one date partition and that batches scan little unrelated data."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopstream import serving
from shopstream.batch.devices import backfill_active_devices
from shopstream.batch.orders import backfill_orders
from shopstream.batch.sales import backfill_sales
from shopstream.sources import histories, tables
from shopstream.streaming import journal
from shopstream.streaming.behaviour import session_job
from shopstream.streaming.devices import dau_job
from shopstream.streaming.orders import order_job
from shopstream.streaming.sales import keyword_watch_job, sale_job
from tests.rows import launch, line, to_utc_datetime, order, user, values

MONTH_TIMESTAMPS = [
    to_utc_datetime("2024-01-01 12:00") + timedelta(days=day) for day in range(30)
]


def make_sale_inputs(day, record_id="o", **fields):
    return {
        "order_info": [order(record_id, day)],
        "order_detail": [line(record_id, record_id, day, **fields)],
    }


def count_scanned_rows(df):
    """Execute a shuffle-free DataFrame and return the output row count of its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def opened(monkeypatch):
    """Record the partitions that are read, as (table or journal name, partition directory) pairs."""
    partitions = set()
    original_read = tables.read_partitions

    def read_and_record(spark, location, schema, names):
        partitions.update(
            (location.rpartition("/")[2], name.partition("/")[0]) for name in names
        )
        return original_read(spark, location, schema, names)

    for module in (tables, journal):
        monkeypatch.setattr(module, "read_partitions", read_and_record)
    return partitions


@pytest.mark.parametrize(
    ("jobs", "options"),
    [
        pytest.param((backfill_orders, backfill_sales), {}, id="full rebuild"),
        pytest.param(
            (backfill_orders, backfill_sales),
            {"days": ["2024-01-02"]},
            id="rebuild of the new day",
        ),
        pytest.param(
            (backfill_orders, backfill_sales),
            {"days": ["2024-01-01"]},
            id="rebuild of the old day",
        ),
        pytest.param((order_job, sale_job), {}, id="stream"),
    ],
)
def test_partition_change_after_backfill_does_not_duplicate_order_or_line(
    spark, given, warehouse, jobs, options
):
    inputs = given(**make_sale_inputs("2024-01-01"))
    for backfill in (backfill_orders, backfill_sales):
        backfill(spark, inputs, warehouse.root)
    given(**make_sale_inputs("2024-01-02"))
    for job in jobs:
        job(spark, inputs, warehouse.root, **options)
    assert (
        values(warehouse.orders.read(), "create_date")
        == values(warehouse.sales.read(), "dt")
        == ["2024-01-02"]
    )


def test_revenue_is_consistent_across_interleaved_streams_and_backfills(
    spark, given, warehouse
):
    def run_job(job, *orders, **options):
        job(spark, given(order_info=orders), warehouse.root, **options)
        return values(warehouse.hourly_revenue.read(), "create_date", "orders")

    assert (
        run_job(
            backfill_orders, order("stays", "2024-01-01"), order("moves", "2024-01-01")
        )
        == []
    )
    assert run_job(order_job, hourly_revenue=True) == [("2024-01-01", 2)]
    assert run_job(backfill_orders, order("moves", "2024-01-02")) == [
        ("2024-01-01", 1),
        ("2024-01-02", 1),
    ]
    assert run_job(order_job, order("moves", "2024-01-03")) == [
        ("2024-01-01", 1),
        ("2024-01-03", 1),
    ]
    assert values(warehouse.orders.read(), "create_date") == [
        "2024-01-01",
        "2024-01-03",
    ]


def test_aggregates_update_incrementally_and_reflect_new_keywords(
    spark, given, warehouse, opened
):
    def run_jobs(keyword, **input_tables):
        inputs = given(**input_tables)
        keywords_df = spark.createDataFrame([(keyword,)], "keyword string")
        order_job(spark, inputs, warehouse.root, hourly_revenue=True)
        keyword_watch_job(spark, inputs, warehouse.root, keywords=keywords_df)
        return values(warehouse.keyword_hits.read(), "keyword", "create_hour", "hits")

    assert run_jobs(
        "cup", **make_sale_inputs("2024-01-01 08:00", sku_name="red cup")
    ) == [("cup", "08", 1)]
    assert run_jobs(
        "cup", **make_sale_inputs("2024-01-01 09:00", sku_name="red cup")
    ) == [("cup", "09", 1)]
    assert run_jobs(
        "red", **make_sale_inputs("2024-01-01 09:30", "p", sku_name="red hat")
    ) == [("red", "09", 2)]
    assert not {"orders", "watched_sales"} & {table for table, _ in opened}


def test_batch_with_one_old_row_reads_only_nearby_partitions(
    spark, given, warehouse, opened
):
    inputs = given(
        order_info=[order(str(day), day) for day in MONTH_TIMESTAMPS],
        user_info=[user("u", MONTH_TIMESTAMPS[0], gender="F")],
        startup_log=[launch("d", day, uid="u") for day in MONTH_TIMESTAMPS],
    )
    for job in (sale_job, session_job):
        job(spark, inputs, warehouse.root)
    opened.clear()

    bounds = (MONTH_TIMESTAMPS[0], MONTH_TIMESTAMPS[-1])
    given(
        order_detail=[line(str(ts), str(ts), ts) for ts in bounds],
        startup_log=[launch("d", ts) for ts in bounds],
    )
    for job in (sale_job, session_job):
        job(spark, inputs, warehouse.root)
    assert len({partition for name, partition in opened if name == "input"}) == 2
    assert values(warehouse.sales.read(), "user_gender") == ["F", "F"]
    assert (
        values(warehouse.sessions.read(), "launches", "accounts")
        == [(1, 1)] * 28 + [(2, 1)] * 2
    )


def test_small_key_lookup_skips_unrelated_parquet_pages(spark, warehouse, monkeypatch):
    history = warehouse.user_history
    ids_df = spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    history.add(ids_df.to(history.schema))
    keys_df = spark.createDataFrame(ids_df.take(3), "id string")
    assert count_scanned_rows(history.of_keys(keys_df, 1)) < 5_000
    pushdown_ids = values(history.of_keys(keys_df, 1), "id")
    monkeypatch.setattr(histories, "MAX_PUSHED_KEYS", 2)
    assert (
        values(history.of_keys(keys_df, 1), "id")
        == pushdown_ids
        == values(keys_df, "id")
    )


def test_history_compacts_previous_batches_and_excludes_failed_attempt(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(histories, "SETTLE_EVERY_BATCHES", 4)
    history = warehouse.user_history
    for batch_id in (1, 2, 3, 4):
        history.add(
            spark.range(1).select(F.lit(str(batch_id)).alias("id")).to(history.schema),
            batch_id,
        )
    assert values(history.before(4), "id") == ["1", "2", "3"]
    assert history.read().select(F.input_file_name()).distinct().count() == 2


def test_device_is_deduplicated_per_day_and_new_on_earliest_date(
    spark, given, warehouse
):
    def count_new_devices(day):
        return values(
            serving.daily_totals(warehouse, date(2024, 1, day)).filter(
                "id = 'new_mid'"
            ),
            "value",
        )

    backfill_active_devices(
        spark, given(startup_log=[launch("a", "2024-01-15 09:00")]), warehouse.root
    )
    for ts in ("2024-01-15 10:00", "2024-01-15 11:00"):
        dau_job(spark, given(startup_log=[launch("a", ts)]), warehouse.root)
    assert values(warehouse.active_devices.stored.read(), "log_hour") == [
        "09"
    ] and count_new_devices(15) == [1]

    dau_job(
        spark,
        given(startup_log=[launch("a", "2024-01-14"), launch("a", "2024-01-16")]),
        warehouse.root,
    )
    assert [count_new_devices(day) for day in (14, 15, 16)] == [[1], [0], [0]]


@pytest.mark.parametrize(
    "failing",
    [(histories.HistoryTable, "add"), (tables.KeyedTable, "upsert")],
    ids=["places", "rows"],
)
def test_order_changing_partition_is_counted_once_after_failed_write_is_retried(
    spark, given, warehouse, monkeypatch, failing
):
    def fail_write(*_):
        raise OSError("storage is unavailable")

    order_job(
        spark,
        given(order_info=[order("o", MONTH_TIMESTAMPS[0])]),
        warehouse.root,
        hourly_revenue=True,
    )
    inputs = given(order_info=[order("o", MONTH_TIMESTAMPS[1])])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is unavailable"
    ):
        patch.setattr(*failing, fail_write)
        order_job(spark, inputs, warehouse.root)

    order_job(spark, inputs, warehouse.root)
    assert values(warehouse.orders.read(), "create_date") == ["2024-01-02"]
    assert values(warehouse.hourly_revenue.read(), "create_date", "orders") == [
        ("2024-01-02", 1)
    ]
