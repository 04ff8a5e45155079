"""Tests for batch loads, backfills and repairs: which rows they change or preserve, and idempotency."""

import json
from datetime import date

import pytest

from shopstream.batch.alerts import backfill_alerts
from shopstream.batch.devices import (
    backfill_active_devices,
    load_launches,
    replay_archived_day,
)
from shopstream.batch.orders import backfill_orders, load_accounts, write_line_batch
from shopstream.batch.quality import (
    MESSAGE_AUDIT,
    POST_DECODING,
    audit_messages,
    decode_posted_logs,
)
from shopstream.batch.sales import (
    SALE_BACKFILL,
    backfill_sales,
    backfill_sales_from_changes,
    build_buyer_products,
    repair_sale_buyers,
)
from shopstream.operators.validation import VALIDATED_FEEDS
from shopstream.plans.devices import archive_day_replay
from shopstream.plans.sql import load_sql
from shopstream.streaming.ingest import log_ingest_job
from shopstream.streaming.sales import sale_job
from tests.comparison import run_sql
from tests.rows import (
    action,
    change,
    append_input_files,
    launch,
    line,
    order,
    post,
    user,
    values,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (backfill_active_devices, "active_devices"),
        (backfill_orders, "orders"),
        (backfill_alerts, "alerts"),
        (backfill_sales, "sales"),
        (backfill_sales_from_changes, "sales"),
        (build_buyer_products, "buyer_products"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job, table):
    def run_and_collect():
        job(spark, awkward_dir, warehouse.root)
        return values(spark.read.parquet(getattr(warehouse, table).path))

    assert run_and_collect() == run_and_collect()


def test_backfill_overwrites_only_requested_days_even_if_empty(spark, given, warehouse):
    backfill_orders(
        spark,
        given(order_info=[order("a", "2024-01-14"), order("b", "2024-01-15")]).path,
        warehouse.root,
    )
    updated_inputs = given(
        order_info=[
            order("a", "2024-01-16"),
            order("b", "2024-01-15", total_amount="1"),
        ]
    )
    backfill_orders(
        spark, updated_inputs.path, warehouse.root, days=["2024-01-14", "2024-01-16"]
    )
    stored_rows = values(warehouse.orders.read(), "id", "create_date", "total_amount")
    assert stored_rows == [("a", "2024-01-16", 10), ("b", "2024-01-15", 10)]


def test_alert_backfill_includes_coupons_from_before_midnight(spark, given, warehouse):
    inputs = given(
        event_log=[action("d", "2024-01-14 23:58", "coupon", uid) for uid in "abc"]
    )
    backfill_alerts(spark, inputs.path, warehouse.root, days=["2024-01-15"])
    assert values(warehouse.alerts.read(), "alert_date") == ["2024-01-15"] * 3


def test_sale_job_enriches_with_buyers_from_initial_load(
    spark, given, warehouse, tmp_path
):
    export_dir = append_input_files(
        tmp_path / "export",
        user_info=[user("u", 0, gender="M"), user("u", 1, gender="F"), user("", 0)],
    )
    for _ in range(2):
        load_accounts(spark, export_dir, warehouse.root)
    sale_job(
        spark,
        given(order_info=[order("o", 100)], order_detail=[line("l", "o", 100)]),
        warehouse.root,
    )
    assert (
        values(warehouse.sales.read(), "user_gender")
        == values(warehouse.users.read(), "gender")
        == ["F"]
    )


def test_load_inserts_only_new_devices_without_overwriting(given, warehouse):
    rows = [
        launch("a", "2024-01-15 09:00"),
        launch("a", "2024-01-15 08:00"),
        launch("a", "2024-01-16 07:00"),
    ]
    launches_df = given(startup_log=rows).launches()
    load_launches(launches_df.filter("log_hour = '09'"), warehouse.root, 1)
    for _ in range(2):
        load_launches(launches_df, warehouse.root, 2)
    assert values(warehouse.loaded_devices.read(), "load_no", "log_hour") == [
        (1, "09"),
        (2, "07"),
    ]


def test_replay_overwrites_only_requested_day(spark, given, warehouse):
    existing_launches = [
        launch("old", day) for day in ("2024-01-14", "2024-01-15", "2024-01-16")
    ]
    posts = [
        post(timestamp, '{"type":"startup","mid":"new"}')
        for timestamp in ("2024-01-14", "2024-01-15", "2024-01-15 01:00")
    ]
    inputs = given(startup_log=existing_launches, raw_logs=posts)
    backfill_active_devices(spark, inputs.path, warehouse.root)
    log_ingest_job(spark, inputs, warehouse.root)
    for _ in range(2):
        assert values(
            replay_archived_day(spark, warehouse.root, date(2024, 1, 15))
        ) == [("new", 2)]
    replay_archived_day(spark, warehouse.root, date(2024, 1, 16))
    assert values(warehouse.active_devices.read(), "log_date", "mid") == [
        ("2024-01-14", "old"),
        ("2024-01-15", "new"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_replay_keeps_one_earliest_launch_per_device(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    launches_by_device = {}
    for row in run_sql(
        data_dir, f"{load_sql('parse_startups')} WHERE log_date = '2024-01-15'"
    ).to_pylist():
        launches_by_device.setdefault(row["mid"], []).append(
            tuple(row[name] for name in ("ts", "log_hour", "uid", "os", "vs"))
        )
    replayed_rows = archive_day_replay(spark, data_dir).collect()
    assert sorted(row.mid for row in replayed_rows) == sorted(launches_by_device)
    for row in replayed_rows:
        launches = launches_by_device[row.mid]
        assert (row.log_date, row.ts, row.launches) == (
            "2024-01-15",
            min(ts for ts, *_ in launches),
            len(launches),
        )
        assert (row.ts, row.log_hour, row.uid, row.os, row.vs) in launches


def test_repair_updates_only_sales_with_missing_buyer(spark, given, warehouse):
    buyers = ("blank", "late", "never")
    inputs = given(
        order_info=[order(buyer, 100, user_id=buyer) for buyer in buyers],
        order_detail=[line(buyer, buyer, 100) for buyer in buyers],
        user_info=[
            user("blank", 0),
            user("blank", 200, gender="M"),
            user("late", 300, gender="M"),
            user("late", 200, gender="F"),
        ],
    )
    backfill_sales(spark, inputs.path, warehouse.root)
    assert values(
        repair_sale_buyers(spark, inputs.path, warehouse.root), "user_id"
    ) == ["late"]
    assert repair_sale_buyers(spark, inputs.path, warehouse.root).isEmpty()
    assert values(warehouse.sales.read(), "user_id", "user_gender") == [
        ("blank", None),
        ("late", "F"),
        ("never", None),
    ]


def test_line_upsert_keeps_highest_batch_and_skips_empty_batch(
    given, warehouse, tmp_path
):
    rows = [
        line("l", "later batch", 0),
        line("l", "earlier batch", 0),
        line("", "no id", 0),
    ]
    lines_df = given(order_detail=rows).table("order_detail")
    write_line_batch(lines_df.filter("id = ''"), warehouse.root, 0)
    assert not (tmp_path / "warehouse").exists()
    write_line_batch(lines_df.filter("order_id = 'later batch'"), warehouse.root, 2)
    write_line_batch(lines_df.filter("order_id = 'earlier batch'"), warehouse.root, 1)
    assert values(warehouse.order_lines.read(), "batch_no", "order_id") == [
        (2, "later batch")
    ]


def test_cdc_backfill_quarantines_invalid_entries_and_row_images(
    spark, given, warehouse
):
    entries = [
        post(0, "{"),
        change(
            0, "order_info", "INSERT", order("o", 0), order("p", 0, total_amount="n/a")
        ),
    ]
    backfill_sales_from_changes(spark, given(change_log=entries).path, warehouse.root)
    quarantined_rows = values(
        warehouse.quarantined(SALE_BACKFILL), "source", "pos", "reason"
    )
    assert quarantined_rows == [
        ("change_log", 0, "malformed"),
        ("order_info", 1, "bad_amount"),
    ]


def test_decoding_quarantines_payloads_unchanged(spark, given, warehouse):
    inputs = given(raw_logs=[post(0, " {"), post(0, "{ }"), post(0, '{"mid":1}')])
    decode_posted_logs(spark, inputs.path, warehouse.root)
    assert values(warehouse.quarantined(POST_DECODING), "reason", "record") == [
        ("bad_key", "{ }"),
        ("malformed", " {"),
    ]


def test_audit_counts_every_distinct_message(
    spark, awkward_tables, awkward_dir, warehouse
):
    audit_messages(spark, awkward_dir, warehouse.root)
    report = [
        json.loads(record)
        for record in values(warehouse.reports.read(MESSAGE_AUDIT), "record")
    ]
    quarantined_sources = values(warehouse.quarantined(MESSAGE_AUDIT), "source")
    assert sorted(counts["source"] for counts in report) == sorted(VALIDATED_FEEDS)
    for counts in report:
        assert counts["rejected"] == quarantined_sources.count(counts["source"]) > 0
        assert counts["accepted"] + counts["rejected"] == len(
            {row["seq"] for row in awkward_tables[counts["source"]]}
        )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_audit_handles_empty_feeds_duplicates_and_seq_collisions(
    spark, given, warehouse, copies
):
    valid_row = action("d", 0, None)
    rows = [
        valid_row,
        valid_row | {"uid": "u"},
        valid_row | {"mid": None},
        valid_row | {"ts": None},
        action("", 0, "coupon"),
    ]
    audit_messages(spark, given(event_log=rows * copies), warehouse.root)
    report = [
        json.loads(record)
        for record in values(warehouse.reports.read(MESSAGE_AUDIT), "record")
    ]
    counts = {row["source"]: (row["accepted"], row["rejected"]) for row in report}
    assert counts == dict.fromkeys(VALIDATED_FEEDS, (0, 0)) | (
        {"event_log": (1, 2)} if copies else {}
    )
    reasons = values(warehouse.quarantined(MESSAGE_AUDIT), "reason")
    assert reasons == (["bad_key", "bad_key", "bad_time"] if copies else [])
