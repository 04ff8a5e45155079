"""Tests for keyed tables, journals, reports, Kafka record mapping and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shopstream.functions.clock import DAY_MS, HOUR_MS
from shopstream.operators.relational.graphs import page_rank
from shopstream.operators.users import clean_users, get_latest_users
from shopstream.session import (
    CHECKPOINT_DIR_SETTING,
    leaving_no_steps,
    materialize,
    get_shared_dir,
)
from shopstream.sources.tables import KeyedTable, BatchVersionedTable
from shopstream.sources.topics import (
    MESSAGE_SCHEMA,
    decode_messages,
    from_kafka_records,
    to_kafka_records,
)
from shopstream.streaming.journal import Journal, TimeRanges
from tests.rows import to_utc_datetime, values

SCHEMA = "k string, v int, day string"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        key=("k",),
        version=("v",),
        partition="day",
    )


def test_unwritten_table_is_empty(table):
    assert table.read().columns == ["k", "v", "day"] and table.read().isEmpty()


def test_unwritten_archive_and_quarantine_are_empty(warehouse):
    assert (
        warehouse.archive.read("2024-01-15").isEmpty()
        and warehouse.quarantined("dau").isEmpty()
    )


def test_upsert_keeps_highest_version_regardless_of_order_and_replays(table, rows):
    for version in (1, 3, 3, 2):
        table.upsert(rows(("a", version, "2024-01-15")))
    assert values(table.read()) == [("a", 3, "2024-01-15")]
    table.compact()
    assert values(table.stored.read()) == [("a", 3, "2024-01-15", False)]


def test_replace_partitions_leaves_other_partitions_untouched(table, rows):
    table.upsert(rows(("a", 5, "1"), ("b", 5, "2"), ("c", 5, "3")))
    original_files = table.read(["1"]).inputFiles()
    table.replace_partitions(rows(("d", 1, "2")), even_if_empty=["3"])
    assert values(table.read(), "k") == ["a", "d"]
    assert table.read(["1"]).inputFiles() == original_files


def test_revise_deletes_only_stale_keys_that_are_not_upserted(spark, rows, tmp_path):
    table = BatchVersionedTable(
        spark,
        str(tmp_path / "table"),
        f"{SCHEMA}, batch_id bigint",
        ("k",),
        partition="day",
    )
    table.revise(0, rows(("kept", 1, "1"), ("renewed", 1, "1"), ("gone", 1, "1")))
    for _ in range(2):
        table.revise(
            1,
            rows(("renewed", 0, "1")),
            stale=table.read_before(1).filter("k != 'kept'"),
        )
    assert values(table.read(), "k", "v") == [("kept", 1), ("renewed", 0)]
    assert table.read_before(1).count() == 3


def test_batch_can_be_retried_after_compaction(spark, rows, tmp_path):
    table = BatchVersionedTable(
        spark,
        str(tmp_path / "table"),
        f"{SCHEMA}, batch_id bigint",
        ("k",),
        partition="day",
    )
    table.revise(0, rows(("a", 0, "1"), ("gone", 0, "1")))
    table.revise(1, rows(("a", 1, "1")), stale=table.read_before(1))
    table.revise(2, rows(("a", 2, "1")))
    table.compact()
    assert values(table.stored.read(), "k", "v") == [("a", 1), ("a", 2)]
    assert values(table.read_before(2), "v") == [1] and values(table.read(), "v") == [2]


def test_read_before_with_since_excludes_deleted_rows(spark, rows, tmp_path):
    schema = f"{SCHEMA}, batch_id bigint"
    table = BatchVersionedTable(
        spark, str(tmp_path / "table"), schema, ("k",), partition="day", clock="v"
    )
    table.revise(0, rows(("old", 1, "1"), ("advanced", 1, "1"), ("gone", 7, "1")))
    table.revise(
        1, rows(("advanced", 5, "1")), stale=table.read_before(1).filter("k != 'old'")
    )
    assert values(table.read_before(2, since=F.lit(5)), "k") == ["advanced"]


def test_journal_returns_earlier_batches_once_and_prunes_partitions(spark, tmp_path):
    def make_batch(*timestamps):
        return spark.createDataFrame([(ts,) for ts in timestamps], "ts bigint")

    Journal(str(tmp_path), DAY_MS).record(make_batch(5, 5, 3 * DAY_MS), 0)
    hourly_journal = Journal(str(tmp_path), HOUR_MS)
    for _ in range(2):
        hourly_journal.record(make_batch(6, 2 * HOUR_MS), 1)
    assert hourly_journal.record(make_batch(), 2) is None
    recorded_batch = hourly_journal.record(make_batch(7), 3)
    history = recorded_batch.earlier(recorded_batch.reach.widened(10))
    assert values(recorded_batch.rows, "ts") == [7] and values(history, "ts") == [
        5,
        5,
        6,
    ]
    assert {path.split("/")[-3] for path in history.inputFiles()} == {
        f"period=0_{DAY_MS}",
        f"period=0_{HOUR_MS}",
    }


def test_time_ranges_exclude_days_between_intervals():
    time_ranges = TimeRanges(
        ((DAY_MS, DAY_MS), (5 * DAY_MS + 9, 5 * DAY_MS + 9))
    ).widened(1)
    assert time_ranges.days() == [str(date(1970, 1, day)) for day in (1, 2, 6)]
    assert not time_ranges.overlaps(2 * DAY_MS, 5 * DAY_MS)


def test_empty_report_overwrites_previous_version(warehouse, rows):
    warehouse.reports.publish("figures", rows(("a", None, "1")))
    assert values(warehouse.reports.read("figures"), "record") == [
        '{"k":"a","v":null,"day":"1"}'
    ]
    warehouse.reports.publish("figures", rows())
    assert warehouse.reports.read("figures").isEmpty()


def test_envelope_round_trips_through_kafka_and_is_derived_for_external_records(spark):
    messages = spark.createDataFrame(
        [(7, 2, to_utc_datetime(1.000001), '{"id":"新"}', "user")], MESSAGE_SCHEMA
    )
    broker_metadata = {
        "partition": F.lit(3),
        "offset": F.lit(2).cast("bigint"),
        "timestamp": F.lit(to_utc_datetime(9)),
    }
    records = to_kafka_records(messages).withColumns(broker_metadata)
    assert values(from_kafka_records(records)) == values(messages)

    external_messages = from_kafka_records(
        records.withColumn(
            "headers", F.lit(None).cast(records.schema["headers"].dataType)
        )
    )
    decoded = decode_messages(external_messages, "user_info").withColumn(
        "second", F.unix_seconds("arrival_ts")
    )
    assert values(decoded, "seq", "pos", "second", "id") == [
        (9000 * 65536 + 3, 2, 9, "新")
    ]


def test_latest_external_record_wins_across_partitions_and_within_a_millisecond(spark):
    updates = [
        (0, 900, to_utc_datetime(1), "1"),
        (1, 5, to_utc_datetime(2), "2"),
        (1, 6, to_utc_datetime(2), "3"),
    ]
    records = spark.createDataFrame(
        [
            (*metadata, f'{{"id":"u","user_level":"{level}"}}'.encode(), "user", None)
            for *metadata, level in updates
        ],
        "partition int, offset long, timestamp timestamp, value binary, topic string, "
        "headers array<struct<key: string, value: binary>>",
    )
    users = clean_users(decode_messages(from_kafka_records(records), "user_info"))
    assert values(get_latest_users(users), "user_level") == ["3"]
    logs = from_kafka_records(records.withColumn("topic", F.lit("event")))
    assert len(set(values(logs, "seq"))) == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in path


def test_cleanup_removes_intermediate_results_and_keeps_final_result(spark):
    shared_dir = Path(get_shared_dir(spark))
    before = set(shared_dir.iterdir())
    with leaving_no_steps(spark):
        assert materialize(spark.range(3)).count() == 3
    assert set(shared_dir.iterdir()) == before
    scores = page_rank(
        spark.createDataFrame([(1, 2, 1)], "node int, target int, weight long"), 3, 0.85
    )
    assert scores.count() == 2 and len(set(shared_dir.iterdir()) - before) == 1


def test_cluster_without_shared_dir_raises():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_shared_dir(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_stub_session("yarn"))
