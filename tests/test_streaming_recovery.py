"""Tests that job output is independent of input order, batch boundaries, restarts and crashes."""

import functools
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopstream.plans import support
from shopstream.plans.catalog import QUERIES
from shopstream.plans.sql import load_sql
from shopstream.schemas import TOPICS
from shopstream.sources.inputs import InputFolder
from shopstream.sources.tables import BatchVersionedTable
from shopstream.streaming import alerts
from shopstream.streaming.alerts import alert_job
from shopstream.streaming.sales import sale_job
from tests.comparison import run_sql
from tests.rows import action, append_input_files, line, order, user, values

NUM_INPUT_BATCHES = 3


def delete_last_commits(warehouse_root: str) -> None:
    """Simulate a crash in every stage, leaving its last batch written but not committed to the checkpoint."""
    for commits_dir in Path(warehouse_root).glob("checkpoints/*/*/commits"):
        last_commit = max(
            (path for path in commits_dir.iterdir() if path.name.isdigit()),
            key=lambda path: int(path.name),
        )
        for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            path.unlink(missing_ok=True)


@pytest.fixture
def run_in_pieces(spark, awkward_tables, warehouse, tmp_path, monkeypatch):
    """Run a query after each input batch against one warehouse, simulating a crash before the last run."""
    monkeypatch.setattr(support, "new_warehouse", lambda _: warehouse)
    feeds = {name: rows for name, rows in awkward_tables.items() if name in TOPICS}
    static_tables = {
        name: rows for name, rows in awkward_tables.items() if name not in TOPICS
    }

    def run_query(name: str):
        for batch_index in range(NUM_INPUT_BATCHES):
            batch = {
                feed: rows[batch_index::NUM_INPUT_BATCHES]
                for feed, rows in feeds.items()
            }
            data_dir = append_input_files(
                tmp_path / "input", **batch, **({} if batch_index else static_tables)
            )
            if batch_index == NUM_INPUT_BATCHES - 1:
                delete_last_commits(warehouse.root)
            result = QUERIES[name](spark, data_dir)
        return result

    return run_query


def test_every_post_is_published_and_archived_exactly_once(
    run_in_pieces, warehouse, awkward_tables
):
    result = run_in_pieces("log_ingest_job")
    payloads = {row["seq"]: row["payload"] for row in awkward_tables["raw_logs"]}
    assert values(result, "seq") == sorted(payloads)
    published = values(result.filter("topic != 'rejected'"), "dt", "message")
    assert values(warehouse.archive.read(), "dt", "value") == published
    rejected = [
        (seq, payloads[seq])
        for seq in values(result.filter("topic = 'rejected'"), "seq")
    ]
    assert (
        rejected
        and values(warehouse.quarantined("log_ingest"), "seq", "record") == rejected
    )


def test_every_change_is_published_once_per_delivery(
    run_in_pieces, warehouse, awkward_dir
):
    published = values(run_in_pieces("changelog_job"), "seq", "pos", "topic")
    rejected = [
        (seq, 0, "rejected_changes")
        for seq in values(warehouse.quarantined("changelog"), "seq")
    ]
    expected = [
        tuple(row.values())
        for row in run_sql(awkward_dir, load_sql("route_changes")).to_pylist()
    ]
    assert Counter(published + rejected) == Counter(expected)


def test_incremental_estimates_match_single_batch(
    spark, run_in_pieces, awkward_dir, monkeypatch
):
    incremental_estimates = values(run_in_pieces("stream_approx_active_accounts"))
    monkeypatch.undo()
    assert incremental_estimates == values(
        QUERIES["stream_approx_active_accounts"](spark, awkward_dir)
    )


def test_partially_failed_batch_completes_on_restart(
    spark, given, warehouse, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    inputs = given(event_log=[action("d", 6000, "coupon", uid) for uid in "abc"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is unavailable"
    ):
        patch.setattr(BatchVersionedTable, "revise", raise_storage_error)
        alert_job(spark, inputs, warehouse.root)
    assert not spark.streams.active

    alert_job(
        spark, given(event_log=[action("d", 6001, "coupon", "e")]), warehouse.root
    )
    assert values(warehouse.alerts.read(), "uids") == [["a", "b", "c", "e"]] * 5


def test_backlog_can_be_processed_one_file_per_batch(spark, given, warehouse):
    given(order_detail=[line("l", "o", 1000)])
    given(order_info=[order("o", 1100)])
    inputs = given(user_info=[user("u", 1050, user_level="3")])
    sale_job(
        spark, InputFolder(spark, inputs.path, max_files_per_batch=1), warehouse.root
    )
    assert values(warehouse.sales.read(), "order_detail_id", "user_level") == [
        ("l", "3")
    ]
