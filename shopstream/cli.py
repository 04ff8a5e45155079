"""Command-line interface to run jobs, serve dashboard requests, run queries and compact tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopstream import serving
from shopstream.batch import alerts as alert_batches
from shopstream.batch import devices as device_batches
from shopstream.batch import orders as order_batches
from shopstream.batch import quality, training
from shopstream.batch import sales as sale_batches
from shopstream.operators.alerts import CouponRule
from shopstream.operators.dashboard import HOURLY_METRICS
from shopstream.plans.catalog import QUERIES
from shopstream.session import build_session
from shopstream.sources.inputs import InputFolder
from shopstream.sources.sinks import Sink
from shopstream.sources.topics import FolderTopics, KafkaTopics
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming import (
    alerts,
    behaviour,
    cutover,
    dashboard,
    devices,
    ingest,
    orders,
    paths,
    sales,
)
from shopstream.streaming.monitoring import ProgressLogger
from shopstream.streaming.runtime import BATCH_INTERVAL_S, Source

STREAMING_JOBS = {
    "log-ingest": ingest.log_ingest_job,
    "changelog": ingest.changelog_job,
    "feed-load": ingest.feed_load_job,
    "dau": devices.dau_job,
    "bounded-dau": devices.bounded_dau_job,
    "device-register": devices.device_register_job,
    "activity-estimates": devices.activity_estimate_job,
    "orders": orders.order_job,
    "users": orders.user_table_job,
    "order-mirror": orders.order_mirror_job,
    "unpaid-orders": orders.unpaid_order_job,
    "sales": sales.sale_job,
    "order-join": sales.order_join_job,
    "keyword-watch": sales.keyword_watch_job,
    "unmatched-messages": sales.unmatched_message_job,
    "alerts": alerts.alert_job,
    "sessions": behaviour.session_job,
    "trending-items": behaviour.trending_item_job,
    "late-actions": behaviour.late_action_job,
    "retry-filter": behaviour.retry_filter_job,
    "logs-to-dau": paths.logs_to_dau,
    "logs-to-alerts": paths.logs_to_alerts,
    "changes-to-orders": paths.changes_to_orders,
    "changes-to-sales": paths.changes_to_sales,
    "live-dashboard": dashboard.live_dashboard_job,
    "cutover": cutover.cut_over,
}

BATCH_JOBS = {
    "active-devices": device_batches.backfill_active_devices,
    "replay-archive": device_batches.replay_archived_day,
    "device-sketches": device_batches.sketch_active_devices,
    "orders": order_batches.backfill_orders,
    "accounts": order_batches.load_accounts,
    "alerts": alert_batches.backfill_alerts,
    "sales": sale_batches.backfill_sales,
    "sales-from-changes": sale_batches.backfill_sales_from_changes,
    "repair-buyers": sale_batches.repair_sale_buyers,
    "buyer-products": sale_batches.build_buyer_products,
    "audit": quality.audit_messages,
    "abuse-scores": training.abuse_scores,
    "gender-scores": training.gender_scores,
    "churn-scores": training.churn_scores,
    "recommendations": training.recommendations,
    "buyer-segments": training.buyer_segments,
    "forecast": training.hourly_forecast,
    "compact": quality.compact_table,
    "export": quality.export_table,
}

REQUESTS = {
    "totals": serving.daily_totals,
    "hours": serving.hourly_comparison,
    "search": serving.sale_search,
    "latest": serving.latest_figures,
}

COMMANDS = {
    "stream": ("run a streaming job", STREAMING_JOBS),
    "batch": ("run a batch job", BATCH_JOBS),
    "ask": ("answer a dashboard request from a warehouse", REQUESTS),
    "query": ("run a ready-made query on a folder of input tables", QUERIES),
}


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _parse_coupon_rule(text: str) -> CouponRule:
    try:
        return CouponRule(*map(int, text.split(",")))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# A function parameter whose name is listed here is exposed as a CLI option on that function's command.
OPTIONS: dict[str, dict[str, Any]] = {
    "source": {
        "help": "a folder of input tables; for streams also kafka:<servers> or topics:<folder>"
    },
    "data_dir": {"help": "a folder of input tables"},
    "output": {"help": "the warehouse to write to"},
    "warehouse": {"help": "the warehouse to read from"},
    "topics": {
        "help": "publish to kafka:<servers> or topics:<folder> instead of the warehouse's own topics"
    },
    "keywords": {"help": "a Parquet table with a column `keyword`"},
    "live": {
        "action": "store_true",
        "help": "keep running, with a batch every five seconds",
    },
    "late_every_s": {
        "type": _parse_positive_int,
        "help": "take in late rows only this often; choose before the first run",
    },
    "max_delay": {
        "help": "how long after its end a day stays in state, such as '2 hours'"
    },
    "border": {
        "type": _parse_utc_datetime,
        "help": "the time of arrival at which the backfill ends and the streams begin",
    },
    "sink": {
        "metavar": "LOCATION",
        "help": "also write every batch here; {table} stands for the table's name",
    },
    "rule": {
        "type": _parse_coupon_rule,
        "metavar": "WINDOW_S,SLIDE_S,ACCOUNTS",
        "help": "the coupon rule; 300,5,3 if unset",
    },
    "idle_ms": {"type": _parse_positive_int, "help": "the gap that ends a session"},
    "max_lag_ms": {"type": int, "help": "the lag beyond which an action is late"},
    "gap_s": {
        "type": _parse_positive_int,
        "help": "how soon an equal post counts as a retry",
    },
    "as_json": {
        "action": "store_true",
        "help": "answer with the JSON text that the dashboard fetches",
    },
    "hourly_revenue": {
        "action": "store_true",
        "help": "also keep the table of hourly revenue",
    },
    "latest_buyers": {
        "action": "store_true",
        "help": "describe buyers as they are now",
    },
    "zone": {"help": "the time zone of days and hours, by name or offset"},
    "table": {"help": "the name of a table in the warehouse"},
    "days": {"nargs": "+", "help": "only these days, as yyyy-MM-dd"},
    "day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "today": {
        "type": date.fromisoformat,
        "help": "the first day that the model must not learn from",
    },
    "train_before": {
        "type": _parse_utc_datetime,
        "help": "the moment from which labels are held out",
    },
    "metric": {"choices": HOURLY_METRICS},
    "keyword": {"help": "the text to search for"},
    "page": {"type": _parse_positive_int, "help": "counted from 1"},
    "page_size": {"type": _parse_positive_int},
}


def _add_target_parser(
    subparsers: Any, name: str, function: Callable[..., object]
) -> None:
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(
        function=function, save=None, starting_offsets="earliest", max_batch=None
    )
    signature = inspect.signature(function)
    for parameter in signature.parameters.values():
        if parameter.name in OPTIONS:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    if function in STREAMING_JOBS.values():
        parser.add_argument(
            "--starting-offsets",
            help="where a new Kafka consumer begins: earliest, latest or JSON",
        )
        parser.add_argument(
            "--max-batch",
            type=_parse_positive_int,
            help="the most Kafka records or files of a feed in a batch",
        )
    if signature.return_annotation == "DataFrame":
        parser.add_argument(
            "--save",
            help="write the whole result to this new folder or index instead of showing it",
        )
    if signature.return_annotation == "DataFrame" or "sink" in signature.parameters:
        parser.add_argument(
            "--format",
            default="parquet",
            help="any Spark data source on the class path",
        )
        parser.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for that data source",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for `<command> <target> <options>`."""
    parser = argparse.ArgumentParser(prog="shopstream", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)
    for command, (summary, functions) in COMMANDS.items():
        targets = commands.add_parser(command, help=summary).add_subparsers(
            metavar="name", required=True
        )
        for name, function in functions.items():
            _add_target_parser(targets, name, function)
    return parser


def open_source(
    spark: SparkSession,
    location: str,
    starting_offsets: str = "earliest",
    max_batch: int | None = None,
) -> Source:
    """Resolve `kafka:<servers>` or `topics:<folder>` to a topic source, and any other location to an input folder."""
    scheme, _, address = location.partition(":")
    if scheme == "kafka":
        return KafkaTopics(spark, address, starting_offsets, max_batch)
    if starting_offsets != "earliest":
        raise ValueError(
            "only Kafka topics have starting offsets; `stream cutover` starts a folder at a border"
        )
    if scheme == "topics":
        return FolderTopics(spark, address, max_batch)
    return InputFolder(spark, location, max_batch) if max_batch else location


def _store_options(args: argparse.Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.option)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the command selected by the parsed arguments."""
    resolvers = {
        "source": lambda session, path: open_source(
            session, path, args.starting_offsets, args.max_batch
        ),
        "sink": lambda _, path: Sink(path, args.format, _store_options(args)),
        "topics": open_source,
        "warehouse": Warehouse,
        "keywords": lambda session, path: session.read.schema("keyword string").parquet(
            path
        ),
    }
    options = {
        name: resolvers[name](spark, value) if name in resolvers else value
        for name, value in vars(args).items()
        if name in OPTIONS
    }
    result = (
        args.function(**options)
        if "warehouse" in options
        else args.function(spark, **options)
    )
    if options.get("live"):
        spark.streams.awaitAnyTermination()
    elif isinstance(result, DataFrame) and args.save:
        result.write.format(args.format).options(**_store_options(args)).save(args.save)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shopstream").setLevel(logging.INFO)
    with build_session() as spark:
        spark.streams.addListener(
            ProgressLogger(BATCH_INTERVAL_S)
            if getattr(args, "live", False)
            else ProgressLogger()
        )
        execute(spark, args)
