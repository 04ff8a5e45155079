"""Streaming jobs that join orders to their lines across batches, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import SECOND_MS, arrival_ms, format_date
from shopstream.functions.numbers import integer_divide
from shopstream.operators.orders import JOIN_BUFFER_S, clean_lines, clean_orders
from shopstream.operators.relational.joins import filter_by_keys, union_by_name
from shopstream.operators.sales import (
    SALE_LINE_FIELDS,
    SALE_ORDER_FIELDS,
    union_order_and_line_messages,
    build_sale_versions,
    with_buyer_at_sale,
    with_null_buyer,
    find_unmatched_messages,
)
from shopstream.operators.search import count_hourly_keyword_hits
from shopstream.operators.users import clean_users
from shopstream.operators.validation import FEED_ORDER
from shopstream.session import materialize, materialize_with_metric, run_concurrently
from shopstream.sources.histories import HistoryTable, CrossPartitionKeyedTable
from shopstream.sources.inputs import InputFolder
from shopstream.sources.sinks import Sink
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming.journal import RecordedBatch
from shopstream.streaming.runtime import Source, StreamingJob

# Add 1 ms because journal timestamps are in milliseconds while the join buffer is evaluated in microseconds.
_BUFFER_MS = JOIN_BUFFER_S * SECOND_MS + 1

# Reads a feed by name, as either a streaming or a batch DataFrame.
Reader = Callable[[str], DataFrame]


def _read_orders_and_lines(read_feed: Reader) -> tuple[DataFrame, DataFrame]:
    return clean_orders(read_feed("order_info")), clean_lines(read_feed("order_detail"))


def _union_feeds(read_feed: Reader, with_buyers: bool) -> DataFrame:
    """Union the feeds, tagged by `kind`, so that each batch sees a consistent increment of all of them."""
    orders_df, lines_df = _read_orders_and_lines(read_feed)
    feeds_by_kind = {
        "order": orders_df.select(
            *FEED_ORDER, "arrival_ts", F.col("id").alias("order_id"), *SALE_ORDER_FIELDS
        ),
        "line": lines_df.select(
            *FEED_ORDER, "arrival_ts", "order_id", *SALE_LINE_FIELDS
        ),
    }
    if with_buyers:
        feeds_by_kind["account"] = clean_users(
            read_feed("user_info")
        ).withColumnRenamed("id", "user_id")
    return union_by_name(
        *(
            df.withColumns({"kind": F.lit(kind), "ts": arrival_ms()})
            for kind, df in feeds_by_kind.items()
        )
    )


def _filter_by_kind(messages_df: DataFrame, kind: str) -> DataFrame:
    return messages_df.filter(F.col("kind") == kind)


def _get_account_versions(batch: RecordedBatch) -> DataFrame:
    return _filter_by_kind(batch.rows, "account").withColumnRenamed("user_id", "id")


def _with_buffered_messages(batch: RecordedBatch) -> DataFrame:
    """A batch's messages, and those of earlier batches that have to be matched again.

    An order or a line only meets the messages of its order within the buffer. An account version bears on all
    later sales of that buyer, so only an account that is delivered late makes a batch look further ahead.
    """
    if not batch.has_past:
        return batch.rows
    accounts_df = _filter_by_kind(batch.rows, "account")
    reach = batch.reach.widened(_BUFFER_MS)
    (min_account_ts,) = accounts_df.agg(F.min("ts")).first()
    buffered_df = batch.earlier(
        reach
        if min_account_ts is None
        else reach.and_all_from(min_account_ts - _BUFFER_MS)
    )
    affected_orders_df = filter_by_keys(
        _filter_by_kind(buffered_df, "order"), accounts_df, "user_id"
    )
    return union_by_name(
        batch.rows,
        materialize(
            filter_by_keys(
                buffered_df, union_by_name(batch.rows, affected_orders_df), "order_id"
            )
        ),
    )


def _record_accounts(
    batch: RecordedBatch, orders_df: DataFrame, user_history: HistoryTable
) -> DataFrame:
    """Add the batch's account versions to `user_history`; return them plus earlier versions for the orders' buyers."""
    version_dfs = [_get_account_versions(batch)]
    if user_history.partitions():
        version_dfs.append(
            materialize(
                user_history.of_keys(
                    orders_df.select(F.col("user_id").alias("id")), batch.id
                )
            )
        )
    user_history.add(version_dfs[0], batch.id)
    return union_by_name(*version_dfs)


def _merge_sales(
    batch: RecordedBatch,
    table: CrossPartitionKeyedTable,
    user_history: HistoryTable | None = None,
) -> DataFrame:
    """Join a batch's orders and lines and merge the sales into `table`, adding buyers if `user_history` is given."""
    messages_df = _with_buffered_messages(batch)
    orders_df = _filter_by_kind(messages_df, "order").withColumn(
        "id", F.col("order_id")
    )
    lines_df = _filter_by_kind(messages_df, "line")

    def build_sales() -> DataFrame:
        # A message can only affect sales completed at or after its arrival time.
        return build_sale_versions(orders_df, lines_df).filter(
            integer_divide("at_us", 1000) >= batch.reach.first
        )

    if user_history is None:
        return table.merge(with_null_buyer(build_sales()), batch.id, keys=lines_df)
    sales_df, accounts_df = run_concurrently(
        table.spark,
        build_sales,
        lambda: _record_accounts(batch, orders_df, user_history),
    )
    return table.merge(
        with_buyer_at_sale(sales_df, accounts_df), batch.id, keys=lines_df
    )


def seed_sale_job(spark: SparkSession, source: str | InputFolder, output: str) -> None:
    """Backfill the sale job's journal so that its first messages can join orders and lines that predate the stream."""
    job = StreamingJob(spark, "sales", source, output, live=False)
    job.journal("input").seed(_union_feeds(job.source.table, with_buyers=False))


def sale_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Maintain the denormalized sales table, with buyer attributes as of each sale's completion time.

    Each batch reads the journal around its own time ranges and looks up accounts and stored sales by key. If a
    buyer's account arrives late, the sale is corrected when it does.
    """
    with StreamingJob(spark, "sales", source, output, live) as job:

        def merge_batch(batch: RecordedBatch) -> None:
            changes_df = _merge_sales(
                batch, job.warehouse.sales, job.warehouse.user_history
            )
            if sink:
                sink.write("sales", changes_df.drop("replaced"), batch.id)

        job.each_recorded_batch(
            "match", _union_feeds(job.source.stream, with_buyers=True), merge_batch
        )
        job.quarantine_rejects("order_info", "order_detail", "user_info")
    return job.queries


def order_join_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Join lines and orders that arrive within ten minutes of each other, storing sales without buyer attributes."""
    with StreamingJob(spark, "order_join", source, output, live) as job:
        table = job.warehouse.matched_lines
        messages_df = _union_feeds(job.source.stream, with_buyers=False)
        job.each_recorded_batch(
            "match", messages_df, lambda batch: _merge_sales(batch, table)
        )
    return job.queries


def _recount_if_keywords_changed(
    warehouse: Warehouse, keywords: DataFrame, batch_id: int
) -> None:
    """Recompute keyword hits for sales before `batch_id` if the keywords have changed since the last run."""
    digest_df = (
        keywords.select("keyword")
        .distinct()
        .agg(F.bit_xor(F.xxhash64("keyword")).alias("digest"))
    )
    previous_digest_df = warehouse.reports.read("watched_keywords").select(
        F.get_json_object("record", "$.digest").cast("long")
    )
    if previous_digest_df.first() != digest_df.first():
        if batch_id > 0:
            hits_df = count_hourly_keyword_hits(
                warehouse.watched_sales.measures_before(batch_id), keywords
            )
            warehouse.keyword_hits.replace_partitions(
                hits_df, even_if_empty=warehouse.keyword_hits.partitions()
            )
        warehouse.reports.publish("watched_keywords", digest_df)


def keyword_watch_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    *,
    keywords: DataFrame,
) -> list[StreamingQuery]:
    """Maintain hourly hit counts for each `keyword` in `keywords` as orders and lines arrive; accounts are not used.

    Each batch adds its new sales to the hourly totals and retracts the versions they replace.
    """
    with StreamingJob(spark, "keyword_watch", source, output, live) as job:
        sales_table, hits_table = (
            job.warehouse.watched_sales,
            job.warehouse.keyword_hits,
        )
        group_keys, keywords_checked = [*hits_table.key, hits_table.partition], False

        def update_keyword_hits(batch: RecordedBatch) -> None:
            nonlocal keywords_checked
            sale_deltas_df = sales_table.differences(_merge_sales(batch, sales_table))
            if not keywords_checked:
                _recount_if_keywords_changed(job.warehouse, keywords, batch.id)
                keywords_checked = True
            hit_deltas_df = count_hourly_keyword_hits(
                sale_deltas_df, keywords, weight="sign"
            )
            hit_deltas_df, days = materialize_with_metric(
                hit_deltas_df, F.collect_set(hits_table.partition)
            )
            stored_df = filter_by_keys(
                hits_table.read_before(batch.id, days), hit_deltas_df, *group_keys
            )
            totals_df = (
                union_by_name(stored_df, hit_deltas_df)
                .groupBy(*group_keys)
                .agg(*(F.sum(name).alias(name) for name in ("hits", "price_sum")))
            )
            hits_table.revise(batch.id, totals_df.filter(F.col("hits") > 0), stored_df)

        job.each_recorded_batch(
            "match",
            _union_feeds(job.source.stream, with_buyers=False),
            update_keyword_hits,
        )
    return job.queries


def unmatched_message_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Track order and line messages with no match within the join buffer, which the sales table omits.

    A message is inserted on arrival and deleted once matched, so rows newer than the buffer duration may
    still find a match.
    """
    with StreamingJob(spark, "unmatched_messages", source, output, live) as job:
        table = job.warehouse.unmatched_messages

        def update_unmatched_messages(batch: RecordedBatch) -> None:
            reach = batch.reach.widened(_BUFFER_MS)
            recent_df = table.read_before(
                batch.id, reach.days(), since=F.timestamp_millis(F.lit(reach.first))
            )
            pending_df, buffered_df = (
                filter_by_keys(df, batch.rows, "order_id")
                for df in (recent_df, batch.earlier(reach))
            )
            unmatched_df = find_unmatched_messages(
                union_by_name(batch.rows, pending_df).drop("ts", table.partition),
                union_by_name(batch.rows, buffered_df),
            )
            table.revise(
                batch.id,
                unmatched_df.withColumn(table.partition, format_date(arrival_ms())),
                pending_df,
            )

        messages_df = union_order_and_line_messages(
            *_read_orders_and_lines(job.source.stream)
        )
        job.each_recorded_batch(
            "settle",
            messages_df.withColumn("ts", arrival_ms()),
            update_unmatched_messages,
        )
    return job.queries
