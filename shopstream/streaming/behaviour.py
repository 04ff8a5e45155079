"""Streaming jobs for visitor behaviour: sessionization, trending items, late data and retry deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    arrival_ms,
    utc_date,
    format_date,
)
from shopstream.functions.numbers import floor_to_multiple
from shopstream.operators.deliveries import (
    MAX_LAG_MS,
    RETRY_GAP_S,
    posts_to_bursts,
    is_late,
    merge_bursts,
)
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.operators.sessions import (
    SESSION_GAP_MS,
    merge_sessions,
    get_session_accounts,
    build_partial_sessions,
    build_session_events,
    with_account_counts,
)
from shopstream.operators.trending import (
    TREND_WINDOW_MS,
    count_clicks_per_slide,
    filter_item_clicks,
    trend_window_ends,
    trending_items,
)
from shopstream.session import materialize, temporary_settings
from shopstream.sources.tables import (
    LogTable,
    BatchVersionedTable,
    collect_distinct_days,
)
from shopstream.streaming.journal import TimeRanges, RecordedBatch
from shopstream.streaming.runtime import Source, StreamingJob

_LONG_SESSION_MS = HOUR_MS


def _list_days_since(table: BatchVersionedTable, since_ms: int) -> list[str]:
    """List the table's date partitions on or after the date of `since_ms`."""
    (first_day,) = TimeRanges.between(since_ms, since_ms).days()
    return [day for day in table.partitions() if day >= first_day]


def _find_reopened_sessions(
    table: BatchVersionedTable, batch: RecordedBatch, idle_ms: int
) -> DataFrame:
    """Find the stored sessions that the batch's events could extend or merge."""
    since_ms = batch.reach.first - idle_ms
    recent_sessions = table.read_before(
        batch.id, _list_days_since(table, since_ms), since=F.lit(since_ms)
    )
    time_buckets = F.sequence(
        floor_to_multiple("start_ts", idle_ms) - idle_ms,
        F.col("end_ts") + idle_ms,
        F.lit(idle_ms),
    )
    event_bounds = batch.rows.groupBy(
        "mid", floor_to_multiple("ts", idle_ms).alias("stretch")
    ).agg(F.min("ts").alias("since"), F.max("ts").alias("until"))
    within_gap = (F.col("end_ts") >= F.col("since") - idle_ms) & (
        F.col("start_ts") <= F.col("until") + idle_ms
    )
    candidates = join_dimension(
        recent_sessions.withColumn("stretch", F.explode(time_buckets)),
        event_bounds,
        ["mid", "stretch"],
    )
    return candidates.filter(within_gap).select(*recent_sessions.columns).distinct()


def _get_session_days(sessions: DataFrame, idle_ms: int) -> list[str]:
    """Return the date partitions that may contain account records for these sessions."""
    days = F.sequence(
        utc_date(floor_to_multiple("start_ts", idle_ms)), utc_date("end_ts")
    )
    return collect_distinct_days(
        sessions.select(F.explode(days.cast("array<string>")).alias("day")), "day"
    )


def _find_unrecorded_accounts(
    sessions: DataFrame, events: DataFrame, recorded_accounts: DataFrame, idle_ms: int
) -> DataFrame:
    """Find accounts that appear in a session's events but are not yet recorded for that session."""
    observed, recorded = (
        get_session_accounts(sessions, filter_by_keys(df, sessions, "mid"), idle_ms)
        for df in (events, recorded_accounts)
    )
    return observed.join(recorded, ["mid", "start_ts", "uid"], "left_anti")


def session_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    idle_ms: int = SESSION_GAP_MS,
    late_every_s: int | None = None,
) -> list[StreamingQuery]:
    """Maintain sessions per device, including open sessions.

    Each batch merges its new events with the stored sessions that they extend or bridge. Event counts are
    additive, but distinct account counts are not. Accounts are reread from the journal for short sessions and
    from a dedicated table for long ones, so a device that is never idle does not force a full journal scan.
    """
    with StreamingJob(spark, "sessions", source, output, live) as job:
        table = job.warehouse.sessions
        accounts_table = job.warehouse.long_session_accounts

        def update_sessions(batch: RecordedBatch) -> None:
            reopened = _find_reopened_sessions(table, batch, idle_ms)
            partial_sessions = union_by_name(
                build_partial_sessions(batch.unseen("seq", "is_launch"), idle_ms),
                reopened,
            )
            sessions = materialize(merge_sessions(partial_sessions, idle_ms))
            long_sessions = sessions.filter(
                F.col("end_ts") - F.col("start_ts") > _LONG_SESSION_MS
            )
            recorded_accounts = accounts_table.read(
                _get_session_days(long_sessions, idle_ms)
                if accounts_table.partitions()
                else []
            )

            previous_events = batch.earlier(
                batch.reach.widened(idle_ms + _LONG_SESSION_MS)
            )
            events = union_by_name(
                batch.rows, filter_by_keys(previous_events, sessions, "mid")
            )
            updates = with_account_counts(
                sessions,
                union_by_name(
                    events, filter_by_keys(recorded_accounts, long_sessions, "mid")
                ),
                idle_ms,
            )
            table.revise(
                batch.id,
                updates.withColumn(table.partition, format_date("end_ts")),
                reopened,
            )

            new_accounts = _find_unrecorded_accounts(
                long_sessions, events, recorded_accounts, idle_ms
            )
            accounts_table.append(
                new_accounts.withColumn(accounts_table.partition, format_date("ts"))
            )

        event_stream = job.gather_late(
            build_session_events(
                job.accepted("startup_log"), job.accepted("event_log")
            ),
            late_every_s,
        )
        job.each_recorded_batch(
            "extend", event_stream.drop("arrival_ts"), update_sessions
        )
    return job.queries


def trending_item_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    late_every_s: int | None = None,
) -> list[StreamingQuery]:
    """Maintain the most clicked products per one-hour sliding window.

    Each batch journals its new click counts and re-ranks the affected windows using only journaled counts.
    """
    with StreamingJob(spark, "trending_items", source, output, live) as job:
        table = job.warehouse.trending_items
        journal = job.journal("counts")

        def update_rankings(batch: RecordedBatch) -> None:
            counts = journal.record(
                count_clicks_per_slide(batch.unseen("seq")).repartitionByRange("ts"),
                batch.id,
            )
            if counts is None:
                return
            ranking = trending_items(
                union_by_name(
                    counts.rows, counts.earlier(counts.reach.widened(TREND_WINDOW_MS))
                )
            )
            updates = filter_by_keys(
                ranking,
                counts.rows.select(trend_window_ends("ts").alias("window_end")),
                "window_end",
            )
            table.revise(
                batch.id,
                updates.withColumn(
                    table.partition, format_date(F.unix_millis("window_end"))
                ),
            )

        job.each_recorded_batch(
            "rank",
            filter_item_clicks(
                job.gather_late(job.accepted("event_log"), late_every_s)
            ),
            update_rankings,
        )
    return job.queries


def _filter_new_actions(actions: DataFrame, table: LogTable) -> DataFrame:
    """Return actions not yet in the table, so that appends are idempotent for redelivered rows and replayed batches.

    Duplicates share the same date and `seq`, so only the matching partitions and `seq` range are checked. File
    statistics limit that scan to the newest files. Duplicates within `actions` are left for the table to drop.
    """
    if not table.partitions():
        return actions
    days, min_seq, max_seq = actions.agg(
        F.collect_set(format_date("ts")), F.min("seq"), F.max("seq")
    ).first()
    return actions.join(
        table.read(days).filter(F.col("seq").between(min_seq, max_seq)),
        "seq",
        "left_anti",
    )


def late_action_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    max_lag_ms: int = MAX_LAG_MS,
) -> list[StreamingQuery]:
    """Route deduplicated actions to the late table if their lag exceeds `max_lag_ms`, else to the on-time table."""
    with StreamingJob(spark, "late_actions", source, output, live) as job:
        late_condition = is_late(max_lag_ms)
        routes = (
            (job.warehouse.timely_actions, ~late_condition),
            (job.warehouse.late_actions, late_condition),
        )

        def route_actions(batch_df: DataFrame, _: int) -> None:
            # Write tasks sort full rows, so halve the data per task. Small range partitions are still coalesced.
            session = batch_df.sparkSession
            conf_key = "spark.sql.shuffle.partitions"
            with temporary_settings(
                session, {conf_key: str(2 * int(session.conf.get(conf_key)))}
            ):
                for table, condition in routes:
                    table.append(_filter_new_actions(batch_df.filter(condition), table))

        job.each_batch("split", job.accepted("event_log"), route_actions, cache=live)
    return job.queries


def retry_filter_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    gap_s: int = RETRY_GAP_S,
) -> list[StreamingQuery]:
    """Deduplicate client retries, storing each original post with its retry count.

    A stored post records the time span of its retry burst, which is all a batch needs to extend or merge bursts.
    """
    with StreamingJob(spark, "retry_filter", source, output, live) as job:
        table = job.warehouse.kept_posts
        end_ms = F.unix_millis("last_arrival_ts")

        def merge_retries(batch_df: DataFrame, batch_id: int) -> None:
            (min_arrival_ms,) = batch_df.agg(F.min(arrival_ms())).first()
            if min_arrival_ms is None:
                return
            since_ms = min_arrival_ms - gap_s * SECOND_MS
            recent_bursts = table.read_before(
                batch_id,
                _list_days_since(table, since_ms),
                since=F.timestamp_millis(F.lit(since_ms)),
            )
            reopened = filter_by_keys(recent_bursts, batch_df, "payload")
            merged_bursts = merge_bursts(union_by_name(batch_df, reopened), gap_s)
            table.revise(
                batch_id,
                merged_bursts.withColumn(table.partition, format_date(end_ms)),
                reopened,
            )

        job.each_batch(
            "merge",
            posts_to_bursts(job.source.stream("raw_logs")),
            merge_retries,
            cache=live,
        )
    return job.queries
