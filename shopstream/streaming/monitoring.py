"""Per-batch progress logging, to show when a streaming job falls behind."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from shopstream.functions.clock import SECOND_MS

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs each batch's row count, duration and state size. Warns on dropped rows or batches slower than `slow_s`."""

    def __init__(self, slow_s: float = float("inf")) -> None:
        self.slow_s = slow_s

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        duration_s = progress.batchDuration / SECOND_MS
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        logger.log(
            (
                logging.WARNING
                if dropped_count or duration_s > self.slow_s
                else logging.INFO
            ),
            "%s: batch %d read %d rows in %.1f s; %d rows of state, %d dropped as too late",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            duration_s,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            dropped_count,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            logger.error("query %s failed: %s", event.id, event.exception)
