"""Rank the most clicked products over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import HOUR_MS, MINUTE_MS
from shopstream.functions.numbers import floor_to_multiple
from shopstream.functions.values import non_empty
from shopstream.operators.alerts import is_click
from shopstream.operators.relational.ranking import top_n_per_key

TREND_WINDOW_MS = HOUR_MS
TREND_SLIDE_MS = 15 * MINUTE_MS


def filter_item_clicks(actions: DataFrame) -> DataFrame:
    """Return the click events with a non-empty `itemid`."""
    return actions.filter(is_click() & non_empty("itemid")).select(
        "seq", "ts", "itemid"
    )


def trend_window_ends(ts: Column | str) -> Column:
    """Explode a timestamp into the end times of all sliding windows that contain it."""
    offsets = range(TREND_SLIDE_MS, TREND_WINDOW_MS + 1, TREND_SLIDE_MS)
    return F.explode(
        F.array(
            *(
                F.timestamp_millis(floor_to_multiple(ts, TREND_SLIDE_MS) + offset)
                for offset in offsets
            )
        )
    )


def count_clicks_per_slide(clicks: DataFrame) -> DataFrame:
    """Count distinct `clicks` per item and slide interval. The output `ts` is the start of the interval."""
    slide_start = floor_to_multiple("ts", TREND_SLIDE_MS).alias("ts")
    return (
        clicks.distinct()
        .groupBy(slide_start, "itemid")
        .agg(F.count("*").alias("clicks"))
    )


def trending_items(slide_counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Roll up per-slide counts and return the `top_n` most clicked items in each window."""
    windowed = slide_counts.withColumn("window_end", trend_window_ends("ts"))
    totals = windowed.groupBy("window_end", "itemid").agg(
        F.sum("clicks").alias("clicks")
    )
    ranked = top_n_per_key(totals, ["window_end"], [F.desc("clicks"), "itemid"], top_n)
    return ranked.select("window_end", "place", "itemid", "clicks")
