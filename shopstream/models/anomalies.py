"""Detect anomalies in hourly launch counts by area and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopstream.functions.clock import HOUR_MS, arrival_ms, utc_date, format_hour
from shopstream.functions.numbers import floor_to_multiple
from shopstream.functions.values import or_unknown
from shopstream.models.forecast import is_weekend
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.session import materialize

_SEGMENT_KEY = ("dimension", "segment")

# Converts median absolute deviation (MAD) to standard deviation, assuming normally distributed noise.
_MAD_TO_SIGMA = 1.4826

# Launches per hour of day at which a segment's seasonality gets the same weight as the global seasonality.
_SEASONALITY_PRIOR = 50


def _hourly_launches(launches: DataFrame) -> DataFrame:
    """Count launches per segment and hour, zero-filling gaps in the monitored (`watched`) range.

    Hours outside that range appear only if they have launches. Besides each area and channel, there are two
    global segments: launches by event time and by arrival time. A drop in only the latter is an ingestion outage.
    """

    def segment_hour(
        dimension: str, segment: Column, timestamp: Column | str = "ts"
    ) -> Column:
        hour = floor_to_multiple(timestamp, HOUR_MS)
        return F.struct(
            F.lit(dimension).alias("dimension"),
            segment.alias("segment"),
            hour.alias("hour_ms"),
        )

    segment_hours = F.array(
        segment_hour("area", or_unknown("area")),
        segment_hour("ch", or_unknown("ch")),
        segment_hour("all", F.lit("launched")),
        segment_hour("all", F.lit("received"), arrival_ms()),
    )
    counts = materialize(
        launches.select("seq", "arrival_ts", "ts", "area", "ch")
        .distinct()
        .select(F.inline(segment_hours))
        .groupBy(*_SEGMENT_KEY, "hour_ms")
        .agg(F.count("*").alias("launches"))
    )
    received = counts.filter(
        (F.col("dimension") == "all") & (F.col("segment") == "received")
    )
    first_hour, last_hour = (
        F.lit(hour).cast("long")
        for hour in received.agg(F.min("hour_ms"), F.max("hour_ms")).first()
    )
    is_monitored = F.col("hour_ms").between(first_hour, last_hour)
    segments = (
        counts.filter(is_monitored)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.min("hour_ms").alias("opened"))
    )
    hour_spine = segments.select(
        *_SEGMENT_KEY,
        F.explode(F.sequence("opened", last_hour, F.lit(HOUR_MS))).alias("hour_ms"),
    )
    return hour_spine.join(counts, [*_SEGMENT_KEY, "hour_ms"], "full").select(
        *_SEGMENT_KEY,
        utc_date("hour_ms").alias("report_date"),
        format_hour("hour_ms").alias("report_hour"),
        F.zeroifnull("launches").alias("launches"),
        is_monitored.alias("watched"),
    )


def detect_traffic_anomalies(launches: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the `expected` launches, a z-score (`deviation`) and a `verdict` for each segment and hour.

    Every hour from a segment's first launch to the feed's last arrival is scored, including gaps of any length.
    The baseline is the segment's median weekday or weekend level over days with traffic, scaled by its hourly
    seasonality, which shrinks towards the global seasonality for small segments. The Anscombe square-root
    transform stabilises variance across volumes, and overdispersed segments get a wider tolerance.

    The verdict is 'surge', 'drop' or 'normal'. Event hours before the first or after the last arrival are
    labelled 'unwatched' and have no expected value.
    """
    hourly_counts = materialize(
        _hourly_launches(launches).withColumn("weekend", is_weekend("report_date"))
    )
    monitored_hours = hourly_counts.filter("watched")
    baselines = (
        monitored_hours.groupBy(*_SEGMENT_KEY, "weekend", "report_date")
        .agg(F.avg("launches").alias("day_mean"))
        .groupBy(*_SEGMENT_KEY, "weekend")
        .agg(F.median(F.nullifzero("day_mean")).alias("level"))
    )
    residual = 2 * (
        F.sqrt(F.col("launches") + 3 / 8) - F.sqrt(F.col("expected") + 3 / 8)
    )
    robust_sigma = _MAD_TO_SIGMA * F.median(
        F.when(F.col("launches") > 0, F.abs("surprise"))
    ).over(_segment_window())
    anomaly_type = F.when(F.col("deviation") > threshold, "surge").when(
        F.col("deviation") < -threshold, "drop"
    )
    scored = (
        monitored_hours.join(baselines, [*_SEGMENT_KEY, "weekend"])
        .join(_hourly_seasonality(monitored_hours), [*_SEGMENT_KEY, "report_hour"])
        .withColumn("expected", F.zeroifnull(F.col("level") * F.col("rhythm")))
        .withColumn("surprise", residual)
        .withColumn(
            "deviation", F.col("surprise") / F.greatest(robust_sigma, F.lit(1.0))
        )
        .withColumn("verdict", anomaly_type.otherwise("normal"))
    )
    return union_by_name(
        scored,
        hourly_counts.filter(~F.col("watched")).withColumn(
            "verdict", F.lit("unwatched")
        ),
    ).select(
        *_SEGMENT_KEY,
        "report_date",
        "report_hour",
        "launches",
        "expected",
        "deviation",
        "verdict",
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy(*_SEGMENT_KEY)


def _hourly_seasonality(hourly_counts: DataFrame) -> DataFrame:
    """Compute each segment's smoothed hour-of-day seasonal index, as a multiple of its hourly mean."""
    global_stats = (
        hourly_counts.groupBy("dimension", "report_hour")
        .agg(F.avg("launches").alias("shop_mean"))
        .withColumn(
            "shop_rhythm",
            F.try_divide(
                "shop_mean", F.avg("shop_mean").over(Window.partitionBy("dimension"))
            ),
        )
    )
    segment_stats = hourly_counts.groupBy(*_SEGMENT_KEY, "report_hour").agg(
        F.avg("launches").alias("mean"), F.sum("launches").alias("sum")
    )
    seasonal_index = F.try_divide("mean", F.avg("mean").over(_segment_window()))
    weight = F.avg("sum").over(_segment_window())
    smoothed = (weight * seasonal_index + _SEASONALITY_PRIOR * F.col("shop_rhythm")) / (
        weight + _SEASONALITY_PRIOR
    )
    return join_dimension(
        segment_stats, global_stats, ["dimension", "report_hour"]
    ).select(*_SEGMENT_KEY, "report_hour", smoothed.alias("rhythm"))
