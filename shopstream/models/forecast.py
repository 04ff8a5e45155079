"""Forecast the dashboard's hourly metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.dashboard import HOURLY_METRICS, fill_missing_hours
from shopstream.operators.relational.joins import union_by_name
from shopstream.session import materialize


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def forecast_hours(
    series: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return each metric's hourly `actual` and `forecast` over the horizon, forecasting from earlier days only.

    The forecast is the typical weekday or weekend daily total times the hour's typical share of the day. Both
    are medians, which makes them robust to outliers such as a promotion or a single very large order.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    date_spine = (
        series.sparkSession.range(1)
        .select(
            F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
                "report_date"
            )
        )
        .withColumn("id", F.explode(F.lit(list(HOURLY_METRICS))))
    )
    actuals = series.filter(F.col("report_date") <= end_date).withColumn(
        "actual", F.col("value").cast("double")
    )
    hourly_series = materialize(
        fill_missing_hours(
            union_by_name(actuals, date_spine), ["id", "report_date"], ["actual"]
        ).withColumn(
            "day_total", F.sum("actual").over(Window.partitionBy("id", "report_date"))
        )
    )
    weekend = is_weekend("report_date")
    baselines = (
        hourly_series.filter(F.col("report_date") < start_date)
        .groupBy("id", "report_hour")
        .agg(
            F.median(F.try_divide("actual", "day_total")).alias("share"),
            F.median(F.when(weekend, F.col("day_total"))).alias("weekend_total"),
            F.median(F.when(~weekend, F.col("day_total"))).alias("weekday_total"),
        )
    )
    daily_total = F.coalesce(
        F.when(weekend, F.col("weekend_total")), "weekday_total", "weekend_total"
    )
    forecast = F.greatest(F.col("share") * daily_total, F.lit(0.0))
    return (
        hourly_series.filter(F.col("report_date") >= start_date)
        .join(baselines, ["id", "report_hour"], "left")
        .select(
            "id", "report_date", "report_hour", "actual", forecast.alias("forecast")
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each metric's hourly mean absolute error (MAE) and total error relative to total actuals (WAPE)."""
    abs_error = F.abs(F.col("actual") - F.col("forecast"))
    return forecasts.groupBy("id").agg(
        F.avg(abs_error).alias("mean_absolute_error"),
        F.try_divide(F.sum(abs_error), F.sum(F.abs("actual"))).alias("relative_error"),
    )
