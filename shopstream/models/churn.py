"""Predict churn: which devices will not launch the app in the coming days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import utc_date
from shopstream.models.classifier import fit_classifier, predict_probability
from shopstream.session import materialize


def _features() -> dict[str, Column]:
    return {
        "log_idle_days": F.log("idle_days"),
        "log_active_rate": F.log(F.col("active_days") / F.col("known_days")),
        "recent_activity": F.col("recent_activity"),
    }


def _examples_as_of(
    device_days: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label for each device seen before `as_of_date`."""
    days_ago = F.datediff(F.lit(as_of_date), "day")
    past_days_ago = F.when(days_ago > 0, days_ago)
    devices = device_days.groupBy("mid").agg(
        F.count(past_days_ago).cast("int").alias("active_days"),
        F.min(past_days_ago).alias("idle_days"),
        F.max(past_days_ago).alias("known_days"),
        F.sum(F.exp(-past_days_ago / horizon_days)).alias("recent_activity"),
        (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )
    return devices.filter(F.col("active_days") > 0)


def predict_churn(
    launches: DataFrame, as_of_date: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that each device seen before `as_of_date` is inactive for `horizon_days` from then.

    The model is trained on a snapshot from one horizon earlier, so its labels are fully observed.
    """
    device_days = materialize(
        launches.select("mid", utc_date("ts").alias("day")).distinct()
    )
    train_df = _examples_as_of(
        device_days, as_of_date - timedelta(days=horizon_days), horizon_days
    )
    score = predict_probability(
        fit_classifier(train_df, _features(), F.col("churned")), _features()
    )
    devices = _examples_as_of(device_days, as_of_date, horizon_days)
    return devices.select(
        "mid", "active_days", "idle_days", "churned", score.alias("score")
    )
