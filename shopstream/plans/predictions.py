"""Queries that train models and evaluate them on holdout data."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopstream.batch import training
from shopstream.models import anomalies
from shopstream.models.words import discover_words
from shopstream.plans.support import format_for_export, new_warehouse
from shopstream.sources.inputs import InputFolder

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START_DATE = date(2024, 1, 24)


def abuse_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 2, 7, tzinfo=UTC),
) -> DataFrame:
    """Predict each device's probability of coupon abuse with a model trained on earlier analyst labels."""
    return training.abuse_scores(
        spark, data_dir, new_warehouse(spark).root, train_before
    )


def gender_inference(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability that each active user is female from their product interactions."""
    return training.gender_scores(
        spark, data_dir, new_warehouse(spark).root, train_before
    )


def device_churn_model(
    spark: SparkSession, data_dir: str, today: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each known device's probability of churn, defined as no app launch in the next week."""
    return training.churn_scores(spark, data_dir, new_warehouse(spark).root, today)


def product_recommendations(
    spark: SparkSession, data_dir: str, today: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten products per buyer, excluding those already purchased."""
    return training.recommendations(spark, data_dir, new_warehouse(spark).root, today)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return format_for_export(
        training.buyer_segments(spark, data_dir, new_warehouse(spark).root)
    )


def hourly_forecast(
    spark: SparkSession, data_dir: str, today: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return a one-week forecast of the dashboard's two hourly metrics alongside the actuals."""
    return training.hourly_forecast(spark, data_dir, new_warehouse(spark).root, today)


def traffic_anomalies(
    spark: SparkSession, data_dir: str, feed: str = "startup_log"
) -> DataFrame:
    """Compare hourly launches for each area and channel with the baseline, flagging spikes and drops."""
    return anomalies.detect_traffic_anomalies(
        InputFolder(spark, data_dir).launches(feed)
    )


def dictionary_word_discovery(
    spark: SparkSession, data_dir: str, feed: str = "order_detail"
) -> DataFrame:
    """Find Chinese words in sold product names and searches that are missing from the search dictionary."""
    inputs = InputFolder(spark, data_dir)
    return discover_words(
        inputs.lines(feed),
        inputs.table("search_requests"),
        inputs.table("search_words"),
    )
