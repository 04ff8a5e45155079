"""Batch jobs that train a model, publish an evaluation report and return its predictions."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.models.abuse import score_devices
from shopstream.models.churn import predict_churn
from shopstream.models.classifier import evaluate_auc
from shopstream.models.forecast import forecast_errors, forecast_hours
from shopstream.models.gender import infer_gender
from shopstream.models.recommendations import (
    first_purchases,
    hit_rates,
    rank_products_by_group,
    recommend,
)
from shopstream.models.segments import segment_buyers, segment_profiles
from shopstream.operators.buyers import buyer_summaries
from shopstream.operators.dashboard import build_hourly_series
from shopstream.operators.devices import get_device_days
from shopstream.session import materialize
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse


def abuse_scores(
    spark: SparkSession, source: str, output: str, train_before: datetime
) -> DataFrame:
    """Score devices for coupon abuse. Each run saves its model to a unique path under `models/abuse`."""
    inputs = InputFolder(spark, source)
    warehouse = Warehouse(spark, output)
    model_path = warehouse.location("models", "abuse", uuid.uuid4().hex)
    scores = score_devices(
        inputs.actions(), inputs.table("device_reviews"), train_before, model_path
    )
    metrics = evaluate_auc(scores.filter(F.col("split") == "test"), F.col("label"))
    warehouse.reports.publish(
        "abuse_model", metrics.withColumn("model", F.lit(model_path))
    )
    return scores


def gender_scores(
    spark: SparkSession, source: str, output: str, train_before: datetime
) -> DataFrame:
    """Score accounts for gender, and evaluate on accounts that arrived at or after `train_before`."""
    inputs = InputFolder(spark, source)
    scores = infer_gender(
        inputs.actions(), inputs.user_messages(), inputs.table("sku_info"), train_before
    )
    metrics = evaluate_auc(
        scores.filter(F.col("split") == "test"), F.col("gender") == "F", "female_score"
    )
    Warehouse(spark, output).reports.publish("gender_model", metrics)
    return scores


def churn_scores(
    spark: SparkSession, source: str, output: str, today: date
) -> DataFrame:
    """Score devices for churn in the week starting `today`, and evaluate on that week."""
    scores = predict_churn(InputFolder(spark, source).launches(), today)
    Warehouse(spark, output).reports.publish(
        "churn_model", evaluate_auc(scores, F.col("churned"))
    )
    return scores


def recommendations(
    spark: SparkSession, source: str, output: str, today: date
) -> DataFrame:
    """Write each buyer's recommendations as of `today`, and evaluate them on purchases from that date onward."""
    inputs = InputFolder(spark, source)
    warehouse = Warehouse(spark, output)
    products = inputs.table("sku_info")
    table = warehouse.recommendations
    purchases = materialize(first_purchases(inputs.ordered_lines(), products))
    train_purchases = purchases.filter(F.col("dt") < today)
    test_purchases = purchases.filter(F.col("dt") >= today)
    ranked_products = materialize(rank_products_by_group(train_purchases, products))
    table.replace_partitions(
        recommend(train_purchases, ranked_products).withColumn(
            table.partition, F.lit(str(today))
        )
    )
    stored = table.read([str(today)]).drop(table.partition)
    warehouse.reports.publish(
        "recommendations",
        hit_rates(stored, train_purchases, ranked_products, test_purchases),
    )
    return stored


def buyer_segments(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Cluster buyers and report each segment's size and centroid."""
    segmented = segment_buyers(buyer_summaries(InputFolder(spark, source).orders()))
    Warehouse(spark, output).reports.publish(
        "buyer_segments", segment_profiles(segmented)
    )
    return segmented


def hourly_forecast(
    spark: SparkSession, source: str, output: str, today: date
) -> DataFrame:
    """Forecast hourly metrics for the week starting `today`, and report the error for each series."""
    inputs = InputFolder(spark, source)
    forecasts = forecast_hours(
        build_hourly_series(get_device_days(inputs.launches()), inputs.orders()), today
    )
    Warehouse(spark, output).reports.publish(
        "hourly_forecast", forecast_errors(forecasts)
    )
    return forecasts
