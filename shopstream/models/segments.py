"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.models.classifier import feature_vector


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based k-means `segment` to buyer summaries. Order count and spend are log-transformed."""
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))
    features = {
        "recency": F.col("recency_days"),
        "frequency": F.log("orders"),
        "spend": F.log1p(F.greatest("amount", F.lit(0))),
    }
    features_df = buyers.select("*", feature_vector(features))
    features_df = (
        StandardScaler(inputCol="features", outputCol="point", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=40,
        tol=0.005,
    )
    return (
        k_means.fit(features_df)
        .transform(features_df)
        .select(*buyers.columns, "segment")
    )


def segment_profiles(segmented_buyers: DataFrame) -> DataFrame:
    """Return each segment's size and centroid in the original units: days, orders and currency."""
    return segmented_buyers.groupBy("segment").agg(
        F.count("*").alias("buyers"),
        F.avg("recency_days").alias("recency_days"),
        F.exp(F.avg(F.log("orders"))).alias("orders"),
        F.expm1(F.avg(F.log1p(F.greatest("amount", F.lit(0))))).alias("amount"),
    )
