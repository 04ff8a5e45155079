"""Train, save and evaluate binary classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.relational.ranking import with_position_and_neighbours

# Round scores to hide floating-point differences caused by the order of gradient aggregation across tasks.
SCORE_DIGITS = 6

_PRIOR_WEIGHT = 0.5


def _feature_values(features: Mapping[str, Column]) -> list[Column]:
    return [F.zeroifnull(value.cast("double")) for value in features.values()]


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble named expressions into a Spark ML `features` vector, replacing nulls with 0."""
    return array_to_vector(F.array(*_feature_values(features))).alias("features")


def fit_classifier(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> LogisticRegressionModel:
    """Fit a regularised logistic regression.

    One half-weight, all-zero example per class acts as a prior, so fitting succeeds even if a class is missing.
    """
    prior = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        feature_vector(dict.fromkeys(features, F.lit(0))),
        F.col("id").cast("double").alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    labelled = train_df.select(
        feature_vector(features),
        label.cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    return LogisticRegression(
        weightCol="weight", regParam=0.005, maxIter=50, tol=1e-5
    ).fit(union_by_name(labelled, prior))


def stored(model: LogisticRegressionModel, path: str) -> LogisticRegressionModel:
    """Save a model to a new path and reload it, so that scoring uses the deployable artifact."""
    model.save(path)
    return LogisticRegressionModel.load(path)


def predict_probability(
    model: LogisticRegressionModel, features: Mapping[str, Column]
) -> Column:
    """Return the positive-class probability as a native expression that supports whole-stage codegen."""
    terms = (
        float(weight) * value
        for weight, value in zip(
            model.coefficients, _feature_values(features), strict=True
        )
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), SCORE_DIGITS)


def evaluate_auc(
    predictions: DataFrame, label: Column, score_col: str = "score"
) -> DataFrame:
    """Return one row with the counts of `positives` and `negatives` and the area under the ROC curve (`auc`).

    Rows are counted per distinct score, and the counts are ordered using range partitioning.
    """
    score_counts = predictions.groupBy(F.col(score_col).alias("step")).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    outranked_negatives = F.col("rows_before") + F.col("negatives") / 2
    ranked = with_position_and_neighbours(
        score_counts, [], ["step"], weight="negatives"
    )
    return ranked.withColumn("outranked", outranked_negatives).agg(
        F.zeroifnull(F.sum("positives")).alias("positives"),
        F.zeroifnull(F.sum("negatives")).alias("negatives"),
        F.try_divide(
            F.sum(F.col("positives") * F.col("outranked")),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
    )
