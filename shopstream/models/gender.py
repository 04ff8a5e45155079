"""Infer an account's gender from the product categories it interacts with."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.values import non_empty
from shopstream.models.classifier import fit_classifier, predict_probability
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.validation import FEED_ORDER
from shopstream.schemas import CATEGORY_FIELDS
from shopstream.session import materialize

# Pseudo-count added to every category, split by the overall gender ratio, to keep rare categories neutral.
_SMOOTHING = 10.0


def _accounts(users: DataFrame, train_before: datetime) -> DataFrame:
    latest_gender = F.max_by("gender", F.struct(*FEED_ORDER))
    accounts = users.groupBy(F.col("id").alias("user_id")).agg(
        F.when(latest_gender.isin("M", "F"), latest_gender).alias("gender"),
        F.min("arrival_ts").alias("joined"),
    )
    split = (
        F.when(F.isnull("gender"), "unlabelled")
        .when(F.col("joined") < train_before, "train")
        .otherwise("test")
    )
    return accounts.select("user_id", split.alias("split"), "gender")


def _category_log_odds(train_df: DataFrame) -> DataFrame:
    """Compute each category's smoothed log odds of female to male interactions, relative to the overall odds."""
    # The square root stops a few highly active accounts from dominating a category.
    weight_aggs = [
        F.zeroifnull(F.sum(F.when(F.col("gender") == code, F.sqrt("actions"))))
        for code in ("F", "M")
    ]
    female_total, male_total = train_df.agg(*weight_aggs).first()
    female_share = (female_total + 1) / (female_total + male_total + 2)
    female_weight, male_weight = weight_aggs
    log_odds = F.log(
        (female_weight / female_share + _SMOOTHING)
        / (male_weight / (1 - female_share) + _SMOOTHING)
    )
    return train_df.groupBy("category").agg(log_odds.alias("leaning"))


def infer_gender(
    actions: DataFrame, users: DataFrame, products: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict a `female_score` for every active account, training on accounts first seen before `train_before`."""
    catalogue = products.select(
        F.col("sku_id").alias("itemid"),
        F.concat_ws("/", *CATEGORY_FIELDS).alias("category"),
    )
    interactions = (
        join_dimension(actions.filter(non_empty("uid")), catalogue, ["itemid"], "left")
        .groupBy(F.col("uid").alias("user_id"), "category")
        .agg(F.count("*").alias("actions"))
    )
    interactions = materialize(
        join_dimension(interactions, _accounts(users, train_before), ["user_id"])
    )
    is_training = F.col("split") == "train"
    accounts = materialize(
        join_dimension(
            interactions,
            _category_log_odds(interactions.filter(is_training)),
            ["category"],
            "left",
        )
        .groupBy("user_id", "split", "gender")
        .agg(
            F.sum(F.col("leaning") * F.col("actions")).alias("evidence"),
            F.sum("actions").alias("actions"),
        )
    )
    features = {
        "mean_leaning": F.col("evidence") / F.col("actions"),
        "certainty": F.asinh(F.col("evidence") / F.sqrt("actions")),
    }
    model = fit_classifier(
        accounts.filter(is_training), features, F.col("gender") == "F"
    )
    return accounts.select(
        "user_id",
        "split",
        "gender",
        predict_probability(model, features).alias("female_score"),
    )
