"""Score devices for coupon abuse, including low-rate abuse that the five-minute rule misses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.values import empty_to_null
from shopstream.models.classifier import fit_classifier, predict_probability, stored
from shopstream.operators.abuse import device_verdicts
from shopstream.operators.alerts import is_click, is_coupon
from shopstream.session import materialize


def _device_features() -> dict[str, Column]:
    """Return aggregations over a device's accounts. All are time-independent, so slow abuse cannot evade them."""
    has_coupon_claims = F.isnotnull("uid") & (F.col("coupons") > 0)
    return {
        "log_actions": F.log1p(F.sum("actions")),
        "log_coupons": F.log1p(F.sum("coupons")),
        "log_accounts": F.log1p(F.count("uid")),
        "log_coupon_takers": F.log1p(F.count_if(has_coupon_claims)),
        "log_eager_takers": F.log1p(
            F.count_if(has_coupon_claims & (F.col("coupons") > F.col("clicks")))
        ),
        "log_blind_takers": F.log1p(
            F.count_if(has_coupon_claims & (F.col("clicks") == 0))
        ),
        "coupon_share": F.sum("coupons") / F.sum("actions"),
        "click_share": F.sum("clicks") / F.sum("actions"),
    }


def score_devices(
    actions: DataFrame, reviews: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Train on devices reviewed before `train_before`, save the model, and score every device with it."""
    feature_aggs = _device_features()
    split = (
        F.when(F.isnull("is_abuse"), "unlabelled")
        .when(F.col("reviewed_at") < train_before, "train")
        .otherwise("test")
    )
    devices = materialize(
        actions.groupBy("mid", empty_to_null("uid").alias("uid"))
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_coupon()).alias("coupons"),
            F.count_if(is_click()).alias("clicks"),
        )
        .groupBy("mid")
        .agg(*(expr.alias(name) for name, expr in feature_aggs.items()))
        .join(device_verdicts(reviews), "mid", "left")
        .select(
            "mid", split.alias("split"), F.col("is_abuse").alias("label"), *feature_aggs
        )
    )
    features = {name: F.col(name) for name in feature_aggs}
    model = stored(
        fit_classifier(
            devices.filter(F.col("split") == "train"), features, F.col("label")
        ),
        model_path,
    )
    return devices.select(
        "mid", "split", "label", predict_probability(model, features).alias("score")
    )
