"""Tests for model quality on held-out data and for leakage of that data into training."""

import itertools
import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstream.batch import training
from shopstream.models.abuse import score_devices
from shopstream.models.anomalies import detect_traffic_anomalies
from shopstream.models.churn import predict_churn
from shopstream.models.classifier import evaluate_auc
from shopstream.models.gender import infer_gender
from shopstream.models.words import discover_words
from shopstream.plans import predictions
from shopstream.plans.sql import load_sql
from shopstream.sources.inputs import InputFolder
from tests.comparison import run_sql
from tests.rows import action, launch, line, to_utc_datetime, order, user, values

TODAY = date(2024, 1, 24)
VERDICT_BORDER = to_utc_datetime("2024-02-07")
ACCOUNT_BORDER = to_utc_datetime("2024-01-01")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positive_scores = scores[labels].to_numpy()
    negative_scores = scores[~labels].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def read_report(warehouse, name):
    return [
        json.loads(record) for record in values(warehouse.reports.read(name), "record")
    ]


def test_abuse_model_meets_auc_threshold_on_test_split(
    spark, large_sample_dir, warehouse
):
    scores_pdf = training.abuse_scores(
        spark, large_sample_dir, warehouse.root, VERDICT_BORDER
    ).toPandas()
    assert sorted(scores_pdf.mid) == sorted(
        set(run_sql(large_sample_dir, load_sql("actions"))["mid"].to_pylist())
    )
    assert scores_pdf.score.between(0, 1).all() and scores_pdf.label.isna().equals(
        scores_pdf.split == "unlabelled"
    )
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    auc = area_under_curve(test_pdf.label.astype(bool), test_pdf.score)
    assert auc >= 0.88
    assert read_report(warehouse, "abuse_model")[0]["auc"] == pytest.approx(
        auc, abs=0.002
    )


def test_held_out_labels_do_not_leak_into_abuse_scores(spark, sample_dir, tmp_path):
    inputs = InputFolder(spark, sample_dir)
    reviews_df = inputs.table("device_reviews")
    flipped_df = reviews_df.withColumn(
        "is_abuse", F.col("is_abuse") != (F.col("reviewed_at") >= VERDICT_BORDER)
    )
    original_scores, flipped_scores = (
        values(
            score_devices(
                inputs.actions(), labels_df, VERDICT_BORDER, str(tmp_path / name)
            ),
            "mid",
            "score",
        )
        for name, labels_df in (("plain", reviews_df), ("flipped", flipped_df))
    )
    assert original_scores == flipped_scores


def test_gender_model_meets_auc_threshold_on_test_split(
    spark, large_sample_dir, warehouse
):
    scores_pdf = training.gender_scores(
        spark, large_sample_dir, warehouse.root, ACCOUNT_BORDER
    ).toPandas()
    assert scores_pdf.user_id.is_unique and scores_pdf.female_score.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    auc = area_under_curve(test_pdf.gender == "F", test_pdf.female_score)
    assert auc >= 0.78
    assert read_report(warehouse, "gender_model")[0]["auc"] == pytest.approx(
        auc, abs=0.002
    )


def test_held_out_labels_do_not_leak_into_gender_scores(given):
    def score_users(held_out_gender):
        versions_df = inputs.user_messages().withColumn(
            "gender", F.coalesce("gender", F.lit(held_out_gender))
        )
        return infer_gender(
            inputs.actions(), versions_df, inputs.table("sku_info"), ACCOUNT_BORDER
        )

    inputs = given(
        user_info=[
            user("f", 0, gender="F"),
            user("m", 0, gender="M"),
            user("odd", 0, gender="f"),
            user("idle", 0),
        ]
        + [user("new", ACCOUNT_BORDER)],
        event_log=[
            action("d", 0, "addCart", uid, itemid=item)
            for uid, item in zip(("f", "m", "new", "odd", "guest"), "12191")
        ],
        sku_info=[{"sku_id": item, "category3_name": item} for item in "12"],
    )
    scores = values(score_users("F"), "user_id", "split", "female_score")
    assert scores == values(score_users("M"), "user_id", "split", "female_score")
    assert [row[:2] for row in scores] == [
        ("f", "train"),
        ("m", "train"),
        ("new", "test"),
        ("odd", "unlabelled"),
    ]
    assert scores[2][2] > 0.5


def test_held_out_launches_do_not_leak_into_churn_scores(spark, sample_dir):
    launches_df = InputFolder(spark, sample_dir).launches()
    history_df = launches_df.where(F.col("log_date") < str(TODAY))
    full_scores, history_scores = (
        values(predict_churn(df, TODAY), "mid", "score")
        for df in (launches_df, history_df)
    )
    assert full_scores == history_scores


def test_classifier_returns_neutral_score_without_labels(spark, given):
    inputs = given(event_log=[action("d", 0, None)])
    assert values(predictions.abuse_classifier(spark, inputs.path)) == [
        ("d", "unlabelled", None, 0.5)
    ]


def test_recommendations_outperform_popularity_baseline(
    spark, large_sample_dir, warehouse
):
    query = f"""
        SELECT user_id, sku_id, min(dt) < '{TODAY}' AS early
        FROM ({load_sql("ordered_lines")}) JOIN sku_info USING (sku_id)
        WHERE user_id <> '' GROUP BY ALL"""
    purchases = run_sql(large_sample_dir, query).to_pandas()
    train, test = (
        purchases[purchases.early == early].groupby("user_id").sku_id.agg(set)
        for early in (True, False)
    )
    buyer_counts = purchases[purchases.early].sku_id.value_counts()
    popular_skus = sorted(
        buyer_counts.index, key=lambda sku_id: (-buyer_counts[sku_id], sku_id)
    )

    recs_pdf = training.recommendations(
        spark, large_sample_dir, warehouse.root, TODAY
    ).toPandas()
    recs_by_user = recs_pdf.sort_values("place").groupby("user_id").agg(list)
    assert recs_by_user.index.equals(train.index)
    for user_id, ranks, recommended_skus, scores in recs_by_user.itertuples():
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(recommended_skus) - train[user_id]) == 10

    buyers = train.index.intersection(test.index)
    hits = sum(bool(test[buyer] & set(recs_by_user.sku_id[buyer])) for buyer in buyers)
    baseline_hits = sum(
        bool(
            test_skus
            & set([sku_id for sku_id in popular_skus if sku_id not in train_skus][:10])
        )
        for test_skus, train_skus in zip(test[buyers], train[buyers])
    )
    assert hits > 1.3 * baseline_hits
    rates = {
        "buyers": len(buyers),
        "hit_rate": hits / len(buyers),
        "most_bought_hit_rate": baseline_hits / len(buyers),
    }
    assert read_report(warehouse, "recommendations") == [pytest.approx(rates)]


def test_recommends_all_unpurchased_products_in_small_catalogue(spark, given):
    inputs = given(
        order_info=[order("o", "2024-01-10")],
        order_detail=[
            line(sku_id, "o", 0, sku_id=sku_id) for sku_id in ("1", "2", "not listed")
        ],
        sku_info=[
            {"sku_id": sku_id, "category1_name": sku_id if sku_id > "3" else None}
            for sku_id in "1234"
        ],
    )
    assert values(
        predictions.product_recommendations(spark, inputs.path), "place", "sku_id"
    ) == [(1, "3"), (2, "4")]


def test_segments_are_compact_and_buyers_are_assigned_to_nearest_centroid(
    spark, large_sample_dir, warehouse
):
    buyers_pdf = training.buyer_segments(
        spark, large_sample_dir, warehouse.root
    ).toPandas()
    log_spend = np.log1p(buyers_pdf.amount.astype(float).clip(0))
    features = np.column_stack(
        [buyers_pdf.recency_days, np.log(buyers_pdf.orders), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[buyers_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    nearest_segments = (
        ((features[:, None] - centroids[None, :]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_segments == buyers_pdf.segment).mean() >= 0.95
    segment_sizes = {
        row["segment"]: row["buyers"]
        for row in read_report(warehouse, "buyer_segments")
    }
    assert segment_sizes == buyers_pdf.segment.value_counts().to_dict()


def test_buyers_with_identical_features_share_a_segment(spark, given):
    inputs = given(
        order_info=[
            order(buyer, 0, user_id=buyer, total_amount="-5") for buyer in "abc"
        ]
    )
    assert (
        len(set(values(predictions.buyer_segments(spark, inputs.path), "segment"))) == 1
    )


def test_forecast_excludes_target_week_from_training_and_is_non_negative(spark, given):
    inputs = given(
        order_info=[
            order("refund", "2024-01-10", total_amount="-5"),
            order("sale", "2024-01-25"),
        ]
    )
    forecasts_df = predictions.hourly_forecast(spark, inputs.path)
    assert values(forecasts_df, "actual", "forecast") == [(0, 0)] * 335 + [(10, 0)]


def test_only_injected_surge_and_outage_are_flagged(given):
    rng = random.Random(3)
    start = to_utc_datetime("2024-01-01")
    anomalous_counts = {("north", 100): 90, ("south", 200): 0}
    rows = [
        launch("d", start + timedelta(hours=hour), area=area, ch="store")
        for area in ("north", "south")
        for hour in range(14 * 24)
        for _ in range(anomalous_counts.get((area, hour), rng.randint(20, 30)))
    ]
    flagged_df = detect_traffic_anomalies(given(startup_log=rows).launches()).where(
        "dimension = 'area' AND verdict != 'normal'"
    )
    assert values(flagged_df, "segment", "report_date", "report_hour", "verdict") == [
        ("north", date(2024, 1, 5), "04", "surge"),
        ("south", date(2024, 1, 9), "08", "drop"),
    ]


def test_every_hour_of_four_day_outage_is_flagged_as_drop(given):
    start = to_utc_datetime("2024-01-01")
    outage = range(200, 296)
    rows = [
        launch("d", start + timedelta(hours=hour))
        for hour in range(480)
        if hour not in outage
        for _ in range(25)
    ]
    hourly_df = detect_traffic_anomalies(given(startup_log=rows).launches()).where(
        "segment = 'launched'"
    )
    assert values(hourly_df.groupBy("verdict").count()) == [
        ("drop", 96),
        ("normal", 384),
    ]


def test_clock_skewed_launch_is_reported_separately_and_late_launch_extends_monitoring_window(
    given,
):
    rows = [
        launch("d", ts, arrival_ts=to_utc_datetime("2024-01-01 05:00"))
        for ts in (0, "2024-01-01 01:00")
    ]
    hourly_df = detect_traffic_anomalies(
        given(startup_log=[launch("d", "2024-01-01"), *rows]).launches()
    )
    assert hourly_df.where("segment = 'launched'").count() == 1 + 6
    assert values(
        hourly_df.where("segment = 'launched' AND verdict = 'unwatched'"), "report_date"
    ) == [date(1970, 1, 1)]
    assert values(
        hourly_df.where("segment = 'received' AND report_hour = '05'"), "launches"
    ) == [2]


def test_channels_with_distinct_seasonality_are_flagged_in_consecutive_runs(
    spark, large_sample_dir
):
    hourly_df = predictions.traffic_anomalies(
        spark, large_sample_dir, "overseas_startup_log"
    ).where("dimension = 'ch'")
    sorted_rows = values(hourly_df, "segment", "report_date", "report_hour", "verdict")
    runs = [
        (key[1], len(list(run)))
        for key, run in itertools.groupby(sorted_rows, lambda row: (row[0], row[-1]))
    ]
    flagged_lengths = [length for verdict, length in runs if verdict != "normal"]
    assert flagged_lengths.count(1) < 0.05 * sum(flagged_lengths) and sum(
        flagged_lengths
    ) < 0.1 * len(sorted_rows)
    assert max(length for verdict, length in runs if verdict == "drop") > 96


def test_auc_distinguishes_nearly_equal_scores(spark):
    df = spark.createDataFrame(
        [(0.500002, True), (0.500001, False), (0.500002, False)],
        "score double, y boolean",
    )
    assert values(evaluate_auc(df, F.col("y"))) == [(1, 2, 0.75)]


@pytest.mark.parametrize("length", [7, 30])
def test_discovers_words_of_any_length(given, length):
    # Synthetic word: consecutive code points, surrounded by filler characters that each occur once.
    word = "".join(map(chr, range(0x5000, 0x5000 + length)))
    filler = map(chr, range(0x6000, 0x7000))
    inputs = given(
        order_detail=[
            line(str(n), "o", 0, sku_name=next(filler) + word + next(filler))
            for n in range(8)
        ]
    )
    words_df = discover_words(
        inputs.lines(), inputs.table("search_requests"), inputs.table("search_words")
    )
    assert values(words_df, "word") == [word]


def test_surges_are_concentrated_on_sample_promotion_day(spark, large_sample_dir):
    hourly_pdf = predictions.traffic_anomalies(spark, large_sample_dir).toPandas()
    surges_pdf = hourly_pdf[hourly_pdf.verdict == "surge"]
    assert (surges_pdf.report_date == date(2024, 1, 15)).mean() > 0.8 and len(
        surges_pdf
    ) < 0.01 * len(hourly_pdf)


def test_word_discovery_recovers_held_out_dictionary_words(spark, large_sample_dir):
    inputs = InputFolder(spark, large_sample_dir)
    known_df = inputs.table("search_words")
    held_out = {
        "保温杯",
        "羽绒服",
        "连衣裙",
        "充电器",
        "电饭煲",
        "洗发水",
        "冰箱",
        "口红",
        "咖啡",
        "衬衫",
        "浅灰",
        "礼盒装",
    }
    df = discover_words(
        inputs.lines(),
        inputs.table("search_requests"),
        known_df.where(~F.col("word").isin(*held_out)),
    )
    candidates = set(values(df, "word"))
    assert held_out <= candidates
    assert len(candidates) <= 1.5 * len(held_out)


def test_word_discovery_excludes_known_words(spark, sample_dir):
    candidates = set(
        values(predictions.dictionary_word_discovery(spark, sample_dir), "word")
    )
    assert candidates and not candidates & set(
        values(InputFolder(spark, sample_dir).table("search_words"), "word")
    )
