"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from shopstream.operators.logs import decode_posts, extract_actions
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.relational.ranking import last_per_key
from shopstream.plans.catalog import QUERIES
from shopstream.sources.inputs import InputFolder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "alert_rule_backtest",
        "category_revenue",
        "channel_revenue",
        "coupon_conversion",
        "device_activity",
        "hourly_activity_tiles",
        "hourly_comparison",
        "item_funnel",
        "outer_join_orders",
        "products_bought_together",
        "rolling_active_devices",
        "sales_by_province",
        "search_facets",
        "search_shares",
        "stamp_logs",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, sample_dir, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.findall(
        "EvalPython|InPandas|CartesianProduct|Broadcast",
        plan_of(QUERIES[name](spark, sample_dir)),
    )


def test_alerts_without_events_avoid_collect_list(spark, sample_dir, plan_of):
    assert "collect_list" not in plan_of(QUERIES["alert_episodes"](spark, sample_dir))


def test_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["dau_hourly"](spark, sample_dir))
    assert "ReadSchema: struct<mid:string,ts:bigint>" in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(mid\).*GreaterThanOrEqual\(ts,0\)", plan
    )


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["revenue_total"](spark, sample_dir))
    assert (
        re.search(r"row_number\(\), 1, Partial", plan) and "order_comment" not in plan
    )


def test_payloads_are_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(
        extract_actions(decode_posts(InputFolder(spark, sample_dir).table("raw_logs")))
    )
    (from_json_line,) = [line for line in plan.splitlines() if "from_json(" in line]
    assert [
        branch.count("from_json(")
        for branch in from_json_line.split(" ELSE transform(")
    ] == [1, 1]
    assert "from_json(" not in plan_of(QUERIES["parse_events"](spark, sample_dir))


def test_join_dimension_allows_aqe_skew_join_optimization(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    dim_df = last_per_key(
        spark.range(1000).select(F.col("id").alias("key"), F.rand(1).alias("v")),
        ["key"],
        ["v"],
    )
    totals_df = (
        join_dimension(facts_df, dim_df, ["key"]).groupBy("key").agg(F.sum("id"))
    )
    assert len(totals_df.collect()) == 334
    assert "skew=true" in plan_of(totals_df)
