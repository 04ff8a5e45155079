"""Tests for concurrent Spark actions and for metrics collected while materializing a DataFrame."""

import threading

import pytest
from pyspark.sql import functions as F

from shopstream.session import (
    leaving_no_steps,
    materialize,
    materialize_with_metric,
    run_concurrently,
    temporary_settings,
)
from shopstream.sources.folders import exists


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_owner():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "caller")
    assert run_concurrently(spark, get_owner, get_owner, lambda: 3) == [
        "caller",
        "caller",
        3,
    ]
    spark.sparkContext.setLocalProperty("owner", None)


@pytest.mark.parametrize("direction", [1, -1])
def test_action_error_is_raised_after_other_action_completes(spark, direction):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            *[lambda: 1 / 0, lambda: counts.append(spark.range(5).count())][::direction]
        )
    assert counts == [5]


def test_cleanup_removes_intermediate_results_from_worker_threads(spark):
    with leaving_no_steps(spark):
        _, files = run_concurrently(
            spark, list, lambda: materialize(spark.range(5)).inputFiles()
        )
    assert files and not any(exists(spark, file) for file in files)


def test_overlapping_temporary_settings_do_not_leak(spark):
    first, second = (
        temporary_settings(spark, {"shopstream.example": "on"}) for _ in range(2)
    )
    for context in (first, second):
        context.__enter__()
    for context in (first, second):
        context.__exit__(None, None, None)
    assert spark.conf.get("shopstream.example", None) is None


@pytest.mark.parametrize(
    ("condition", "expected"), [("id < 3", [0, 1, 2]), ("id < 0", []), ("false", [])]
)
def test_metric_matches_materialized_rows_even_when_empty(spark, condition, expected):
    materialized, ids = materialize_with_metric(
        spark.range(9).filter(condition).repartition(2).distinct(), F.collect_set("id")
    )
    assert sorted(ids) == sorted(row.id for row in materialized.collect()) == expected
