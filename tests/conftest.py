"""Shared pytest fixtures."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopstream.session import CHECKPOINT_DIR_SETTING, build_session
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse
from tests.awkward_shop import EdgeCaseShopGenerator
from tests.rows import append_input_files

# Spark allows four attempts per stage, so fewer shuffle failures than that must never fail a query.
NUM_FAILURES = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local SparkSession with a non-UTC time zone to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(test_data: Path) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseShopGenerator().tables()


@pytest.fixture(scope="session")
def awkward_dir(
    awkward_tables: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return append_input_files(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def given(spark: SparkSession, tmp_path: Path) -> Callable[..., InputFolder]:
    """Return a function that appends rows, keyed by table name, to the test's input folder and returns the folder."""
    return lambda **tables: InputFolder(
        spark, append_input_files(tmp_path / "input", **tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle output every few jobs, up to NUM_FAILURES times."""
    scala_context = spark.sparkContext._jsc.sc()
    stop_event, failures = threading.Event(), []

    def inject_failures() -> None:
        next_failure_at = scala_context.dagScheduler().numTotalJobs() + 3
        while len(failures) < NUM_FAILURES and not stop_event.wait(0.01):
            if (
                job_count := scala_context.dagScheduler().numTotalJobs()
            ) >= next_failure_at:
                scala_context.env().mapOutputTracker().removeOutputsOnExecutor(
                    scala_context.env().executorId()
                )
                failures.append(job_count)
                next_failure_at = job_count + 2

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    yield failures
    stop_event.set()
    injector_thread.join()


@pytest.fixture(scope="module")
def run_cases(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Run `check(name, data_dir)` concurrently for a module's selected cases, as a small query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_cases(check: Callable) -> dict[str, Future]:
        items = [
            item for item in request.session.items if item.module is request.module
        ]
        cases = {
            item.name: item.callspec.params
            for item in items
            if "outcomes" in item.fixturenames
        }
        return {
            test_name: pool.submit(
                check, params["name"], request.getfixturevalue(params["tables"])
            )
            for test_name, params in cases.items()
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
