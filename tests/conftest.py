"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketline.session import build_session
from tests.support import InputTables

CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Query planning dominates test time, so use only the C1 JIT, which warms up faster.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as ``sf0.01``, to its data directory."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return lambda scale_factor: str(Path(data_dir, scale_factor))


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> InputTables:
    """Return empty input tables for a test to populate."""
    return InputTables(tmp_path / "inputs")


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "target")


@pytest.fixture(scope="module")
def _running_cases(request, spark, run_case) -> Iterator[dict[str, Future]]:
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    executor = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {
        item.nodeid: executor.submit(run_case, **item.callspec.params)
        for item in module_items
    }
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, _running_cases):
    """Return the result of the module's ``run_case`` fixture for this test's parameters.

    A module's cases run concurrently because a single job on small data leaves most cores idle.
    """
    return _running_cases[request.node.nodeid].result()


@pytest.fixture
def with_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
