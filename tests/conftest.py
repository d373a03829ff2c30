"""Spark session and raw zone fixtures, plus concurrent test execution.

Each test runs a series of small Spark jobs that leaves most cores idle. Tests therefore run in a thread pool, each with
its own session and temporary directory, and results are reported to pytest in order. Tests must not modify global
state. Set ``TEST_THREADS=1`` to run them sequentially.
"""

import inspect
import logging
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplake.joblog import log
from shoplake.session import build_session, configure
from tests.awkward_shop import EdgeCaseShopGenerator
from tests.support import (
    storage_that_can_fail,
    write_raw_zone,
    writes_that_can_be_watched,
)

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def application(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Tiny jobs do not benefit from the optimising JIT compiler, large memory pages or detailed plan descriptions.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("shoplake tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    log.setLevel(logging.INFO)
    with storage_that_can_fail(), writes_that_can_be_watched():
        yield session
    session.stop()


@pytest.fixture
def spark(application) -> SparkSession:
    """Return an isolated session so that config and temp views do not leak between tests."""
    return configure(application.newSession())


@pytest.fixture(scope="session")
def zones(tmp_path_factory) -> dict[str, str]:
    """Return raw zone paths keyed by name."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    zones_dir = tmp_path_factory.mktemp("zones")
    return {
        "sample": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "awkward": write_raw_zone(
            zones_dir / "awkward", **EdgeCaseShopGenerator(seed=1).tables()
        ),
        "empty": write_raw_zone(zones_dir / "empty"),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def raw_dir(request, zones) -> str:
    return zones[request.param]


@pytest.fixture(scope="package", autouse=True)
def side_by_side(request, application, zones, tmp_path_factory) -> Iterator[None]:
    """Run selected tests in a thread pool if they need only ``spark``, ``zones``, ``raw_dir`` and ``tmp_path``."""

    def run_test(test_func, kwargs: dict) -> None:
        kwargs["spark"] = configure(application.newSession())
        test_func(
            **{name: kwargs[name] for name in inspect.signature(test_func).parameters}
        )

    n_threads = int(os.environ.get("TEST_THREADS", min(os.cpu_count(), 8)))
    pool = ThreadPoolExecutor(n_threads)
    for item in request.session.items:
        if n_threads == 1 or Path(__file__).parent not in item.path.parents:
            continue
        kwargs = {
            "zones": zones,
            **(item.callspec.params if hasattr(item, "callspec") else {}),
        }
        kwargs |= {
            "raw_dir": zones.get(kwargs.get("raw_dir")),
            "tmp_path": tmp_path_factory.mktemp("test"),
        }
        if set(inspect.signature(item.function).parameters) <= {"spark", *kwargs}:
            item.stash[OUTCOME] = pool.submit(run_test, item.function, kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test submitted to the thread pool and re-raise any exception."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True
