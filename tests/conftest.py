from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests import awkward
from tillhouse.session import build_session
from tillhouse.sinks.warehouse import Warehouse

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, so any dependence on the session time zone fails a test."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            # Test queries run once on small inputs, so full JIT optimization costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Provide a function that returns a query's result on a dataset.

    A single query leaves most cores idle, so all of a module's queries run concurrently.
    """
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if _is_parametrized_in(item, request.module)
    ]
    queries = dict.fromkeys(
        params["query"] for params in param_sets if "query" in params
    )

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    @cache
    def submit_queries(data_dir):
        return {query: pool.submit(run_query, query, data_dir) for query in queries}

    pool = ThreadPoolExecutor(6)
    yield lambda query, data_dir: submit_queries(data_dir)[query].result()
    pool.shutdown(cancel_futures=True)


def _is_parametrized_in(item, module) -> bool:
    return item.module is module and hasattr(item, "callspec")


@pytest.fixture
def session_settings(spark):
    """Override Spark session config for the duration of a ``with`` block."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_extracts(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over typical, edge-case and empty extracts."""
    return request.getfixturevalue(request.param)
