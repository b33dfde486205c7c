from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import local_session
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour offset, to expose time zone bugs."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        # On data this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(4, {**settings, "spark.sql.shuffle.partitions": "2"})
    session.sparkContext.setLogLevel("OFF")
    return session


class DataSets(dict):
    """Dataset directories by name. Other names, like ``sf0.01``, resolve under ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data")
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory) -> DataSets:
    """Provide raw table directories for the sample, edge-case and empty datasets."""
    return DataSets(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def case_pool():
    with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, case_pool) -> Callable[[Callable[..., None]], None]:
    """Submit a check for every selected parametrized case of this test; await the current one.

    Small Spark jobs spend most of their time in query planning, so running them concurrently is
    much faster than running them sequentially.
    """
    pool, futures = case_pool

    def run(check: Callable[..., None]) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(check, **case.callspec.params)
        futures[request.node.nodeid].result()

    return run
