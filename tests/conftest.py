from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session, session_settings
from starmart.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    EXTRACT_KINDS,
    get_data_folder,
    write_extracts,
)

CONCURRENT_TESTS = 8
OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour offset with daylight saving exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            # Cost tests look up every stage of their jobs. Above this limit Spark evicts even recent skipped stages.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extracts(
    awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, tuple[str, dict]]:
    """Map each extract kind to its folder and session settings. Edge-case extracts use the large-table code paths."""
    return {
        "typical": (get_data_folder("sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_DATA_SETTINGS),
        "empty": (write_extracts(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(params=EXTRACT_KINDS)
def source_dir(
    request: pytest.FixtureRequest, spark: SparkSession, extracts: dict
) -> Iterator[str]:
    folder, settings = extracts[request.param]
    with session_settings(spark, settings):
        yield folder


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run an extract kind's ``side_by_side`` tests concurrently when the first is called; each reports its own result.

    A query on small tables uses only one core, so this is much faster than running them sequentially.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME not in pyfuncitem.stash:
        extract_kind = pyfuncitem.callspec.params["source_dir"]
        fixtures = {name: pyfuncitem.funcargs[name] for name in ("spark", "source_dir")}
        with ThreadPoolExecutor(CONCURRENT_TESTS) as pool:
            for item in pyfuncitem.session.items:
                if (
                    item.get_closest_marker("side_by_side")
                    and item.callspec.params["source_dir"] == extract_kind
                ):
                    item.stash[OUTCOME] = pool.submit(
                        item.obj, **{**item.callspec.params, **fixtures}
                    )
    pyfuncitem.stash[OUTCOME].result()
    return True
