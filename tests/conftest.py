import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from skyhex.session import build_session
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import Table
from tests import awkward
from tests.rows import as_arrow, write_data_dir
from tests.stops import patch_files_for_fault_injection

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all cases of a test marked ``side_by_side`` concurrently, as small jobs leave cores idle."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_fn = pyfuncitem.function
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        with ThreadPoolExecutor(max_workers=5) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_fn:
                    item.stash[_OUTCOME] = pool.submit(
                        test_fn, **shared_args | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def stops() -> Iterator[None]:
    with patch_files_for_fault_injection():
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.retainedJobs": "3000",
        "spark.ui.retainedStages": "3000",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a large, fractional-hour UTC offset to check that results are time zone independent.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, boundary values, nulls and malformed values."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "snapshot_documents").mkdir()
    return write_data_dir(data_dir, {})


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from dicts, filling omitted columns with null."""

    def create_df(table: Table, *rows: dict) -> DataFrame:
        return spark.createDataFrame(as_arrow(table, rows))

    return create_df


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
