"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quotelake.session import create_session
from quotelake.sources.files import Location
from tests.builders import disable_broadcast_and_coalescing
from tests.odd_rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs that finish too quickly to benefit from the JVM's C2 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Hadoop spawns a process for each local file it creates. Skipping checksum files halves that number.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from both UTC and New York to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1. Skip dependent tests if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_tables(samples / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(params=["odd rows", "largest sample"])
def any_data_dir(request, samples, data_dir) -> str:
    """Parametrize over the edge-case tables and a sample large enough that sketches become approximate."""
    return data_dir if request.param == "odd rows" else str(samples / "sf0.1")


@pytest.fixture
def root(spark, tmp_path) -> Location:
    """Return a storage location that does not exist yet."""
    return Location(spark, str(tmp_path / "store"))


@pytest.fixture
def large_scale(spark):
    return disable_broadcast_and_coalescing(spark.newSession())


@pytest.fixture(scope="module")
def head_start(request, spark):
    """Yield a function that submits each selected case of a parametrized test in its own session and returns the futures.

    Jobs on small inputs spend most of their time waiting, so running them concurrently is much faster.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func, param_name: str, run_case) -> dict:
        cases = (
            item.callspec.params[param_name]
            for item in request.session.items
            if item.function is test_func
        )
        return {case: pool.submit(run_case, spark.newSession(), case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
