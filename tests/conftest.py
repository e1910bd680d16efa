"""Shared fixtures for the Spark session and input tables."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import InputTables
from tickertone.runtime import SESSION_SETTINGS
from tickertone.sources.landing import LandingZone
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the table-driven tests on this folder of TEST_DATA_DIR only",
    )


def pytest_generate_tests(metafunc):
    """Parametrize ``tables`` with sample and generated edge-case data; full builds use ``odd_tables`` (edge cases only)."""
    selected = metafunc.config.getoption("--tables", None)
    for fixture, defaults in {
        "tables": [BUILT, "sf0.001"],
        "odd_tables": [BUILT],
    }.items():
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(
                fixture, [selected] if selected else defaults, indirect=True
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SESSION_SETTINGS)
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        # The tests run many tiny queries, which do not benefit from the JVM's optimising compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_tables(tmp_path_factory):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))
    return lambda name: InputTables(
        edge_case_dir if name == BUILT else Path(os.environ["TEST_DATA_DIR"], name)
    )


@pytest.fixture
def tables(request, open_tables):
    return open_tables(request.param)


@pytest.fixture
def odd_tables(request, open_tables):
    return open_tables(request.param)


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_after(monkeypatch):
    """Simulate a job failure after a given number of table writes: the next write stages its files but never commits."""

    @contextmanager
    def inject_failure(successful_writes):
        write_counter = count()
        original_publish = Table._publish

        def publish_or_fail(table, staged, target):
            if next(write_counter) >= successful_writes:
                raise OSError("made-up stop")
            original_publish(table, staged, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return inject_failure
