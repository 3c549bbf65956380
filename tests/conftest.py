"""Shared pytest fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from mintlake.operators.running import HOT_KEY_ROWS
from mintlake.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.side_by_side import ParallelTestPlugin
from tests.support import sample_dir, write_export, write_rows


def pytest_configure(config) -> None:
    threads = int(os.environ.get("TEST_THREADS", min(os.cpu_count(), 8)))
    if threads > 1:
        config.pluginmanager.register(ParallelTestPlugin(threads))


@pytest.fixture(scope="session")
def application(tmp_path_factory) -> SparkSession:
    """Start the Spark application shared by all tests. It stops when the process exits."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # Let all test sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "5g",
            # The tests run thousands of tiny stages, so the C1 JIT compiler is sufficient.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -Dderby.stream.error.method=java.io.Writer.nullWriter"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Streaming queries start the callback server lazily, which races if two start concurrently.
    ensure_callback_server_started(session.sparkContext._gateway)
    _use_scalar_linear_algebra(session._jvm)
    return session


def _use_scalar_linear_algebra(jvm) -> None:
    """Force scalar BLAS, since MLlib's vectorized routines are about 100x slower under C1.

    The implementation is selected once by Java version, and the Java 11 one is not vectorized.
    """
    original_version = jvm.System.setProperty("java.version", "11")
    jvm.dev.ludovic.netlib.blas.JavaBLAS.getInstance()
    jvm.System.setProperty("java.version", original_version)


@pytest.fixture
def spark(application) -> SparkSession:
    """Create a per-test session with isolated configuration and temporary views."""
    session = application.newSession()
    # Use a large UTC offset to expose any dependency on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture
def as_if_large(spark) -> None:
    """Simulate large tables by splitting hot keys and disabling shuffle partition coalescing."""
    spark.conf.set(HOT_KEY_ROWS, "2")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic tables with many nulls, duplicates and ties, seeded by ``TEST_SEED``."""
    seed = int(os.environ.get("TEST_SEED", 1))
    return write_export(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Run a test on the sample tables, then on the edge-case tables with large-table settings."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def export(tmp_path) -> Callable[..., str]:
    """Provide a function that writes rows to a new export directory and returns its path."""
    export_ids = count()
    return lambda **rows: write_export(tmp_path / f"export{next(export_ids)}", **rows)


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return a warehouse path that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def land(tmp_path) -> Callable[..., str]:
    """Provide a function that writes rows to a new landing file and returns the landing root."""

    def write(table, rows):
        table_dir = tmp_path / "landing zone" / table.name
        write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)
        return str(table_dir.parent)

    return write
