"""Shared pytest fixtures for the Spark session and test collections."""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.collections import (
    Collection,
    make_edge_case_tables,
    make_minimal_tables,
    write_collection,
)

# Low enough that a hundred rows exercise the same code paths as billions on a cluster: no broadcasts, many tiles.
LOW_LIMITS = {
    "spark.lenslake.broadcastKeys": "3",
    "spark.lenslake.broadcastQueries": "2",
    "spark.lenslake.blockRows": "12",
    "spark.lenslake.smallTableBytesPerCore": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
NO_BROADCASTS = {
    "spark.lenslake.broadcastKeys": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table_name(spark: SparkSession) -> str:
    """Return a unique qualified table name. Neither the table nor its schema exists yet."""
    return f"schema_{uuid.uuid4().hex}.pictures"


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LOW_LIMITS):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "cramped":
        request.getfixturevalue("cramped")


@pytest.fixture(scope="session")
def sample_collection() -> Collection:
    return Collection(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward_collection(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Collection:
    return write_collection(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_collection(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Collection:
    return write_collection(tmp_path_factory.mktemp("empty"), make_minimal_tables())


@pytest.fixture(params=["sample", "awkward", "empty"])
def collection(request: pytest.FixtureRequest) -> Collection:
    """Parametrize a test over all collections. The edge-case ("awkward") collection runs with `LOW_LIMITS`."""
    if request.param == "awkward":
        request.getfixturevalue("cramped")
    return request.getfixturevalue(f"{request.param}_collection")
