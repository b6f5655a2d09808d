import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import tripdock
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tripdock import CatalogDatabase, Lake, RejectStore
from tripdock.session import build_session

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    package_root = str(Path(tripdock.__file__).parents[1])
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.executorEnv.PYTHONPATH": package_root,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose unintended shifts in wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(spark) -> CatalogDatabase:
    return CatalogDatabase.fresh(spark, "test")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def rejects(spark, tmp_path) -> RejectStore:
    return RejectStore(spark, str(tmp_path / "rejected"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
