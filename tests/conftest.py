"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hearthbook.plans.sizes import MAX_BROADCAST_BYTES_SETTING
from hearthbook.plans.skew import MAX_GROUP_ROWS_SETTING
from hearthbook.session import CHECKPOINT_DIR_KEY, build_session
from hearthbook.sources.jdbc import JdbcDatabase
from tests.awkward import generate_edge_case_tables
from tests.builders import create_in_memory_database, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    java_options = [
        "-XX:+UseParallelGC",
        f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("hearthbook tests", "local[*]", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crowded(configure: Callable[[dict[str, str]], None]) -> None:
    """Force large-scale plans on small inputs: split groups as skewed and disable broadcasts."""
    configure(
        {
            MAX_GROUP_ROWS_SETTING: "3",
            MAX_BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def database() -> JdbcDatabase:
    return create_in_memory_database()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
