import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rollcurve.session import build_session
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.tables import MarketTables
from tests.markets import generate_adversarial_market


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(spark, data_folder) -> MarketTables:
    return MarketTables(spark, f"{data_folder}/sf0.001")


@pytest.fixture(scope="session")
def sample(spark, data_folder) -> MarketTables:
    return MarketTables(spark, f"{data_folder}/sf0.01")


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory) -> MarketTables:
    return generate_adversarial_market(seed=1).write(
        spark, tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
