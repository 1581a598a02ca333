import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import build_session
from tests.odd_data import EdgeCaseDataGenerator, write_tables
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC with a March DST transition, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        write_tables(
            tmp_path_factory.mktemp("odd"), EdgeCaseDataGenerator(seed=1).tables()
        )
    )


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the query plans for small inputs, and with those for large inputs with skewed keys."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
