"""Fixtures for a shared Spark session, the test data directory and a fresh lake per test."""

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugelake import Lake
from gaugelake.plans.initialise import create_tables
from gaugelake.session import session_builder

pytest.register_assert_rewrite("tests.comparison")

ROOT = Path(__file__).resolve().parents[1]
CORES = 4


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a non-UTC session to catch time zone dependence. Naive Python datetimes are UTC."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(ROOT),
        # Retry failed tasks, as a cluster would.
        "spark.master": f"local[{CORES},2]",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with session_builder(CORES).config(map=spark_conf).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create a lake with the four standard tables, all empty."""
    return create_tables(Lake(spark, str(tmp_path / "lake")))
