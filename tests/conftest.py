import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milepost.operators.blocks import BLOCK_ROWS_SETTING
from milepost.session import local_session
from milepost.sources.scratch import CHECKPOINT_SETTING
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # The inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = local_session(4, settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than a few rows as a hot key, to exercise block boundaries."""
    with session_settings(spark, {BLOCK_ROWS_SETTING: "5"}):
        yield
