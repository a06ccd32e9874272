import os
from pathlib import Path

import pytest

from starcast.scratch import scratch_scope
from starcast.session import HOT_KEY_ROWS, TILE_ROWS, build_session
from tests.support import session_settings


@pytest.fixture(scope="session")
def session():
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and lower skew thresholds to exercise large-input code paths."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        TILE_ROWS: 6,
        HOT_KEY_ROWS: 4,
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
