import os
from pathlib import Path

import pytest

from keelstar.runtime import build_session, session_setting


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, so all but the smallest dimensions are treated as too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
