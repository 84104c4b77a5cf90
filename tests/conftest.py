import os
from pathlib import Path

import pytest

from cohortloom.operators import lookups
from cohortloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep all partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_size(request, monkeypatch, many_partitions):
    """Run a test twice: with the default broadcast threshold, and forcing the non-broadcast code path."""
    if request.param != "broadcast":
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookups, "HOT_KEYS", 2)
