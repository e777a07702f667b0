"""Shared fixtures for the Spark session and source tables."""

import os
from pathlib import Path

import pytest

from shelfledger.operators.hot_keys import HOT_KEY_ROWS_SETTING
from shelfledger.session import build_session, session_settings
from tests import variants

# Force large-data query plans on small tables: lower the hot key threshold to 20 rows and disable auto-broadcast joins.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_VARIANTS = {
    "awkward": variants.with_awkward_values,
    "hot": variants.with_hot_keys,
    "crowded": variants.with_crowded_values,
    "empty": variants.emptied,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_plans(spark):
    """Run the test under `LARGE_DATA_SETTINGS`."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def variant_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Write the edge-case variants of the smallest sample and return their directories by name."""
    sample_dir = str(data_root / "sf0.001")
    return {
        name: variants.write_variant(
            sample_dir, tmp_path_factory.mktemp(name), transform
        )
        for name, transform in _VARIANTS.items()
    }


@pytest.fixture(params=list(_VARIANTS))
def tables(request, variant_dirs) -> str:
    """Parametrize a test over the data directory of each variant."""
    if request.param == "hot":
        request.getfixturevalue("large_data_plans")
    return variant_dirs[request.param]
