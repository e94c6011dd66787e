"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from orderloom.cluster.session import build_session
from tests.odd_shop import make_edge_case_shop
from tests.shop import Shop, make_small_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides session settings for one test."""
    overridden_keys = []

    def apply_settings(settings):
        overridden_keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(spark_settings):
    """Disable partition coalescing and automatic broadcast joins to mimic large inputs."""
    spark_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sources(tmp_path_factory):
    """Map each test dataset name to its folder of shop tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    shops = {"odd": make_edge_case_shop(), "small": make_small_shop(), "empty": Shop()}
    shop_dirs = {
        name: shop.write(tmp_path_factory.mktemp(name)) for name, shop in shops.items()
    }
    return {
        **shop_dirs,
        **{name: str(data_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
    }
