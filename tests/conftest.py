from __future__ import annotations

import os
from functools import cache

import pytest

from tests import shop
from tillsight.queries import catalogue
from tillsight.session import start_session

pytest.register_assert_rewrite("tests.checks")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": f"local[{os.environ.get('TEST_CORES', '*')}]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Fewer trees keep the suite fast; `test_models` also trains a full-size model.
            "spark.tillsight.trees": str(shop.NUM_TREES),
            # Use a zone with daylight saving time to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/London",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Provide `settings(key, value)`, which overrides a Spark config default for one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small shuffles span multiple partitions, as they would at scale."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory) -> str:
    """Write a small synthetic retail dataset with many edge cases and return its folder."""
    return shop.write_tables(tmp_path_factory.mktemp("shop"), *shop.generate_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["shop_folder", "sample_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result(spark):
    """Provide `result(name, folder)`, which returns query rows as dicts, cached across tests."""

    @cache
    def run_query(name: str, data_folder: str) -> list[dict]:
        return catalogue()[name](spark, data_folder).toArrow().to_pylist()

    return run_query
