"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from flyleaf.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "flyleaf tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-default locale and time zone to expose results that depend on either.
            "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in made_up.odd_rows().items():
        made_up.write_table(table, rows, table.path_in(data_dir))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in made_up.odd_rows():
        made_up.write_table(table, [], table.path_in(data_dir))
    return str(data_dir)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings: dict[str, object]):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf
