from __future__ import annotations

import os
from pathlib import Path

import pytest

from fumetrace import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archives() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(
        os.environ.get("TEST_DATA_DIR")
        or pytest.skip("TEST_DATA_DIR does not name the sample archives")
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
