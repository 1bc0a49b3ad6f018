import os
from pathlib import Path

import pytest

from shelfcast.schemas import SHEET_SPECS
from shelfcast.session import build_session
from tests.tables import DIRTY_DATA_WEEKS, make_dirty_tables, monday, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: 50 stores with two and a half years of sales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir, tmp_path_factory) -> list[str]:
    """Return the three ``data_dir`` datasets, plus one with only three weeks of sales and empty sheet tables."""
    tables = make_dirty_tables(seed=3)
    tables["daily_sales"] = [
        row
        for row in tables["daily_sales"]
        if row[2] and row[2] >= monday(DIRTY_DATA_WEEKS - 3)
    ]
    short_history_dir = write_tables(
        tmp_path_factory.mktemp("young"),
        **tables | {spec.name: [] for spec in SHEET_SPECS},
    )
    return [sample_dir, awkward_dir, empty_dir, short_history_dir]


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
