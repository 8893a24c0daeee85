"""Shared fixtures for the Spark session and test dataset directories."""

import os

import pytest

from tallygate.session import build_session
from tests import tangled


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # AQE would coalesce small inputs into one partition, leaving block boundaries untested.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # A time zone with DST and a half-hour offset exposes code that assumes UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop_folder():
    """Return the path to a dataset covering one year of a small shop's activity."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_folder(tmp_path_factory):
    """Return the path to a dataset with a few hundred rows per table, mostly edge cases."""
    return tangled.write_tables(
        tmp_path_factory.mktemp("tangled"), tangled.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Return the path to a dataset in which every table is empty."""
    return tangled.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["shop", "tangled", "empty"])
def folder(request):
    """Parametrize a test over the three dataset directories."""
    return request.getfixturevalue(f"{request.param}_folder")
