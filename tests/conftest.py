from __future__ import annotations

import pytest

from pushtide.session import build_session
from tests.helpers import get_data_folder
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pushtide-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            # Use UTC+05:45 to catch code that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir) -> str:
    """Return the data folder, parametrized over the edge-case tables and a day of captured data."""
    return odd_dir if request.param == "odd" else get_data_folder(request.param)
