from __future__ import annotations

import pytest

from ratinglab.session import build_session
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)
