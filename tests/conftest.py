"""Shared fixtures: one local Spark session and the folder of table sets.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from bokslut.session import build_session
from bokslut.sinks.releases import current_outputs


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="bokslut-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and \
            session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def current_files(spark, out: str) -> dict[tuple, bytes]:
    """Content of every current report file, by book, report and year code."""
    rows = current_outputs(spark, out).where("n_lines IS NOT NULL").collect()
    return {(r.book_id, r.file, r.year_code): open(r.path, "rb").read() for r in rows}


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
