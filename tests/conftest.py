import os
import tempfile

import pytest

from cratedig.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines_frame(spark, lines, file="f.jsonl", snapshot="2024-01-01"):
    """A corpus_lines-shaped frame from raw line texts."""
    from datetime import datetime

    rows = [(file, i + 1, snapshot, 1, datetime(2024, 1, 1, 0, 0, i % 60), text) for i, text in enumerate(lines)]
    return spark.createDataFrame(
        rows, "file string, line_no bigint, snapshot string, run_id bigint, landed_at timestamp, line string"
    )
