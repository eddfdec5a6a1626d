import os

import pytest

from tallymill import report
from tallymill.session import build_session
from tests import awkward_tables
from tests.support import CapturedReports, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["stored", "awkward", "empty"])
def any_data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["stored", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def reports():
    """Capture the report messages that jobs emit during a test."""
    captured = CapturedReports()
    with report.sent_to(captured.messages.append):
        yield captured
