import os
from pathlib import Path

import pytest

from claimsift.session import build_session
from claimsift.sources import scratch
from claimsift.sources.outputs import OutputFolder
from tests.awkward_data import write_edge_case_data
from tests.helpers import LARGE_SCALE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            scratch.SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["as_it_is", "as_if_huge"])
def either_scale(request):
    """Run a test twice: with the default settings and with the large-scale code paths forced."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)
