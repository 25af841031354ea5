import uuid

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tillcast.session import build_session
from tillcast.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # Far from both UTC and the stores' time zone, so any dependence on the session time zone fails the tests.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))
