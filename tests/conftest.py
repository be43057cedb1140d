import os
from pathlib import Path

import pytest

from funnelhouse.operators import timeline
from funnelhouse.session import local_session
from funnelhouse.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import SMALL_ROW_COUNT, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    session = local_session(8, {"spark.sql.warehouse.dir": str(warehouse_dir)})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store").create()


@pytest.fixture
def many_hot_keys(monkeypatch):
    monkeypatch.setattr(timeline, "HOT_KEY_ROWS", SMALL_ROW_COUNT)
