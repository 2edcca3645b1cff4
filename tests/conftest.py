import os
import tempfile

import pytest

from regulens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="regulens-tests-")
    session = build_session("regulens-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": scratch,
                                        "spark.local.dir": scratch})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
