import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir():
    return data_root()


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="ledgerline-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from ledgerline.session import local_session

    s = local_session(
        cores=4,
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
    )
    yield s
    s.stop()
