import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[8]",
        8,
        app_name="ledgerline-tests",
        extra_conf={"spark.checkpoint.dir": str(ckpt)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
