import os
import tempfile

import pytest

from ledgerlens.session import build_session, set_checkpoint_root_if_unset


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8, app_name="ledgerlens-tests",
                      extra={"spark.driver.memory": "8g"})
    set_checkpoint_root_if_unset(s, tempfile.mkdtemp(prefix="ledgerlens-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def run_dir(spark):
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="ledgerlens-run-")
