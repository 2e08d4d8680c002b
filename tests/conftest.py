import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    """One local session for the whole run (four cores, four shuffle partitions)."""
    from kvlake.session import local_session

    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return local_session(4, shuffle_partitions=4)
