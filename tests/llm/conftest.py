import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def table(spark):
    from support import data_dir

    return lambda name, sf="odd": spark.read.parquet(f"{data_dir(sf)}/{name}.parquet")
