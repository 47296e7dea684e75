"""Documents for the corpus tests: odd rows built here, and a small table."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from helpers import ODD_SCHEMA, odd_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_documents(), ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
