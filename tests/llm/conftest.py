"""Fixtures of the training-data operators: the shared session and hand-made tables."""

from __future__ import annotations

import os

import pytest



@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
