"""Shared fixtures: one local Spark session, the test-table folders and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from cohortlens.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[8]",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="8g",
        spark__sql__execution__arrow__pyspark__enabled="true",
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-ckpt-"))
    yield session


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(got, want) -> None:
    """Both DataFrames hold the same columns and multiset of rows."""
    assert got.columns == want.columns
    assert normalized(got.collect()) == normalized(want.collect())
