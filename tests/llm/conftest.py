"""Helpers for tests of the corpus operators.  All texts in these tests are made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def frame(spark):
    """Build a DataFrame from rows and a schema, in several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return folder
