"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CLASHING_NAMES, DOCS_SCHEMA


@pytest.fixture
def table(frame):
    """Return a factory for repartitioned DataFrames with extra columns to catch name collisions."""

    def build_df(rows, schema=DOCS_SCHEMA):
        extra_columns = {name: F.lit(name) for name in [*CLASHING_NAMES, "dotted.name"]}
        return frame(schema, *rows).withColumns(extra_columns).repartition(3)

    return build_df
