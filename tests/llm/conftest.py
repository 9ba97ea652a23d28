"""Fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from texts, with IDs from 0. A single partition forces batch slicing."""
    return lambda *texts: frame(DOCUMENTS_SCHEMA, *enumerate(texts)).coalesce(1)
