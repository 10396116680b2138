"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tillwatch.sources.folder import table_path


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    """Load the rows of the sample ``documents`` table."""
    return pq.read_table(table_path(sample_dir, "documents")).to_pylist()
