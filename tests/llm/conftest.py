"""Sample corpus and tokenizer vocabulary fixtures shared by the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_folder(snapshots) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_folder) -> list[tuple]:
    """Return a ``(doc_id, text)`` tuple for each sample document."""
    table = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
