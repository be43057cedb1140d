import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda table_name: pq.read_table(
        f"{data_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample("documents")}
