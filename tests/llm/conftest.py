import os

import pytest

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(data_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(data_dir / "odd" / "documents.parquet", columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))[:250]
