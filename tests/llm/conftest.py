import pyarrow.parquet as pq
import pytest

from tests.support import sample_folder


@pytest.fixture(scope="session")
def corpus_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the text of every sample document, keyed by doc_id."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
