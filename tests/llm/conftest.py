"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that computes reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a table from the smallest sample dataset as tuples."""

    def read_table(table_name):
        rows = pq.read_table(f"{data_dir}/sf0.001/{table_name}.parquet").to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_table


@pytest.fixture(scope="session")
def documents(sample):
    """(doc_id, text) pairs for the sample and edge-case documents. Some IDs are duplicated."""
    return [*(row[:2] for row in sample("documents")), *make_edge_case_documents()]


@pytest.fixture(scope="session")
def corpus(spark, sample, documents, tmp_path_factory):
    tables = {name: sample(name) for name in ("labels", "benchmark")}
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, **tables
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
