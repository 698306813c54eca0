import os
import random
from pathlib import Path

import pytest

from tests.llm.corpora import write_corpus, write_edge_case_corpus


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset of 10,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
