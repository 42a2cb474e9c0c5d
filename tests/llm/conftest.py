import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """The folder of the tokenizers' vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Builds a table of documents from texts or (doc_id, text) pairs, with columns whose
    names the operators also use. All texts are made up for the tests."""

    def build(texts):
        rows = [(x if isinstance(x, tuple) else (k, x)) + (1, "x", 2.0) for k, x in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_words int, fingerprint string, score double").repartition(3)

    return build
