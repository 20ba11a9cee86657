import os

import pytest

# Workers import the library by name, wherever the tests are started from.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def tokenizer_files():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """A table of documents from (doc_id, text) pairs, with an extra column named like the results'."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
