import os

import pytest

# Rows that every operator must take: nulls, blanks, repeats, and a long text. All made up.
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ODD_ROWS = [
    (1, None),
    (2, ""),
    (2, ""),
    (3, " \n\t "),
    (None, "a text without an id"),
    (None, None),
    (4, "#!? %% --"),
    (5, LONG),
    (5, LONG),
    (6, "ünïcode Straße 東京 \U0001f600 é"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd rows, with columns named like the operators' own."""
    rows = [(i, t, 7, "x", 0.5) for i, t in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, key int, row string, tokens double")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
