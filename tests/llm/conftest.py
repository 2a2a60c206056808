import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


DOCS = "doc_id long, text string, source string, row string, id long, size long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, empty and long texts, repeats, and columns named like those operators use. Made up for the tests."""
    long_text = "\n".join(f"line {i} of a very long text, with words to fill it up." for i in range(4000))
    rows = [
        (1, None, "a", "x", 9, 1), (2, "", "a", None, 9, 1), (3, " \n\t ", None, "x", 9, 1), (4, "one", "b", "x", 9, 1),
        (5, long_text, "a", "x", 9, 1), (6, long_text, "b", "x", 9, 1), (7, "gap  two three \U0001F600 é", "b", "x", 9, 1),
        (None, "no id here", "b", "x", 9, 1), (8, "same row", "a", "x", 9, 1), (8, "same row", "a", "x", 9, 1), (9, "x" * 50_000, "c", "x", 9, 1),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
