import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null ids, texts and sources, repeated rows, a clashing column and a very long text."""
    long = "word " * 30_000
    rows = [(1, "a b c d e f", "s1", 5), (1, "a b c d e f", "s1", 5), (2, None, None, 0), (3, "", "s2", 0),
            (None, "no id here", "s1", 1), (None, None, None, None), (4, long, "s2", 1), (5, "\n \t", "s1", 2),
            (6, "déjà vu 😀 Straße", "s1", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
