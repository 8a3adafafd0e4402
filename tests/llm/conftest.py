import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


@pytest.fixture
def documents(spark):
    """Function that makes a documents table, with a column whose name operators use themselves."""
    def make(texts, first=0):
        rows = [(first + i, t, "en", None if i % 5 == 4 else f"src{i % 3}", len(t or ""), "own") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make
