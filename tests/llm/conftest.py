import pytest

#: Rows that every operator on texts must survive; the texts are made up for the tests.
ODD_TEXTS = [None, "", "   ", "one", "a" * 50_000, "same words here", "same words here", "é ñ 日本 \U0001F600", "x\x00y"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) pairs, with columns that clash with operators' own names."""
    def build(rows):
        schema = "doc_id long, text string, key string, n_words string"
        return spark.createDataFrame([(i, text, "key", "n") for i, text in rows], schema)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents([*enumerate(ODD_TEXTS), (None, "without an id"), (3, "one")])
