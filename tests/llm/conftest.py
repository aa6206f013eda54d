import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts, or from (doc_id, text, lang); one column has a name operators use too."""
    def make(texts, langs=None):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, langs[k] if langs else None, None, None, "own") for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return make
