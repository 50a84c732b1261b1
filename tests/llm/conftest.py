import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """A documents table from texts (numbered from 0) or whole rows, with extra columns whose names operators use too."""

    def make(rows, extra=True):
        rows = [r if isinstance(r, tuple) else (k, r, "en", "s", 1) for k, r in enumerate(rows)]
        docs = spark.createDataFrame(rows, DOCS)
        if extra:
            docs = docs.selectExpr("*", "1 as id", "'x' as component", "2 as kept", "'y' as lines", "3 as dropped", "0 as n")
        return docs

    return make
