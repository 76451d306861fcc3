import pytest


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text) rows, with columns that operators must not mind."""

    def build(rows):
        filled = [(i, t, None, "x", 0) for i, t in rows]
        return spark.createDataFrame(filled, "doc_id long, text string, kept string, group string, size int")

    return build
