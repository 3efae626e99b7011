import pytest
from pyspark.sql import functions as F


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text[, lang, source]) rows, with columns whose names clash with the operators' own."""

    def build(*rows):
        full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
        docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
        for name in ("print", "size", "row", "tie", "kept", "score", "doc", "key", "copies", "perplexity"):
            docs = docs.withColumn(name, F.lit("own"))
        return docs

    return build
