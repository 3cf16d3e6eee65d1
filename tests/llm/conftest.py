import os
import sys

import pytest
from pyspark.sql import types as T

sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or longer rows."""

    def build(rows):
        full = [(*r, *(None, None, None)[len(r) - 2 :]) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
