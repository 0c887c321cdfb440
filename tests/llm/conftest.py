import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a table of doc_id and text, with columns that operators use as names themselves."""
    def make(rows, **columns):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        return table.withColumns({"name": F.lit(1), "term": F.lit("x"), "start": F.lit(None)}
                                 | {k: F.lit(v) for k, v in columns.items()})
    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
