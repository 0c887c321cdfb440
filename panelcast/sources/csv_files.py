"""Lossless CSV tables: what is written comes back as it was, and nothing is guessed.

A null is an empty field and an empty text a quoted one. Quotes inside a text are doubled, and
backslashes, line breaks and outer white space are plain characters. Every file has a header and
may have its own order of columns. A file is read by one task, as a line break may be quoted, so
large tables should be delivered in many files.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIALECT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}
#: Files whose headers are read at the same time.
HEADERS_AT_ONCE = 16


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with headers; doubles and times keep all their digits."""
    df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).write.mode(mode).options(**DIALECT).csv(path)


def _typed(field: T.StructField) -> Column:
    """The text column ``field`` in its type; evaluating it fails if the text doesn't fit."""
    text, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
    if isinstance(field.dataType, T.StringType):
        return text
    value = F.expr(f"try_cast(`{field.name}` AS {kind})")
    message = F.concat(F.lit(f"{field.name} is no {kind}: "), text)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(message).cast(kind)).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict | None = None) -> DataFrame:
    """The CSV file or folder ``path`` with the columns and types of ``schema``, found by header name.

    A missing column, a line with too many or too few fields, and a value that doesn't fit its
    type make the read fail; other columns are ignored.
    """
    # No text can equal a fresh random name, so only empty fields without quotes become null.
    settings = DIALECT | {"multiLine": "true", "mode": "FAILFAST", "emptyValue": "",
                          "nullValue": f"null-{uuid.uuid4().hex}"} | (options or {})
    files = [unquote(x) for x in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: tuple(spark.read.options(**settings).csv(file).columns), files))
    by_header = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            by_header[header].append(file)
    parts = []
    for header, same in by_header.items():
        text = T.StructType([T.StructField(name, T.StringType()) for name in header])
        parts.append(spark.read.schema(text).options(**settings).csv(same).select(*map(_typed, schema.fields)))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
