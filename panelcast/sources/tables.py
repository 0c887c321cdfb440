"""Readers for the retail tables, each with a declared schema.

Every reader names its columns and types up front, so a file whose columns
arrive in another order, or with extra columns, still binds by name and
nothing is inferred from the data. Parquet readers get column pruning and
predicate pushdown from Catalyst for free; the CSV reader takes the
same tables delivered as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.sources.csv_files import read_csv

STORE_SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PROMO_PLAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("onpromotion", T.LongType()),
])

HOLIDAY_EVENTS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

RETAIL_MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("food_and_beverage", T.DoubleType()),
    T.StructField("general_merchandise", T.DoubleType()),
    T.StructField("clothing", T.DoubleType()),
])

BOOK_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hardcover", T.LongType()),
    T.StructField("paperback", T.LongType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.LongType()),
])

AR_SERIES_SCHEMA = T.StructType([
    T.StructField("t", T.LongType()),
    T.StructField("ar1", T.DoubleType()),
    T.StructField("ar2", T.DoubleType()),
])


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str,
          options: dict | None) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema, options)
    reader = spark.read.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def read_store_sales(spark: SparkSession, path: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """The raw point-of-sale feed, as delivered (repeats, restatements and all)."""
    return _read(spark, path, STORE_SALES_SCHEMA, fmt, options)


def read_promo_plan(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Planned promotions for the days after the feed ends."""
    return _read(spark, path, PROMO_PLAN_SCHEMA, fmt, options)


def read_holiday_events(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """The national, regional and local event calendar."""
    return _read(spark, path, HOLIDAY_EVENTS_SCHEMA, fmt, options)


def read_retail_monthly(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """National monthly retail sales."""
    return _read(spark, path, RETAIL_MONTHLY_SCHEMA, fmt, options)


def read_book_sales(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Daily sales of one book title."""
    return _read(spark, path, BOOK_SALES_SCHEMA, fmt, options)


def read_ar_series(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Two undated series ordered by an explicit position ``t``."""
    return _read(spark, path, AR_SERIES_SCHEMA, fmt, options)


def read_stores(spark: SparkSession, path: str, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """Where each store is; city and province are null until its address is entered."""
    return _read(spark, path, STORES_SCHEMA, fmt, options)
