"""Writers: partitioned tables, in-place partition replacement, submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what an earlier run left there.

    With ``partition_by`` the rows are first rebalanced on that column: rows
    of one value go to the same tasks, so a folder gets few large files
    instead of one small file from every task, and adaptive execution splits
    a value that holds too many rows over several tasks (a single task per
    value would become a straggler for a large day) and merges small ones.
    """
    writer = df
    if partition_by:
        writer = df.hint("rebalance", partition_by)
    w = writer.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str,
                       fmt: str = "parquet") -> None:
    """Overwrite only the partitions of ``path`` for which ``df`` has rows.

    Dynamic partition overwrite leaves every other partition untouched, so a
    merge rewrites the sales days it changed and nothing else. ``df`` may read
    from ``path``: its rows are written beside the table, and partitions are
    only replaced once all are written.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .format(fmt).partitionBy(partition_by).save(path))


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small result (such as a submission) as one CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def partition_values(spark, path: str, column: str) -> set[str]:
    """Values of ``column`` that have a partition folder under ``path`` (one directory listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    prefix = f"{column}="
    return {st.getPath().getName()[len(prefix):] for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)}


def read_partitions(spark, path: str, column: str, values, schema) -> DataFrame:
    """Read only the partitions of ``path`` whose ``column`` value is in ``values``.

    ``values`` is a small set (such as the days a batch touches); the table's
    other partition folders are neither listed nor read. ``schema`` includes
    the partition column, so an empty selection still has the right columns.
    """
    present = partition_values(spark, path, column)
    wanted = sorted(str(v) for v in values if str(v) in present)
    if not wanted:
        return spark.createDataFrame([], schema)
    paths = [f"{path.rstrip('/')}/{column}={v}" for v in wanted]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)
