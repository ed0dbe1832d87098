"""Output of micro-batches as plain Parquet, one partition per batch.

A stream that stopped between writing a batch and recording it in its checkpoint
runs that batch again, with the same rows.  ``append_batch`` then adds only what
the interrupted attempt has not written, so each batch's rows are there once.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import read_if_written


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a micro-batch to ``path``, once."""
    own, spark = f"{path}/batch={batch_id}", rows.sparkSession
    there = read_if_written(lambda: spark.read.schema(rows.schema).parquet(own))
    (rows if there is None else rows.exceptAll(there)).write.mode("append").parquet(own)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all micro-batches with their ``batch``; none before the first."""
    empty = spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
    rows = read_if_written(lambda: spark.read.schema(empty.schema).parquet(path))
    return empty if rows is None else rows


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: list[str]) -> DataFrame:
    """The rows of some partitions of a table stored by ``day``; other days are not
    even listed."""
    rows = read_if_written(lambda: spark.read.schema(schema).option("basePath", path).parquet(f"{path}/day={{{','.join(days)}}}")) if days else None
    return spark.createDataFrame([], schema) if rows is None else rows
