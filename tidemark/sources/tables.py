"""Reading captured tables and stored change feeds with declared schemas.

Nothing is inferred: every reader passes the table's ``StructType`` so a file
with a drifted type fails loudly instead of changing the result, and so Spark
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import (
    ACTIVITY,
    INCOMING_SCHEMA,
    PRODUCTS_SCHEMA,
    SCHEMA_HISTORY_SCHEMA,
    TableSpec,
    stored_feed_schema,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_snapshot(spark: SparkSession, source: str, spec: TableSpec = ACTIVITY, partitions: int | None = None,
                  bounds: tuple[int, int] | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Read a captured table in full, in parallel, with its declared columns.

    ``source`` is a Parquet path or a ``jdbc:`` URL.  Over JDBC the first key
    column splits the read into ``partitions`` range queries between
    ``bounds``; rows outside the bounds are still read by the end ranges, so
    the result never depends on the split.
    """
    if source.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        table = props.pop("dbtable", spec.table)
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", table)
        for k, v in props.items():
            reader = reader.option(k, v)
        if partitions and bounds:
            reader = (reader.option("partitionColumn", spec.key[0]).option("lowerBound", bounds[0])
                      .option("upperBound", bounds[1]).option("numPartitions", partitions))
        df = reader.load()
        return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
    return read_table(spark, source, spec.schema).select(*spec.names)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PRODUCTS_SCHEMA)


def read_incoming(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INCOMING_SCHEMA)


def read_schema_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SCHEMA_HISTORY_SCHEMA)


def as_feed(stored: DataFrame) -> DataFrame:
    """A stored change feed (``source_db``, ``source_table`` columns) in the
    library's feed layout (``db``, ``table``)."""
    return stored.withColumnRenamed("source_db", "db").withColumnRenamed("source_table", "table")


def read_change_feed(spark: SparkSession, path: str, spec: TableSpec = ACTIVITY) -> DataFrame:
    """Read an exported typed change feed of ``spec``."""
    return as_feed(read_table(spark, path, stored_feed_schema(spec)))
