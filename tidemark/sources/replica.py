"""Replicas of a table: an export of it, and the changes since as plain Parquet.

Each micro-batch adds the last change of every key it touches, as a partition of
its own, so a merge costs what its batch holds, however large the table is.  The
table is read by taking the newest change per key over the export.  Deletes are
kept like other changes, so an older insert that arrives late revives nothing, and
repeated changes do no harm.

When the changes have grown, a newer export of the table (or the replica itself,
written once) with its log position takes the place of the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import key_names
from tidemark.operators.replay import apply_changes, latest_changes, merge_into
from tidemark.sources.batches import append_batch, read_batches
from tidemark.spec import ACTIVITY, TableSpec


def change_schema(spec: TableSpec) -> T.StructType:
    """Layout of a replica's stored changes."""
    keys = [T.StructField(k, spec.column(k.removeprefix("key_")).dtype) for k in key_names(spec)]
    images = [T.StructField(f"after_{c.name}", c.dtype) for c in spec.columns]
    return T.StructType([*keys, T.StructField("op", T.StringType()), T.StructField("seq", T.LongType()), *images])


def add_changes(changes: DataFrame, path: str, batch_id: int, after_seq: int, spec: TableSpec = ACTIVITY) -> None:
    """Merge a batch into the replica at ``path``.  Changes at or below
    ``after_seq`` are in the export already."""
    newest = latest_changes(changes.where(F.col("seq") > F.lit(after_seq)), spec, scope=())
    append_batch(newest.select(*change_schema(spec).names), path, batch_id)


def stored_changes(spark: SparkSession, path: str, spec: TableSpec = ACTIVITY) -> DataFrame:
    """The changes merged so far, with the ``batch`` that brought them."""
    return read_batches(spark, path, change_schema(spec))


def replica_table(export: DataFrame, path: str, after_seq: int, spec: TableSpec = ACTIVITY) -> DataFrame:
    """The table as it stands: the export, taken at ``after_seq``, with all merged changes."""
    later = stored_changes(export.sparkSession, path, spec).where(F.col("seq") > F.lit(after_seq))
    return merge_into(export, later, spec)


def replica_position(spark: SparkSession, path: str, after_seq: int, spec: TableSpec = ACTIVITY) -> int:
    """The log position that the replica has reached."""
    newest = stored_changes(spark, path, spec).agg(F.max("seq")).first()[0]
    return max(after_seq, newest if newest is not None else after_seq)


def replicas_by_scope(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One table per database and table name, from changes alone."""
    return apply_changes(changes, spec, keep_scope=True)
