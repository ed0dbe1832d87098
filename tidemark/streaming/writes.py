"""The write job run continuously.

Raw requests stream in; each micro-batch is validated, enriched from the catalog,
numbered after the highest id so far and appended beside the exported table.
Rejected requests go to the quarantine with column and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.writes import number_accepted, validate_requests
from tidemark.sources.batches import append_batch, read_batches
from tidemark.spec import ACTIVITY, INCOMING_SCHEMA
from tidemark.streaming.replicate import run_stream


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows appended so far, with the ``batch`` that brought them."""
    return read_batches(spark, table_dir, ACTIVITY.schema)


def write_stream(spark: SparkSession, source: str, products: DataFrame, after_id: int, table_dir: str, quarantine_dir: str,
                 checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the write job over request files at ``source``.  Ids follow
    ``after_id``, the highest of the table when the stream first started."""
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    last = {}  # highest id after each batch of this run; a restart reads it once from the table

    def highest(rows: DataFrame, otherwise: int) -> int:
        top = rows.agg(F.max("id")).first()[0]
        return otherwise if top is None else top

    def load(batch: DataFrame, batch_id: int) -> None:
        top = last[batch_id - 1] if batch_id - 1 in last else highest(read_appended(spark, table_dir).where(F.col("batch") < batch_id), after_id)
        valid, rejected = validate_requests(batch, products)
        append_batch(number_accepted(valid, top), table_dir, batch_id)
        append_batch(rejected, quarantine_dir, batch_id)
        last[batch_id] = highest(read_appended(spark, table_dir).where(F.col("batch") == batch_id), top)

    return run_stream(reader.parquet(source).writeStream.foreachBatch(load), checkpoint, available_now)
