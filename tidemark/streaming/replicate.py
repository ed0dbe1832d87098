"""Replicas kept current from a change stream, and topics decoded as they arrive.

Progress lives in each query's checkpoint: restarted with the same folders, a
stream goes on after the last batch it finished, and a batch that runs again
leaves the output as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import filter_captured, topic_parts
from tidemark.operators.codec import envelope_columns, parse_envelopes
from tidemark.plans.topics import ROW
from tidemark.session import read_if_written
from tidemark.sources.replica import add_changes, replicas_by_scope
from tidemark.sources.tables import as_feed
from tidemark.spec import ACTIVITY, TOPIC_RECORD_SCHEMA, TableSpec, stored_feed_schema


def read_feed_stream(spark: SparkSession, source: str, spec: TableSpec = ACTIVITY,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored typed change feed read as a stream of files."""
    r = spark.readStream.schema(stored_feed_schema(spec))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_feed(r.parquet(source))


def read_records_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic records read as a stream of files."""
    r = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def run_stream(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream; with ``available_now`` work through what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def replicate_feed(changes: DataFrame, path: str, checkpoint: str, after_seq: int, spec: TableSpec = ACTIVITY,
                   available_now: bool = True) -> StreamingQuery:
    """Merge a change stream into the replica at ``path``, whose export was taken
    at ``after_seq``; ``replica_table`` reads it."""
    return run_stream(changes.writeStream.foreachBatch(lambda batch, n: add_changes(batch, path, n, after_seq, spec)), checkpoint, available_now)


def decode_stream(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode topic records once, as they arrive, into ``out_dir``: typed changes
    under ``status=ok``, undecodable records with their raw value and the reason
    under ``status=quarantined``; tombstones go to neither."""
    parsed = parse_envelopes(records, ROW).where("_status != 'tombstone'")
    ok = F.col("_status") == "ok"
    parsed = parsed.withColumns({"_env": F.when(ok, F.col("_env")), "value": F.when(~ok, F.col("value")), "reason": F.when(~ok, F.col("_status")),
                                 "status": F.when(ok, "ok").otherwise("quarantined")})
    rows = parsed.select("topic", "partition", "offset", "value", "reason", *envelope_columns(ROW), "status")
    return run_stream(rows.writeStream.format("parquet").option("path", out_dir).partitionBy("status"), checkpoint, available_now)


def read_decoded(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``decode_stream`` wrote, one row per record."""
    none = spark.createDataFrame([], TOPIC_RECORD_SCHEMA)
    first = ["topic", "partition", "offset", "value", "reason"]
    schema = parse_envelopes(none, ROW).withColumn("reason", F.col("_status")).select(*first, *envelope_columns(ROW), F.col("_status").alias("status")).schema
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    rows = read_if_written(lambda: spark.read.schema(schema).parquet(out_dir))
    return spark.createDataFrame([], schema) if rows is None else rows


def replicate_topics(records: DataFrame, databases: str, tables: str, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the changes of the captured tables, decoded, for ``read_replicas``."""
    _, db, table = topic_parts("topic")
    return decode_stream(filter_captured(records, databases, tables, db=db, table=table), out_dir, checkpoint, available_now)


def read_replicas(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rows of every captured table."""
    return replicas_by_scope(read_decoded(spark, out_dir).where("status = 'ok'"), ROW)
