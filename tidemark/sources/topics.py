"""Topic records: reading and publishing keyed change records.

Records are rows ``(topic, partition, offset, timestamp, key, value)``; a
null value is a tombstone.  Stored topic files are the tested transport: a
folder per topic (``partitionBy("topic")``) lets readers prune whole topics.
The Kafka source and sink use the same columns and need the Kafka package on
the classpath; they are untested here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import TOPIC_RECORD_SCHEMA


def read_topics(spark: SparkSession, source: str, topics: list[str] | None = None, streaming: bool = False,
                fmt: str = "parquet", max_files_per_trigger: int | None = None,
                kafka_options: dict | None = None) -> DataFrame:
    """Read stored change records of ``topics`` (exact names), bounded or as a
    stream.  ``fmt="kafka"`` reads a broker (``source`` is the bootstrap
    servers) and casts key and value to text."""
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        opts = {"kafka.bootstrap.servers": source, "subscribe": ",".join(topics or [])}
        opts.update(kafka_options or {})
        df = reader.format("kafka").options(**opts).load()
        return df.select(
            "topic", "partition", "offset", "timestamp",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        )
    if streaming:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(source)
    else:
        df = spark.read.schema(TOPIC_RECORD_SCHEMA).format(fmt).load(source)
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df


def write_topics(records: DataFrame, sink: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Publish records into one folder per topic.  Each task writes its own
    files, so the records' partitioning (see ``order_for_delivery``) decides
    which records sit together, and each file keeps its sorted order."""
    records.write.mode(mode).format(fmt).partitionBy("topic").save(sink)


def write_topics_kafka(records: DataFrame, bootstrap: str, checkpoint: str | None = None):
    """Publish records to a broker; the ``topic`` column picks each record's
    topic.  Needs the Kafka package; untested here."""
    out = records.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
    if records.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()
    return None
