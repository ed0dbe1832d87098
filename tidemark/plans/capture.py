"""Producing jobs: tables to keyed, encoded change topics.

Without a binlog, capture compares table versions (net changes between two
exports) or follows a rising id (insert-only tables).  With one, the export
becomes the initial snapshot and the later log changes follow it without gap
or overlap.  Publishing filters by the include lists, keys each change,
encodes key and value as JSON, adds a tombstone after each delete, keeps
each key's records together in log order, and writes one folder per topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import (
    add_tombstones,
    drop_redelivered,
    filter_captured,
    identity_columns,
    order_for_delivery,
    route_topics,
    rows_as_changes,
    to_change_events,
    with_key,
)
from tidemark.operators.codec import encode_records
from tidemark.operators.tables import diff_snapshots
from tidemark.plans.replicas import EXPORT_CUT, bootstrap_replica
from tidemark.session import read_if_written, run_dir, state_dir
from tidemark.sources.replica import add_changes, replica_table
from tidemark.sources.tables import read_change_feed, read_snapshot, table_path
from tidemark.sources.topics import write_topics
from tidemark.spec import ACTIVITY, FILE_STRIDE, TableSpec, position

TOPIC_PREFIX = "shop"
BINLOG_BASENAME = "mysql-bin"
#: Changes that one task puts into delivery order, about.
ROWS_A_PART = 50_000


def _activity(spark: SparkSession, root: str, name: str = "activity_log") -> DataFrame:
    return read_snapshot(spark, table_path(root, name), ACTIVITY)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_change_feed(spark, table_path(root, "change_events"), ACTIVITY)


def _images(side: str) -> list[str]:
    return [f"{side}_{n}" for n in ACTIVITY.names]


def source_coordinates(seq: Column | str = "seq") -> list[Column]:
    """Binlog file name, byte position and row of a log position."""
    s = F.col(seq) if isinstance(seq, str) else seq
    file_no = F.floor(s / F.lit(FILE_STRIDE)).cast("bigint")
    rest = s - file_no * F.lit(FILE_STRIDE)
    return [
        F.concat(F.lit(BINLOG_BASENAME + "."), F.lpad(file_no.cast("string"), 6, "0")).alias("source_file"),
        F.floor(rest / 10).cast("bigint").alias("source_pos"),
        (rest % 10).cast("int").alias("source_row"),
    ]


def with_source(changes: DataFrame) -> DataFrame:
    """Fill the source coordinates of changes made here (not read from a log)
    from their position, and a null capture time where there is none."""
    out = changes
    if "source_file" not in out.columns:
        out = out.select("*", *source_coordinates())
    if "ts_ms" not in out.columns:
        out = out.withColumn("ts_ms", F.lit(None).cast("bigint"))
    return out


def diff_capture_exports(spark: SparkSession, root: str, seq: int = EXPORT_CUT) -> DataFrame:
    """Net inserts, updates and deletes between the previous and the current
    export, all at the current export's position."""
    d = diff_snapshots(_activity(spark, root, "activity_log_prev"), _activity(spark, root), ACTIVITY, seq)
    return d.select("id", "op", "seq", *_images("before"), *_images("after"))


def capture_new_rows(table: DataFrame, spec: TableSpec, after_id: int, seq: int) -> DataFrame:
    """Insert changes for the rows above a stored high-water id.  The filter
    reaches the scan, so only new rows are read; updates and deletes of
    older rows are not seen."""
    new_rows = table.where(F.col(spec.key[0]) > F.lit(after_id))
    return rows_as_changes(new_rows, spec, "c", seq)


MARKS = "position bigint, high_water bigint"


def read_high_water(spark: SparkSession, path: str, before: int) -> int | None:
    """The highest id that runs over exports older than position ``before`` reached."""
    marks = read_if_written(lambda: spark.read.schema(MARKS).parquet(path))
    return None if marks is None else marks.where(F.col("position") < F.lit(before)).agg(F.max("high_water")).first()[0]


def store_high_water(spark: SparkSession, path: str, position: int, value: int) -> None:
    spark.createDataFrame([(position, int(value))], MARKS).coalesce(1).write.mode("append").parquet(path)


def capture_since_last_run(spark: SparkSession, table: DataFrame, spec: TableSpec, seq: int, path: str, first_mark: DataFrame) -> DataFrame:
    """Inserts of the export taken at ``seq`` above the mark that the runs over
    older exports stored in ``path``, or for the first run above the highest id in
    ``first_mark``.  Stores the new mark with its position, so a repeated run
    starts from the same mark again."""
    mark = read_high_water(spark, path, seq)
    if mark is None:
        mark = int(first_mark.agg(F.max(spec.key[0])).first()[0] or 0)
    store_high_water(spark, path, seq, table.agg(F.max(spec.key[0])).first()[0] or mark)
    return capture_new_rows(table, spec, mark, seq)


def capture_new_rows_since(spark: SparkSession, root: str, seq: int = EXPORT_CUT) -> DataFrame:
    """Inserts above the id that the previous run reached; the first run starts
    from the previous export."""
    path = state_dir(spark, "capture_new_rows", table_path(root, "activity_log"))
    out = capture_since_last_run(spark, _activity(spark, root), ACTIVITY, seq, path, _activity(spark, root, "activity_log_prev"))
    return out.select(F.col("after_id").alias("id"), "op", "seq", *_images("after"))


def to_change_events_job(spark: SparkSession, root: str, seq: int = EXPORT_CUT) -> DataFrame:
    """Envelopes for the rows that changed or appeared between the exports,
    paired by id."""
    old = _activity(spark, root, "activity_log_prev").select(*[F.col(n).alias(f"before_{n}") for n in ACTIVITY.names])
    new = _activity(spark, root).select(*[F.col(n).alias(f"after_{n}") for n in ACTIVITY.names])
    pairs = new.join(old, F.col("after_id") == F.col("before_id"), "left")
    same = F.struct(*[F.col(f"before_{n}") for n in ACTIVITY.names]).eqNullSafe(
        F.struct(*[F.col(f"after_{n}") for n in ACTIVITY.names]))
    changed = pairs.where(F.col("before_id").isNull() | ~same)
    op = F.when(F.col("before_id").isNull(), F.lit("c")).otherwise(F.lit("u"))
    events = to_change_events(changed.withColumn("op", op), ACTIVITY, "op", seq, ACTIVITY.db, ACTIVITY.table)
    key = F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id"))
    return events.select(key.alias("id"), "op", "seq", *_images("before"), *_images("after"), "db", "table")


def route_topics_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic and primary key of every change."""
    routed = route_topics(_feed(spark, root), TOPIC_PREFIX, ACTIVITY)
    return routed.select("topic", "key_id", "seq", "op")


def add_tombstones_job(spark: SparkSession, root: str) -> DataFrame:
    """Every change record, plus a tombstone after each delete."""
    keyed = with_key(_feed(spark, root), ACTIVITY)
    return add_tombstones(keyed.select("key_id", "seq", "op")).select("key_id", "seq", "op", "tombstone")


def order_for_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes and their tombstones, numbered per key in delivery
    order and placed so each key's records share one partition."""
    d = drop_redelivered(_feed(spark, root), ACTIVITY).select("key_id", "seq", "op")
    records = add_tombstones(d)
    ordered = order_for_delivery(records, ["key_id"], topic=None)
    return ordered.select("key_id", "position", "seq", "op", "tombstone")


def encode_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Wrapped JSON key and value of every change."""
    enc = encode_records(_feed(spark, root), ACTIVITY, topic=f"{TOPIC_PREFIX}.{ACTIVITY.db}.{ACTIVITY.table}")
    return enc.select("seq", "op", "key", "value")


def publish(records: DataFrame, sink: str) -> DataFrame:
    """Write records into one folder per topic and read them back."""
    write_topics(records, sink)
    return records.sparkSession.read.parquet(sink)


def write_topic_folders(spark: SparkSession, root: str) -> DataFrame:
    """Every change as a record on its table's topic, written one folder per
    topic and read back."""
    routed = route_topics(_feed(spark, root), TOPIC_PREFIX, ACTIVITY)
    enc = encode_records(routed, ACTIVITY, topic=f"{TOPIC_PREFIX}.{ACTIVITY.db}.{ACTIVITY.table}")
    back = publish(enc.select("topic", "key_id", "seq", "op", "key", "value"), run_dir(spark, "topics"))
    return back.select("topic", "key_id", "seq", "op")


def publish_initial_snapshot(spark: SparkSession, root: str, cut: int = EXPORT_CUT) -> DataFrame:
    """The export published as the initial snapshot: one ``r`` record per
    row on the table's topic, written one folder per topic."""
    reads = with_source(rows_as_changes(_activity(spark, root), ACTIVITY, "r", cut))
    routed = route_topics(reads, TOPIC_PREFIX, ACTIVITY)
    enc = encode_records(routed, ACTIVITY, topic=f"{TOPIC_PREFIX}.{ACTIVITY.db}.{ACTIVITY.table}")
    recs = enc.select("topic", F.col("key_id").alias("id"), "op", "seq", "key", "value")
    return publish(recs, run_dir(spark, "snapshot_topics")).select("topic", "id", "op", "seq", "key", "value")


def publish_changes(snapshot: DataFrame, feed: DataFrame, spec: TableSpec, cut: int, prefix: str,
                    databases: str, tables: str, sink: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """The producing job: snapshot then later changes (copies dropped),
    filtered by the include lists, keyed, with tombstones, numbered per key in
    delivery order, encoded and, with ``sink``, written per topic.

    Snapshot and changes are hash-partitioned by key once, by default into parts
    of about ``ROWS_A_PART`` rows, so that a task's memory does not grow with the
    feed; dropping copies (whose identity includes the key), numbering per (topic,
    key) and the delivery sort all reuse that partitioning.  Records are encoded
    last: with its schema block, the text is many times as long as the typed row."""
    keys = [f"key_{k}" for k in spec.key]
    cols = ["db", "table", "op", "seq", "ts_ms", "source_file", "source_pos", "source_row",
            *[f"before_{n}" for n in spec.names], *[f"after_{n}" for n in spec.names]]
    reads = with_key(with_source(rows_as_changes(snapshot, spec, "r", cut)).select(*cols), spec)
    later = with_key(feed.where(F.col("seq") > F.lit(cut)).select(*cols), spec)
    if partitions is None:
        partitions = 1 + (snapshot.count() + feed.count()) // ROWS_A_PART
    placed = filter_captured(reads.unionByName(later), databases, tables).repartition(partitions, *keys)
    distinct = placed.dropDuplicates(identity_columns(spec))
    routed = distinct.withColumn("topic", F.concat_ws(".", F.lit(prefix), F.col("db"), F.col("table")))
    enc = encode_records(order_for_delivery(add_tombstones(routed), keys), spec, topic=None)
    ordered = enc.select("topic", *keys, "seq", "op", "key", F.when(~F.col("tombstone"), F.col("value")).alias("value"), "tombstone", "position")
    if sink is None:
        return ordered
    write_topics(ordered, sink)
    return ordered.sparkSession.read.parquet(sink)


def publish_change_topics(spark: SparkSession, root: str, cut: int = EXPORT_CUT) -> DataFrame:
    """Snapshot and changes of the shop's activity table as one ordered,
    encoded feed with tombstones, written one folder per topic."""
    out = publish_changes(_activity(spark, root), _feed(spark, root), ACTIVITY, cut, TOPIC_PREFIX,
                          "shop", r"shop\.user_activity_log", run_dir(spark, "change_topics"))
    return out.select("topic", F.col("key_id").alias("id"), "seq", "op", "tombstone", "position", "key", "value")


def bootstrap_activity_replica(spark: SparkSession, root: str, cut: int = EXPORT_CUT) -> DataFrame:
    """The current activity table from the export and the later feed, written
    and read back."""
    path = run_dir(spark, "activity_replica")
    bootstrap_replica(_activity(spark, root), _feed(spark, root), cut).write.parquet(path)
    return read_snapshot(spark, path, ACTIVITY)


def upsert_changes_into_table(spark: SparkSession, root: str, cut: int = EXPORT_CUT, day_file: int = 61) -> DataFrame:
    """One binlog file's changes merged into a replica current to the cut.  Only
    the batch is written, as the partition of its file number, which also records
    how far the table has come."""
    path = run_dir(spark, "upsert_replica")
    day = _feed(spark, root).where((F.col("seq") >= F.lit(position(day_file))) & (F.col("seq") < F.lit(position(day_file + 1))))
    # The file begins at the cut itself, so its changes outrank the export from there on.
    add_changes(day, path, day_file, cut - 1)
    return replica_table(_activity(spark, root), path, cut - 1)
