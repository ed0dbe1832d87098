"""Streaming monitors of a change feed: bounded deduplication, offsets,
windowed counts and sessions.

Each micro-batch does work for its own rows and the days near them, never for all
earlier output, and no state grows with the feed.  A batch that runs again after a
stop leaves the output as it was.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import identity_columns, with_key
from tidemark.operators.sessions import merge_sessions, sessionize
from tidemark.session import read_if_written
from tidemark.sources.batches import append_batch, read_batches, read_days
from tidemark.spec import ACTIVITY
from tidemark.streaming.replicate import run_stream

DAY_MS = 86_400_000
#: Name of the partition that holds rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _day(ms: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def _days_near(rows: DataFrame, around: int = 0) -> list[str]:
    """The days of ``rows`` and ``around`` days before and after each: a few
    calendar days, however many rows there are."""
    days = {r["day"] for r in rows.select("day").distinct().collect()}
    near = {d + timedelta(days=k) for d in days if d is not None for k in range(-around, around + 1)}
    return sorted(map(str, near)) + [NO_DAY] * (None in days or around > 0)


def _distinct_schema(changes: DataFrame) -> T.StructType:
    keyed = with_key(changes, ACTIVITY).withColumn("day", F.lit(None).cast("date"))
    return T.StructType([T.StructField(f.name, f.dataType) for f in keyed.schema])


def drop_redelivered_stream(changes: DataFrame, out_dir: str, checkpoint: str, copies_within: timedelta = timedelta(days=1),
                            available_now: bool = True) -> None:
    """Drop repeated changes while the feed streams in, and no others.

    The output is stored by capture day.  A copy carries its original's capture time
    or one at most ``copies_within`` away, so a batch is compared with the days that
    near to its own rows.  A new change is kept however late it arrives.  A batch
    that runs again finds its own rows there and adds none twice.
    """
    identity, around, schema = identity_columns(ACTIVITY), -(-copies_within // timedelta(days=1)), _distinct_schema(changes)
    spark = changes.sparkSession
    spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(out_dir)  # a folder for readers that start first

    def write(batch: DataFrame, batch_id: int) -> None:
        new = with_key(batch, ACTIVITY).withColumn("day", _day(F.col("ts_ms")))
        earlier = read_days(spark, out_dir, schema, _days_near(new, around)).select(*identity)
        new = new.dropDuplicates(identity).join(earlier, [new[c].eqNullSafe(earlier[c]) for c in identity], "left_anti")
        new.write.mode("append").partitionBy("day").parquet(out_dir)

    run_stream(changes.writeStream.foreachBatch(write), checkpoint, available_now)


def read_distinct(spark: SparkSession, out_dir: str, changes: DataFrame) -> DataFrame:
    """The changes that ``drop_redelivered_stream`` kept of the stream ``changes``."""
    return spark.read.schema(_distinct_schema(changes)).parquet(out_dir)


def distinct_changes(changes: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """A stream of the changes without copies, which follows the stream that drops them."""
    drop_redelivered_stream(changes, f"{out_dir}/distinct", f"{checkpoint}/distinct", available_now=available_now)
    return changes.sparkSession.readStream.schema(_distinct_schema(changes)).parquet(f"{out_dir}/distinct")


COUNTS = "db string, table string, max_seq bigint, n_c bigint, n_u bigint, n_d bigint, n_delivered bigint"


def capture_offsets_stream(changes: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Per table: the highest position, distinct changes per op and rows delivered.

    One query counts every delivered row; the other follows the stream without
    copies.  Their state is one row per table.
    """
    none = F.lit(None).cast("bigint")
    distinct = distinct_changes(changes, out_dir, checkpoint, available_now).groupBy("db", "table").agg(
        F.max("seq").alias("max_seq"), *[F.count_if(F.col("op") == o).alias(f"n_{o}") for o in ("c", "u", "d")], none.alias("n_delivered"))
    delivered = changes.groupBy("db", "table").agg(*[none.alias(c) for c in ("max_seq", "n_c", "n_u", "n_d")], F.count(F.lit(1)).alias("n_delivered"))
    for name, totals in (("kept", distinct), ("delivered", delivered)):
        sink = totals.writeStream.outputMode("update").foreachBatch(lambda rows, n: rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/totals"))
        run_stream(sink, f"{checkpoint}/{name}", available_now)


def read_capture_offsets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals: they only ever rise."""
    rows = read_if_written(lambda: spark.read.schema(COUNTS).parquet(f"{out_dir}/totals"))
    rows = spark.createDataFrame([], COUNTS) if rows is None else rows
    return rows.groupBy("db", "table").agg(*[F.max(c).alias(c) for c in rows.columns[2:]])


WINDOW_COUNTS = T.StructType([T.StructField(n, t) for n, t in (
    ("window_start", T.TimestampType()), ("op", T.StringType()), ("n", T.LongType()), ("newest", T.LongType()), ("batch", T.LongType()), ("day", T.DateType()))])
WINDOW_TOTALS = T.StructType(WINDOW_COUNTS.fields[:3])


def changes_per_window_stream(changes: DataFrame, out_dir: str, checkpoint: str, minutes: int = 10,
                              delay: timedelta = timedelta(days=1), available_now: bool = True) -> None:
    """Rows per tumbling window of capture time and op; every row counts once.

    Each micro-batch adds its own counts per window to ``counts``, stored by day.  The
    watermark trails the newest capture time by ``delay``.  A window's total goes to
    ``emitted`` when the watermark passes its end, and again, corrected, when
    late rows arrive after that; ``late`` holds those rows.  ``read_window_counts``
    gives all totals, those of windows still open included.
    """
    counts, step, behind = f"{out_dir}/counts", minutes * 60_000, int(delay.total_seconds() * 1000)
    spark, newest_after = changes.sparkSession, {}  # newest capture time after each batch of this run

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id - 1 not in newest_after:  # a restart reads it once
            stored = read_if_written(lambda: spark.read.schema(WINDOW_COUNTS).parquet(counts))
            newest_after[batch_id - 1] = None if stored is None else stored.where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
        start = F.floor(F.col("ts_ms") / F.lit(step)) * F.lit(step)
        own = batch.groupBy(F.timestamp_millis(start).alias("window_start"), "op").agg(F.count(F.lit(1)).alias("n"), F.max("ts_ms").alias("newest"))
        own = own.withColumns({"batch": F.lit(batch_id).cast("bigint"), "day": _day(F.unix_millis("window_start"))}).select(*WINDOW_COUNTS.names).persist()
        before, own_newest = newest_after.pop(batch_id - 1), own.agg(F.max("newest")).first()[0]
        now = newest_after[batch_id] = max((n for n in (before, own_newest) if n is not None), default=None)
        passed, passes = (-1 if n is None else n - behind for n in (before, now))

        days = set(_days_near(own))
        there = read_days(spark, counts, WINDOW_COUNTS, sorted(days)).where(F.col("batch") == batch_id)
        (own if there.isEmpty() else own.exceptAll(there)).write.mode("append").partitionBy("day").parquet(counts)
        append_batch(batch.where(start + step <= F.lit(passed)), f"{out_dir}/late", batch_id)

        first = (passed - step) // DAY_MS if before is not None else passes // DAY_MS + 1  # a first batch closes windows of its own only
        days |= {str(date(1970, 1, 1) + timedelta(days=d)) for d in range(first, passes // DAY_MS + 1)}
        current = read_days(spark, counts, WINDOW_COUNTS, sorted(days)).where(F.col("batch") <= batch_id)
        end = F.unix_millis("window_start") + step
        totals = current.where(end <= F.lit(passes)).groupBy("window_start", "op").agg(F.sum("n").alias("n"), F.max("batch").alias("_last"))
        append_batch(totals.where((end > F.lit(passed)) | (F.col("_last") == batch_id)).drop("_last"), f"{out_dir}/emitted", batch_id)
        own.unpersist()

    run_stream(changes.writeStream.foreachBatch(write), checkpoint, available_now)


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per window and op so far."""
    rows = read_if_written(lambda: spark.read.schema(WINDOW_COUNTS).parquet(f"{out_dir}/counts"))
    rows = spark.createDataFrame([], WINDOW_COUNTS) if rows is None else rows
    return rows.groupBy("window_start", "op").agg(F.sum("n").alias("n"))


SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint, n_purchases bigint"


def sessions_stream(changes: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = 30, available_now: bool = True) -> None:
    """Sessions of each user's inserted activity with a ``gap_minutes`` inactivity gap.

    Each micro-batch emits the sessions of its own rows, without reading earlier
    ones.  ``read_sessions`` joins those that lie within the gap of each other:
    that gives the same sessions for any order of arrival, however late, and
    includes those still open.  A change delivered again is no activity.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        inserts = batch.where("op = 'c' and after_timestamp is not null").select(
            F.col("after_user_id").alias("user_id"), F.col("after_timestamp").alias("ts"), (F.col("after_event_type") == "purchase").alias("bought"))
        append_batch(sessionize(inserts, "user_id", "ts", gap_minutes * 60, measures={"n_purchases": F.count_if("bought")}), f"{out_dir}/sessions", batch_id)

    run_stream(distinct_changes(changes, out_dir, checkpoint, available_now).writeStream.foreachBatch(emit), f"{checkpoint}/sessions", available_now)


def read_sessions(spark: SparkSession, out_dir: str, gap_minutes: int = 30) -> DataFrame:
    """All sessions so far."""
    return merge_sessions(read_batches(spark, f"{out_dir}/sessions", SESSIONS).drop("batch"), "user_id", gap_minutes * 60, ["n_events", "n_purchases"])
