"""Daily capture runs: each publishes what the runs before it have not, and
stores where it got to for the run after it.

Published changes lie below their topic and the date of the run; the ledger beside
them has one row per finished run and is also the stored offset.  A run that
stopped half way has published changes but no ledger row: the next one finds them
and adds only what is missing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import identity_columns, with_key
from tidemark.plans.capture import TOPIC_PREFIX
from tidemark.session import read_if_written, state_dir
from tidemark.sources.tables import read_change_feed, table_path
from tidemark.spec import ACTIVITY, TableSpec

LEDGER = "run_date date, start_seq bigint, end_seq bigint, n_rows bigint, n_published bigint, n_late bigint"


def _midnight(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() * 1000)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run."""
    rows = read_if_written(lambda: spark.read.schema(LEDGER).parquet(f"{root}/ledger"))
    return spark.createDataFrame([], LEDGER) if rows is None else rows


def run_capture(feed: DataFrame, root: str, through: date | None = None, spec: TableSpec = ACTIVITY) -> None:
    """Do the runs of all UTC dates after the last finished one, up to ``through``.

    A date's run publishes the changes captured on it that no earlier run published,
    however low their position.  All pending dates are worked through together, in
    one pass over their part of the feed; called every day, that is one date.
    """
    spark, identity = feed.sparkSession, identity_columns(spec)
    last = read_ledger(spark, root).agg(F.max("run_date").alias("day"), F.max("end_seq").alias("seq")).first()
    rows = feed.where("ts_ms is not null")
    if last["day"] is not None:
        rows = rows.where(F.col("ts_ms") >= _midnight(last["day"] + timedelta(days=1)))
    if through is not None:
        rows = rows.where(F.col("ts_ms") < _midnight(through + timedelta(days=1)))
    rows = with_key(rows, spec).withColumns({
        "topic": F.concat_ws(".", F.lit(TOPIC_PREFIX), "db", "table"), "run_date": F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int"))})
    days = rows.groupBy("run_date").agg(F.count("*").alias("n_rows"), F.max("seq").alias("high"), F.min("seq").alias("low")).persist()
    if days.isEmpty():
        days.unpersist()
        return

    published = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    first = rows.groupBy(*identity).agg(F.min_by(F.struct(*[c for c in rows.columns if c not in identity]), "run_date").alias("_r")).select(*identity, "_r.*").select(*rows.columns)
    earlier = read_if_written(lambda: spark.read.schema(published).parquet(f"{root}/published"))
    if earlier is not None:  # positions bound the part of the earlier output that can hold the same changes
        low = days.agg(F.min("low")).first()[0]
        earlier = earlier.where(F.col("seq").isNull() | (F.col("seq") >= F.lit(low))).select(*identity)
        first = first.join(earlier, [first[c].eqNullSafe(earlier[c]) for c in identity], "left_anti")
    first.write.mode("append").partitionBy("topic", "run_date").parquet(f"{root}/published")

    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar day
    stored = F.lit(last["seq"]).cast("bigint")
    days_run = days.select("run_date", "n_rows", F.greatest(F.max("high").over(so_far), stored).alias("start_seq"), "high")
    out = spark.read.schema(published).parquet(f"{root}/published").select("run_date", "seq").join(F.broadcast(days_run.select("run_date", "start_seq")), "run_date")
    counts = out.groupBy("run_date").agg(F.count("*").alias("n_published"), F.count_if(F.col("seq") <= F.col("start_seq")).alias("n_late"))
    ledger = days_run.join(counts, "run_date", "left").select(
        "run_date", "start_seq", F.greatest("start_seq", "high").alias("end_seq"), "n_rows",
        F.coalesce("n_published", F.lit(0)).alias("n_published"), F.coalesce("n_late", F.lit(0)).alias("n_late"))
    ledger.coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    days.unpersist()


def daily_capture_runs(spark: SparkSession, root: str) -> DataFrame:
    """The activity feed published day by day, and the ledger of the runs."""
    path = table_path(root, "change_events")
    kept = state_dir(spark, "daily_capture", path)
    run_capture(read_change_feed(spark, path, ACTIVITY), kept)
    return read_ledger(spark, kept)
