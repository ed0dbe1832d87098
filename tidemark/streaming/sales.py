"""Daily sales kept current from the change stream.

A replica remembers the newest change of each row.  The rows that a micro-batch
touches are counted as they were before and as they are after: the difference
corrects the totals, whatever order changes arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import to_cents
from tidemark.operators.changes import with_key
from tidemark.operators.replay import latest_changes, merge_into
from tidemark.operators.tables import within_keys
from tidemark.sources.batches import append_batch, read_batches
from tidemark.sources.replica import add_changes, stored_changes
from tidemark.spec import ACTIVITY
from tidemark.streaming.replicate import run_stream

CORRECTIONS = "day date, product_id bigint, n_purchases bigint, revenue_cents bigint"


def _sales(rows: DataFrame, sign: int) -> DataFrame:
    """Purchases and revenue per day and product, times ``sign``."""
    return rows.where(F.col("event_type") == "purchase").groupBy(F.col("timestamp").cast("date").alias("day"), "product_id").agg(
        (F.count(F.lit(1)) * sign).alias("n_purchases"), (F.sum(to_cents("product_price")) * sign).alias("revenue_cents"))


def _summed(corrections: DataFrame) -> DataFrame:
    return corrections.groupBy("day", "product_id").agg(F.sum("n_purchases").alias("n_purchases"), F.sum("revenue_cents").alias("revenue_cents"))


def daily_sales_stream(changes: DataFrame, export: DataFrame, cut: int, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the totals from ``export`` (taken at ``cut``), then follow the change
    stream.  Each micro-batch stores its corrections once."""
    spark, totals, replica = changes.sparkSession, f"{out_dir}/totals", f"{out_dir}/changes"
    if read_batches(spark, totals, CORRECTIONS).where("batch >= 0").isEmpty():
        append_batch(_sales(export, 1), totals, -1)

    def correct(batch: DataFrame, batch_id: int) -> None:
        later = latest_changes(with_key(batch.where(F.col("seq") > F.lit(cut)), ACTIVITY), ACTIVITY, scope=()).persist()
        keys = later.select("key_id")
        before = stored_changes(spark, replica).where(F.col("batch") < batch_id).drop("batch").join(keys, "key_id", "left_semi")
        exported = within_keys(export, keys.withColumnRenamed("key_id", "id"), ACTIVITY).join(keys, export["id"] == keys["key_id"], "left_semi")
        was, now = merge_into(exported, before, ACTIVITY), merge_into(exported, before.unionByName(later), ACTIVITY)
        append_batch(_summed(_sales(was, -1).unionByName(_sales(now, 1))), totals, batch_id)
        add_changes(later, replica, batch_id, cut)
        later.unpersist()

    return run_stream(changes.writeStream.foreachBatch(correct), checkpoint, available_now)


def read_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The corrected totals: days and products with a purchase left."""
    return _summed(read_batches(spark, f"{out_dir}/totals", CORRECTIONS)).where("n_purchases > 0")
