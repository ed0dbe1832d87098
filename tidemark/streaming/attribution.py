"""Purchases linked to the views that led to them, while the change feed streams in.

Each micro-batch stores its inserts by day of activity, and links again the purchases
that its rows can affect: those of the same user and product up to seven days later.
The last link of a purchase counts, so late views, repeated changes and rows that
turn out to be renamed keys all correct what was stored before.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordered import max_before_in_group
from tidemark.session import read_if_written
from tidemark.sources.batches import append_batch, read_batches, read_days
from tidemark.streaming.aggregates import NO_DAY
from tidemark.streaming.replicate import run_stream

ACTIVITIES = T.StructType([T.StructField(n, t) for n, t in (
    ("id", T.LongType()), ("user_id", T.LongType()), ("product_id", T.LongType()), ("ts", T.TimestampNTZType()), ("buys", T.BooleanType()),
    ("seq", T.LongType()), ("batch", T.LongType()), ("day", T.DateType()))])
LINKS = "purchase_id bigint, user_id bigint, product_id bigint, purchased_at timestamp_ntz, view_id bigint, viewed_at timestamp_ntz, gone boolean"


def _within(rows: DataFrame, of: DataFrame) -> DataFrame:
    """Rows whose log position lies in the range of those of ``of``: a filter that
    reaches the scan."""
    low, high = of.agg(F.min("seq"), F.max("seq")).first()
    return rows.where(F.lit(False) if low is None else F.col("seq").between(F.lit(low), F.lit(high)))


def link_purchases(activities: DataFrame, within: timedelta) -> DataFrame:
    """Each purchase with the last view of the same user and product at most
    ``within`` before it; of equal times the highest id."""
    view = F.when(~F.col("buys") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("ts").isNotNull(), F.struct("ts", "id"))
    linked = max_before_in_group(activities.withColumn("_view", view), ["user_id", "product_id"], ["ts", "buys", "id"], "_view", "_led")
    near = F.col("_led.ts") >= F.col("ts") - F.lit(within)
    return linked.where("buys").select(F.col("id").alias("purchase_id"), "user_id", "product_id", F.col("ts").alias("purchased_at"),
                                       F.when(near, F.col("_led.id")).alias("view_id"), F.when(near, F.col("_led.ts")).alias("viewed_at"), "day")


def attribute_purchases(changes: DataFrame, out_dir: str, checkpoint: str, days: int = 7, available_now: bool = True) -> None:
    """Follow the change stream; ``read_attributions`` gives the links so far.

    An insert whose log position a delete shares renames a row and is no activity.
    The two can arrive in different micro-batches, in either order.
    """
    spark, inserts, deletes = changes.sparkSession, f"{out_dir}/inserts", f"{out_dir}/deletes"

    def stored(names: list[str] | None = None) -> DataFrame:
        if names is not None:
            return read_days(spark, inserts, ACTIVITIES, names)
        rows = read_if_written(lambda: spark.read.schema(ACTIVITIES).parquet(inserts))
        return spark.createDataFrame([], ACTIVITIES) if rows is None else rows

    def link(batch: DataFrame, batch_id: int) -> None:
        kind = F.col("after_event_type")
        own = batch.where((F.col("op") == "c") & kind.isin("view", "purchase")).select(
            F.col("after_id").alias("id"), F.col("after_user_id").alias("user_id"), F.col("after_product_id").alias("product_id"), F.col("after_timestamp").alias("ts"),
            (kind == "purchase").alias("buys"), "seq", F.lit(batch_id).cast("bigint").alias("batch"), F.col("after_timestamp").cast("date").alias("day")).distinct().persist()
        own_days = {r["day"] for r in own.select("day").distinct().collect()}
        there = stored([NO_DAY if d is None else str(d) for d in own_days]).where(F.col("batch") == batch_id)
        (own if there.isEmpty() else own.exceptAll(there)).write.mode("append").partitionBy("day").parquet(inserts)
        gone = batch.where("op = 'd'").select("seq").distinct().persist()
        append_batch(gone, deletes, batch_id)

        so_far = F.col("batch") <= batch_id
        renamed = _within(stored().where(so_far), gone).join(gone, "seq", "left_semi")
        touched = own.unionByName(renamed).select("id", "user_id", "product_id", "buys", "seq", "day").persist()
        found = {r["day"] for r in touched.select("day").distinct().collect()}
        reach = lambda first: {d + timedelta(days=k) for d in found if d is not None for k in range(first, days + 1)}
        near = stored([*map(str, sorted(reach(-days))), *[NO_DAY] * (None in found)]).where(so_far).drop("batch").distinct()
        pairs = touched.select(F.col("user_id").alias("_u"), F.col("product_id").alias("_p")).distinct()
        near = near.join(pairs, near["user_id"].eqNullSafe(pairs["_u"]) & near["product_id"].eqNullSafe(pairs["_p"]), "left_semi").persist()
        renames = _within(read_batches(spark, deletes, "seq bigint").where(so_far), near).select("seq")
        links = link_purchases(near.join(renames, "seq", "left_anti"), timedelta(days=days))
        links = links.where(F.col("day").isNull() | F.col("day").isin([date.fromisoformat(str(d)) for d in reach(0)])).drop("day").withColumn("gone", F.lit(False))
        no_purchase = touched.where("buys").join(renames, "seq", "left_semi").select(F.col("id").alias("purchase_id")).distinct()
        append_batch(links.unionByName(no_purchase.withColumn("gone", F.lit(True)), allowMissingColumns=True), f"{out_dir}/links", batch_id)
        for kept in (own, gone, touched, near):
            kept.unpersist()

    run_stream(changes.writeStream.foreachBatch(link), checkpoint, available_now)


def read_attributions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per purchase so far, with the view that led to it if there is one."""
    links = read_batches(spark, f"{out_dir}/links", LINKS)
    columns = [c for c in links.columns if c not in ("batch", "purchase_id")]
    last = links.groupBy("purchase_id").agg(F.max_by(F.struct(*columns), "batch").alias("_l"))
    return last.select("purchase_id", "_l.*").where("not gone").drop("gone")
