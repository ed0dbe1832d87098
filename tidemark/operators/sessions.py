"""Per-user time windows that stay balanced when one user is very hot.

A window partitioned by user alone sends all of one user's rows to one task;
a bot account with a tenth or a third of all traffic would then dominate the
job.  These operators partition by (user, time bucket) instead and carry the
little state that crosses a bucket boundary through a small per-bucket
summary table, so a hot user's rows spread over as many tasks as it has
buckets and the answer stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import to_epoch_ms


def sessionize(rows: DataFrame, user: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
               measures: dict | None = None) -> DataFrame:
    """Split each user's rows into sessions: a new session starts at a row
    more than ``gap_seconds`` (strictly) after the user's previous row; rows
    with equal times share a session.

    Returns one row per session: ``user``, ``session_start``, ``session_end``,
    ``n_events`` and one column per entry of ``measures`` (name -> aggregate
    column expression).
    """
    gap_ms = gap_seconds * 1000
    bucket_ms = bucket_seconds * 1000
    base = rows.select("*", to_epoch_ms(F.col(ts)).alias("_ms"))
    base = base.withColumn("_b", F.floor(F.col("_ms") / F.lit(bucket_ms)).cast("bigint"))

    # Last time of the user's previous non-empty bucket, per bucket.
    per_bucket = base.groupBy(user, "_b").agg(F.max("_ms").alias("_last_ms"))
    by_bucket = Window.partitionBy(user).orderBy("_b")
    carry = per_bucket.select(user, "_b", F.lag("_last_ms").over(by_bucket).alias("_prev_bucket_ms"))

    in_bucket = Window.partitionBy(user, "_b").orderBy("_ms")
    flagged = base.join(carry, [user, "_b"]).withColumn(
        "_prev_ms", F.coalesce(F.lag("_ms").over(in_bucket), F.col("_prev_bucket_ms"))
    )
    flagged = flagged.withColumn(
        "_start_ms",
        F.when(F.col("_prev_ms").isNull() | (F.col("_ms") - F.col("_prev_ms") > F.lit(gap_ms)), F.col("_ms")),
    )
    # Latest session start at or before each row within its bucket (the range
    # frame includes rows with the same time), else the latest start of an
    # earlier bucket.
    flagged = flagged.withColumn("_open_ms", F.max("_start_ms").over(in_bucket))
    bucket_starts = flagged.groupBy(user, "_b").agg(F.max("_start_ms").alias("_bucket_start_ms"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    start_carry = bucket_starts.select(
        user, "_b", F.max("_bucket_start_ms").over(earlier).alias("_carry_start_ms")
    )
    assigned = flagged.join(start_carry, [user, "_b"]).withColumn(
        "_session_ms", F.coalesce(F.col("_open_ms"), F.col("_carry_start_ms"))
    )
    aggs = [
        F.min(F.col(ts)).alias("session_start"),
        F.max(F.col(ts)).alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
    ]
    aggs += [expr.alias(name) for name, expr in (measures or {}).items()]
    return assigned.groupBy(user, "_session_ms").agg(*aggs).drop("_session_ms")


def merge_sessions(parts: DataFrame, user: str, gap_seconds: int, sums: list[str]) -> DataFrame:
    """Join sessions found in separate parts of the data: those of one user that
    overlap or lie within ``gap_seconds`` become one, and its ``sums`` add up."""
    by_start = Window.partitionBy(user).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = ended.isNull() | (to_epoch_ms(F.col("session_start")) - to_epoch_ms(ended) > gap_seconds * 1000)
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_n", F.sum("_starts").over(by_start))
    return numbered.groupBy(user, "_n").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                            *[F.sum(c).alias(c) for c in sums]).drop("_n")


def max_in_window(rows: DataFrame, user: str, ts: str, width_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """For each user, the largest number of its rows in any window
    ``[t, t + width_seconds]`` that starts at one of its row times ``t``, and
    each window's count.

    Rows are partitioned by (user, bucket).  A window starting in bucket ``h``
    can reach into bucket ``h + 1``, so each row within ``width_seconds`` of
    its bucket start is also copied into the previous bucket as a halo row:
    counted there, but never a window start.  Returns ``(user, t, n)`` for
    every distinct window start.
    """
    if width_seconds >= bucket_seconds:
        raise ValueError("the window must be shorter than the bucket, so it reaches at most one next bucket")
    bucket_s = bucket_seconds
    base = rows.select(user, (to_epoch_ms(F.col(ts)) / F.lit(1000)).cast("bigint").alias("_s"))
    base = base.withColumn("_b", F.floor(F.col("_s") / F.lit(bucket_s)).cast("bigint"))
    near_start = (F.col("_s") - F.col("_b") * F.lit(bucket_s)) < F.lit(width_seconds)
    spread = base.select(
        user, "_s",
        F.explode(
            F.when(near_start, F.array(F.struct(F.col("_b").alias("b"), F.lit(False).alias("halo")),
                                       F.struct((F.col("_b") - 1).alias("b"), F.lit(True).alias("halo"))))
            .otherwise(F.array(F.struct(F.col("_b").alias("b"), F.lit(False).alias("halo"))))
        ).alias("_p"),
    ).select(user, "_s", F.col("_p.b").alias("_b"), F.col("_p.halo").alias("_halo"))
    w = Window.partitionBy(user, "_b").orderBy("_s").rangeBetween(0, width_seconds)
    counted = spread.withColumn("n", F.count(F.lit(1)).over(w)).where(~F.col("_halo"))
    return counted.groupBy(user, "_s").agg(F.max("n").alias("n")).withColumnRenamed("_s", "start_s")
