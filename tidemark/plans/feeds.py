"""Jobs over the exported typed change feed of the activity table.

The feed arrives in capture order, not log order, with runs of redelivered
copies and a few late captures.  Every job here is order-free: it either
reduces per key by log position or counts distinct change identities, so
neither the delivery order nor the repeats change its answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import from_epoch_ms, to_epoch_ms
from tidemark.operators.changes import drop_redelivered, key_names, rows_as_changes, with_key
from tidemark.operators.ordered import max_before_in_group
from tidemark.operators.replay import apply_changes, latest_changes, net_changes, version_history
from tidemark.plans.replicas import EXPORT_CUT
from tidemark.session import read_if_written, run_dir, state_dir
from tidemark.sources.tables import read_change_feed, read_snapshot, table_path
from tidemark.spec import ACTIVITY, position


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_change_feed(spark, table_path(root, "change_events"), ACTIVITY)


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)


def _image_cols(side: str) -> list[str]:
    return [f"{side}_{n}" for n in ACTIVITY.names]


def apply_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """The table rebuilt from the feed alone."""
    return apply_changes(_feed(spark, root), ACTIVITY)


def point_in_time_table(spark: SparkSession, root: str, up_to_seq: int = position(71)) -> DataFrame:
    """The table as it stood at log position ``up_to_seq``."""
    return apply_changes(_feed(spark, root), ACTIVITY, up_to_seq=up_to_seq)


def net_changes_between(spark: SparkSession, root: str, from_seq: int = position(61),
                        to_seq: int = position(71)) -> DataFrame:
    """One net change per key for the changes in ``[from_seq, to_seq)``."""
    net = net_changes(drop_redelivered(_feed(spark, root), ACTIVITY), ACTIVITY, from_seq, to_seq)
    return net.select(F.col("key_id").alias("id"), "op", *_image_cols("before"), *_image_cols("after"))


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history: every inserted or updated image with the log range
    in which it was current, written as a table (partitioned by whether the
    version is current) and read back."""
    hist = version_history(drop_redelivered(_feed(spark, root), ACTIVITY), ACTIVITY)
    path = run_dir(spark, "scd2_history") + "/history"
    hist.write.mode("errorifexists").partitionBy("is_current").parquet(path)
    return spark.read.schema(hist.schema).parquet(path).select(*hist.columns)


def drop_redelivered_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed with redelivered copies removed."""
    d = drop_redelivered(_feed(spark, root), ACTIVITY)
    return d.select("key_id", "seq", "op", "ts_ms", *_image_cols("before"), *_image_cols("after"))


def capture_offsets(feed: DataFrame) -> DataFrame:
    """Per table: the highest position delivered, distinct changes per op and
    rows delivered including repeats.  Copies are counted once by first
    collapsing them per change identity, which also combines map-side."""
    keyed = with_key(feed, ACTIVITY)
    ident = keyed.groupBy("db", "table", *key_names(ACTIVITY), "seq", "op").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return ident.groupBy("db", "table").agg(
        F.max("seq").alias("max_seq"),
        *[F.count_if(F.col("op") == o).alias(f"n_{o}") for o in ("r", "c", "u", "d")],
        F.sum("_copies").cast("bigint").alias("n_delivered"),
    )


def store_offsets(offsets: DataFrame, path: str) -> DataFrame:
    """Add this run's offsets to ``path``, where the next run reads them; returns them."""
    own = f"{path}/run={uuid.uuid4().hex}"
    offsets.coalesce(1).write.parquet(own)
    return offsets.sparkSession.read.schema(offsets.schema).parquet(own)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per table the highest position that any run stored in ``path``; no rows before the first."""
    schema = "db string, table string, max_seq bigint"
    stored = read_if_written(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if stored is None else stored.groupBy("db", "table").agg(F.max("max_seq").alias("max_seq"))


def changes_after(feed: DataFrame, offsets: DataFrame) -> DataFrame:
    """The changes of each table past its stored highest position, for a
    batch run that resumes where the last one stopped.  Tables without stored
    offsets are read in full."""
    stored = offsets.select(F.col("db").alias("_o_db"), F.col("table").alias("_o_table"), F.col("max_seq").alias("_o_seq"))
    cond = (F.col("db") == F.col("_o_db")) & (F.col("table") == F.col("_o_table"))
    j = feed.join(stored, cond, "left")
    return j.where(F.col("_o_seq").isNull() | (F.col("seq") > F.col("_o_seq"))).drop("_o_db", "_o_table", "_o_seq")


def capture_offsets_job(spark: SparkSession, root: str) -> DataFrame:
    """Resume point and change counts of each captured table, stored for the
    next run."""
    path = state_dir(spark, "capture_offsets", table_path(root, "change_events"))
    return store_offsets(capture_offsets(_feed(spark, root)), path)


def changes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes per hour of capture time (UTC) and op."""
    d = drop_redelivered(_feed(spark, root), ACTIVITY)
    hour_ms = F.floor(F.col("ts_ms") / F.lit(3_600_000)).cast("bigint") * F.lit(3_600_000)
    per = d.groupBy(hour_ms.alias("_h"), "op").agg(F.count(F.lit(1)).alias("n_changes"))
    return per.select(F.timestamp_millis("_h").alias("hour"), "op", "n_changes")


def capture_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per UTC day of the delay between an insert's row
    time and its capture."""
    d = drop_redelivered(_feed(spark, root).where(F.col("op") == "c"), ACTIVITY)
    lag = (F.col("ts_ms") - to_epoch_ms("after_timestamp")).alias("lag_ms")
    day = F.to_date(from_epoch_ms("ts_ms")).alias("day")
    q = F.percentile_approx(F.col("lag_ms"), [0.5, 0.95, 0.99], accuracy)
    per = d.select(day, lag).groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("day", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in
                                    enumerate(("p50", "p95", "p99"))])


def redelivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered, distinct changes, extra copies and the most copies of
    one change per binlog file."""
    keyed = with_key(_feed(spark, root), ACTIVITY)
    ident = keyed.groupBy("source_file", "key_id", "seq", "op").agg(F.count(F.lit(1)).alias("_c"))
    return ident.groupBy(F.col("source_file").alias("file")).agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_changes"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("n_extra"),
        F.max("_c").cast("bigint").alias("max_copies"),
    )


def key_change_edges(feed: DataFrame) -> DataFrame:
    """Primary-key changes as edges ``src -> dst``: a delete of ``src`` and a
    create of ``dst`` at the same position."""
    d = drop_redelivered(feed, ACTIVITY)
    deletes = d.where(F.col("op") == "d").select("db", "table", "seq", F.col("before_id").alias("src"))
    creates = d.where(F.col("op") == "c").select("db", "table", "seq", F.col("after_id").alias("dst"))
    return deletes.join(creates, ["db", "table", "seq"]).select("src", "dst").distinct()


def follow_chains(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow key-change chains to their ends by pointer doubling.

    Each round joins every pointer with the pointer at its end, doubling the
    hops covered, so a chain of length L needs about log2(L) rounds; each
    round is one shuffle join.  Keys are never reused, so chains end.  The
    lineage is cut in each round by checkpointing.
    """
    origins = edges.join(edges.select(F.col("dst").alias("src")), "src", "left_anti")
    ptr = edges.select("src", "dst", F.lit(1).alias("hops"))
    for i in range(max_rounds):
        nxt = ptr.select(F.col("src").alias("dst"), F.col("dst").alias("_next"), F.col("hops").alias("_h"))
        step = ptr.join(nxt, "dst", "left")
        advanced = step.select(
            "src",
            F.coalesce("_next", "dst").alias("dst"),
            (F.col("hops") + F.coalesce("_h", F.lit(0))).alias("hops"),
            F.col("_next").isNotNull().alias("_moved"),
        )
        advanced = advanced.checkpoint()
        moved = advanced.where("_moved").limit(1).count()
        ptr = advanced.drop("_moved")
        if not moved:
            break
    else:
        raise RuntimeError(f"key changes still lead on after {max_rounds} doublings; the feed reuses keys in a circle")
    return origins.select("src").join(ptr, "src").select(
        F.col("src").alias("origin_id"), F.col("dst").alias("final_id"), F.col("hops").cast("int")
    )


def key_change_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each original id that was re-keyed, the id its row carries last, and
    the number of key changes in between."""
    return follow_chains(key_change_edges(_feed(spark, root)))


UPDATABLE = ["user_id", "product_id", "product_name", "product_price", "event_type", "timestamp"]


def update_column_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates per binlog file and column that actually changed the column."""
    d = drop_redelivered(_feed(spark, root).where(F.col("op") == "u"), ACTIVITY)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}")), F.lit(c)) for c in UPDATABLE
    ]))
    per = d.select("source_file", F.explode(changed).alias("column"))
    return per.groupBy(F.col("source_file").alias("file"), "column").agg(F.count(F.lit(1)).alias("n_updates"))


def reconcile_feed_with_export(spark: SparkSession, root: str, cut: int = EXPORT_CUT) -> DataFrame:
    """Where the feed's state at the export's position disagrees with the
    export: ``missing``, ``unexpected`` or ``differs`` per id."""
    winners = latest_changes(_feed(spark, root), ACTIVITY, scope=(), up_to_seq=cut)
    expected = winners.select(
        F.col("key_id").alias("id"), (F.col("op") != "d").alias("_live"),
        F.struct(*[F.col(f"after_{n}").alias(n) for n in ACTIVITY.names]).alias("_exp"),
    )
    exported = _activity(spark, root).select("id", F.struct(*ACTIVITY.names).alias("_got"))
    j = expected.join(exported, "id", "left")
    issue = (
        F.when(F.col("_live") & F.col("_got").isNull(), F.lit("missing"))
        .when(~F.col("_live") & F.col("_got").isNotNull(), F.lit("unexpected"))
        .when(F.col("_live") & ~F.col("_exp").eqNullSafe(F.col("_got")), F.lit("differs"))
    )
    return j.select("id", issue.alias("issue")).where(F.col("issue").isNotNull())


def snapshot_then_changes_job(spark: SparkSession, root: str, cut: int = EXPORT_CUT) -> DataFrame:
    """The export as reads at the cut, then every later change."""
    reads = rows_as_changes(_activity(spark, root), ACTIVITY, "r", cut)
    later = _feed(spark, root).where(F.col("seq") > F.lit(cut))
    cols = ["op", "seq", *_image_cols("before"), *_image_cols("after")]
    both = reads.select(*cols).unionByName(later.select(*cols))
    return both.select(
        F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id")).alias("id"), *cols
    )


def capture_gaps(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Runs of logged row events that never reached the feed, per table and log
    file, with the delivered positions right before and after each run."""
    seen = feed.select(F.col("source_db").alias("db"), F.col("source_table").alias("table"), F.col("source_file").alias("log_name"), F.col("source_pos").alias("pos")).distinct()
    events = log.join(seen.select("db", "table").distinct(), ["db", "table"], "left_semi").select("db", "table", "log_name", "pos")
    marked = events.join(seen.withColumn("_there", F.lit(True)), ["db", "table", "log_name", "pos"], "left")
    # Every event learns the last delivered position before it: the lost events that share one are a gap, and the delivered event that shares it ends the gap.
    file, lost = ["db", "table", "log_name"], F.col("_there").isNull()
    placed = max_before_in_group(marked.withColumn("_at", F.when(~lost, F.col("pos"))), file, ["pos"], "_at", "stop_pos")
    return placed.groupBy(*file, "stop_pos").agg(
        F.min(F.when(lost, F.col("pos"))).alias("first_lost_pos"), F.max(F.when(lost, F.col("pos"))).alias("last_lost_pos"),
        F.count_if(lost).alias("n_lost"), F.max("_at").alias("resume_pos")).where("n_lost > 0").select(
        *file, "first_lost_pos", "last_lost_pos", "n_lost", "stop_pos", "resume_pos")


def capture_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of the source's log that the change feed lost."""
    return capture_gaps(spark.read.parquet(table_path(root, "change_events")), spark.read.parquet(table_path(root, "binlog_events")))
