"""Stream jobs over the stored tables.

Each reads its table as a stream of files, works through what is there, and
stops; run again with the same folders, it goes on with the files added since.
Here every call takes new folders below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.replicas import EXPORT_CUT
from tidemark.plans.writes import table_max_id
from tidemark.session import run_dir
from tidemark.sources.replica import replica_table
from tidemark.sources.tables import read_products, read_snapshot, table_path
from tidemark.spec import ACTIVITY
from tidemark.streaming import aggregates, attribution, replicate, sales, writes

#: Files of one micro-batch at most.
FILES_AT_ONCE = 1_000


def _source(root: str, name: str) -> str:
    """Pattern that matches a stored table alone.  A file source takes a folder or
    a pattern, but no single file, which a small table may be."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return replicate.read_feed_stream(spark, _source(root, "change_events"), ACTIVITY, FILES_AT_ONCE)


def _export(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)


def replicate_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """The activity table kept current from its change feed."""
    work = run_dir(spark, "replicate_activity_stream")
    replicate.replicate_feed(_feed(spark, root), f"{work}/replica", f"{work}/checkpoint", EXPORT_CUT)
    return replica_table(_export(spark, root), f"{work}/replica", EXPORT_CUT)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return replicate.read_records_stream(spark, _source(root, "topic_records"), FILES_AT_ONCE)


def replicate_topics_stream(spark: SparkSession, root: str) -> DataFrame:
    """The shop tables kept current from their topics."""
    work = run_dir(spark, "replicate_topics_stream")
    replicate.replicate_topics(_records(spark, root), "shop_.*", r".*\.user_activity_log", f"{work}/out", f"{work}/checkpoint")
    return replicate.read_replicas(spark, f"{work}/out").select("db", "table", *ACTIVITY.names, "session_id")


def streaming_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Topic records decoded or set aside as they arrive."""
    work = run_dir(spark, "decode_quarantine")
    replicate.decode_stream(_records(spark, root), f"{work}/out", f"{work}/checkpoint")
    return replicate.read_decoded(spark, f"{work}/out").select("topic", "partition", "offset", "status", "op", "seq")


def streaming_capture_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Resume point and change counts per table."""
    work = run_dir(spark, "capture_offsets_stream")
    aggregates.capture_offsets_stream(_feed(spark, root), f"{work}/out", f"{work}/checkpoint")
    return aggregates.read_capture_offsets(spark, f"{work}/out")


def streaming_changes_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Changes per ten minutes of capture time and op."""
    work = run_dir(spark, "changes_per_window")
    aggregates.changes_per_window_stream(_feed(spark, root), f"{work}/out", f"{work}/checkpoint")
    return aggregates.read_window_counts(spark, f"{work}/out")


def streaming_sessionization(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of inserted activity, those still open when the feed ends included."""
    work = run_dir(spark, "sessions_stream")
    aggregates.sessions_stream(_feed(spark, root), f"{work}/out", f"{work}/checkpoint")
    return aggregates.read_sessions(spark, f"{work}/out")


def streaming_drop_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """The feed without the copies that redelivery left."""
    work, feed = run_dir(spark, "drop_redelivered_stream"), _feed(spark, root)
    aggregates.drop_redelivered_stream(feed, f"{work}/out", f"{work}/checkpoint")
    return aggregates.read_distinct(spark, f"{work}/out", feed).drop("day")


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per day and product, corrected as changes arrive."""
    work = run_dir(spark, "daily_sales_stream")
    sales.daily_sales_stream(_feed(spark, root), _export(spark, root), EXPORT_CUT, f"{work}/out", f"{work}/checkpoint")
    return sales.read_daily_sales(spark, f"{work}/out")


def attribute_purchases_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the product view that led to it."""
    work = run_dir(spark, "attribute_purchases_stream")
    attribution.attribute_purchases(_feed(spark, root), f"{work}/out", f"{work}/checkpoint")
    return attribution.read_attributions(spark, f"{work}/out")


def activity_write_stream(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the write job appends to the activity table."""
    work = run_dir(spark, "activity_write_stream")
    writes.write_stream(spark, _source(root, "incoming_activity"), read_products(spark, table_path(root, "products")), table_max_id(_export(spark, root)),
                        f"{work}/activity", f"{work}/quarantine", f"{work}/checkpoint", max_files_per_trigger=FILES_AT_ONCE)
    return writes.read_appended(spark, f"{work}/activity").drop("batch")
