"""Consuming jobs over the activity table's exported feed.

The export ``activity_log`` is the table at a known log position (the cut);
the feed ``change_events`` holds the changes after it (plus older ones that
are ignored).  Replaying the feed onto the export yields the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import to_cents
from tidemark.operators.changes import snapshot_then_changes
from tidemark.operators.replay import apply_changes, merge_into
from tidemark.sources.tables import read_change_feed, read_snapshot, table_path
from tidemark.spec import ACTIVITY, TableSpec, position

# Position of the activity export: the start of binlog file 61.
EXPORT_CUT = position(61)


def bootstrap_replica(snapshot: DataFrame, feed: DataFrame, cut_seq: int, spec: TableSpec = ACTIVITY) -> DataFrame:
    """Current table from an export taken at ``cut_seq`` plus the feed.

    Every log change after the cut outranks the export's row of the same
    key, so only keys the feed touches need replaying: their winners replace
    the export rows, and the rest of the export passes through untouched.
    The export is joined only against the touched keys, which adaptive
    execution broadcasts when they are few.
    """
    later = feed.where(F.col("seq") > F.lit(cut_seq))
    return merge_into(snapshot.select(*spec.names), later, spec)


def bootstrap_replica_by_replay(snapshot: DataFrame, feed: DataFrame, cut_seq: int,
                                spec: TableSpec = ACTIVITY) -> DataFrame:
    """The same table by the literal rule: the export as ``r`` changes at the
    cut, unioned with the later changes, replayed in full."""
    return apply_changes(snapshot_then_changes(snapshot, feed, spec, cut_seq), spec)


def event_type_summary(table: DataFrame) -> DataFrame:
    """Events, distinct users and listed price in integer cents per event
    type (exact text)."""
    return table.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("user_id").alias("n_users"),
        F.sum(to_cents("product_price")).cast("bigint").alias("price_cents"),
    )


def load_export_and_feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    snapshot = read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)
    feed = read_change_feed(spark, table_path(root, "change_events"), ACTIVITY)
    return snapshot, feed


def flagship_event_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """After replaying the feed onto the export, count events, distinct users
    and listed price in cents per event type."""
    snapshot, feed = load_export_and_feed(spark, root)
    return event_type_summary(bootstrap_replica(snapshot, feed, EXPORT_CUT))
