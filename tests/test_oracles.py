"""Every job with a DuckDB statement of its result gives exactly those rows,
at sf0.01, with the Spark session in a zone that has a daylight-saving gap."""

import pytest

from oracle import compare, data_dir, duck
from tidemark.plans import activity, capture, feeds, repairs, replicas, runs, streams, topics, writes
from tidemark.plans.oracles import oracle_queries

JOBS = {
    "flagship_event_type_summary": replicas.flagship_event_type_summary,
    "bootstrap_activity_replica": capture.bootstrap_activity_replica,
    "upsert_changes_into_table": capture.upsert_changes_into_table,
    "apply_changes": feeds.apply_changes_job,
    "point_in_time_table": feeds.point_in_time_table,
    "net_changes_between": feeds.net_changes_between,
    "scd2_history": feeds.scd2_history,
    "drop_redelivered": feeds.drop_redelivered_job,
    "capture_offsets": feeds.capture_offsets_job,
    "changes_per_hour": feeds.changes_per_hour,
    "redelivery_stats": feeds.redelivery_stats,
    "key_change_lineage": feeds.key_change_lineage,
    "update_column_changes": feeds.update_column_changes,
    "reconcile_feed_with_export": feeds.reconcile_feed_with_export,
    "snapshot_then_changes": feeds.snapshot_then_changes_job,
    "events_by_type_hourly": activity.events_by_type_hourly,
    "user_sessions": activity.user_sessions,
    "conversion_funnel_daily": activity.conversion_funnel_daily,
    "product_funnel": activity.product_funnel,
    "top_products_by_purchases": activity.top_products_by_purchases,
    "revenue_by_category_daily": activity.revenue_by_category_daily,
    "top_users_by_events": activity.top_users_by_events,
    "burst_users": activity.burst_users,
    "sliding_activity_counts": activity.sliding_activity_counts,
    "stale_product_references": activity.stale_product_references,
    "price_drift_vs_catalog": activity.price_drift_vs_catalog,
    "sample_activity": activity.sample_activity,
    "heavy_hitter_products_approx": activity.heavy_hitter_products,
    "epoch_ms_conversion": activity.epoch_ms_conversion,
    "read_source_table": activity.read_source_table,
    "conform_rows": writes.conform_rows,
    "split_violations": writes.split_violations_job,
    "attach_product": writes.attach_product_job,
    "assign_ids": writes.assign_ids_job,
    "truncate_to_second": writes.truncate_to_second,
    "incoming_duplicate_requests": writes.incoming_duplicate_requests,
    "late_incoming_events": writes.late_incoming_events,
    "validate_catalog": writes.validate_catalog,
    "key_conflicts": writes.key_conflicts_job,
    "activity_write_batch": writes.activity_write_batch,
    "append_activity_rows": writes.append_activity_rows,
    "diff_capture_exports": capture.diff_capture_exports,
    "capture_new_rows_since": capture.capture_new_rows_since,
    "to_change_events": capture.to_change_events_job,
    "route_topics": capture.route_topics_job,
    "add_tombstones": capture.add_tombstones_job,
    "order_for_delivery": capture.order_for_delivery_job,
    "write_topic_folders": capture.write_topic_folders,
    "read_topic_records": topics.read_topic_records,
    "filter_captured": topics.filter_captured_records,
    "decode_records": topics.decode_records_job,
    "rejected_topic_records": topics.rejected_records_job,
    "topic_partition_offsets": topics.topic_partition_offsets,
    "valid_write_candidates": writes.valid_candidates_job,
    "replicate_topics_batch": topics.replicate_topics_batch,
    "topics_table_as_of": topics.topics_table_as_of,
    "cross_shard_union_replica": topics.cross_shard_union_replica,
    "live_rows_per_day": topics.live_rows_per_day,
    "missing_tombstones": topics.missing_tombstones,
    "out_of_order_records": topics.out_of_order_records,
    "compact_topics": topics.compact_topics,
    "schema_as_of": topics.schema_as_of_job,
    "schema_conformance_check": topics.schema_conformance_check,
    "replica_vs_export_drift": topics.replica_vs_export_drift,
    "doubtful_replica_rows": topics.doubtful_replica_rows,
    "repair_replicas_from_export": repairs.repair_replicas_from_export,
    "erase_users_from_topics": repairs.erase_users_from_topics,
    "roll_back_changes_between": repairs.roll_back_changes_between,
    "restated_daily_sales": repairs.restated_daily_sales,
    "daily_capture_runs": runs.daily_capture_runs,
    "capture_gap_report": feeds.capture_gap_report,
    "replicate_activity_stream": streams.replicate_activity_stream,
    "replicate_topics_stream": streams.replicate_topics_stream,
    "streaming_capture_offsets": streams.streaming_capture_offsets,
    "streaming_decode_quarantine": streams.streaming_decode_quarantine,
    "streaming_changes_per_window": streams.streaming_changes_per_window,
    "activity_write_stream": streams.activity_write_stream,
    "daily_sales_stream": streams.daily_sales_stream,
    "attribute_purchases_stream": streams.attribute_purchases_stream,
    "open_cart_items": activity.open_cart_items,
    "weekly_retention_cohorts": activity.weekly_retention_cohorts,
}

SQL = oracle_queries()


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL))
def test_job_matches_oracle(spark, con, name):
    ok, msg = compare(JOBS[name](spark, data_dir("sf0.01")), con, SQL[name])
    assert ok, msg


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)
