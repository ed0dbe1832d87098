"""Stream jobs on small built feeds split into files, with stops and restarts."""

import datetime as dt
import glob
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import snapshot_then_changes
from tidemark.operators.replay import apply_changes
from tidemark.operators.sessions import sessionize
from tidemark.plans.feeds import capture_gaps
from tidemark.sources.batches import read_batches
from tidemark.sources.replica import replica_table
from tidemark.sources.tables import as_feed
from tidemark.spec import ACTIVITY, INCOMING_SCHEMA, PRODUCTS_SCHEMA, TOPIC_RECORD_SCHEMA, stored_feed_schema
from tidemark.streaming import aggregates, attribution, replicate, sales, writes

T0 = dt.datetime(2024, 2, 20, 0, 0, 0)


def _row(i, et="view"):
    return dict(id=i, user_id=100 + i, product_id=1001, product_name=f"item {i}", product_price=9.5,
                event_type=et, timestamp=T0)


def _stored(spark, changes):
    schema = stored_feed_schema(ACTIVITY)
    out = []
    for op, seq, before, after in changes:
        r = {f.name: None for f in schema.fields}
        r.update(source_db="shop", source_table="user_activity_log", source_file="mysql-bin.000051",
                 source_pos=seq, source_row=0, op=op, ts_ms=1708387200000 + seq * 1000, seq=seq)
        for side, img in (("before", before), ("after", after)):
            for k, v in (img or {}).items():
                r[f"{side}_{k}"] = v
        out.append(r)
    return spark.createDataFrame(out, schema)


BATCHES = [
    [("c", 1, None, _row(1)), ("c", 2, None, _row(2)), ("u", 4, _row(3), _row(3, "purchase"))],
    [("d", 5, _row(1), None), ("c", 3, None, _row(3))],
    [("c", 1, None, _row(1)), ("c", 2, None, _row(2)), ("u", 6, _row(2), _row(2, "add_to_cart"))],
]


def _arrive(spark, scratch, changes):
    _stored(spark, changes).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")


def _stream(spark, scratch):
    return replicate.read_feed_stream(spark, f"{scratch}/feed", ACTIVITY, 1)


def _forget_last_batch(checkpoint):
    """Leave a checkpoint as a stop right before the last batch was recorded does."""
    for folder in {os.path.dirname(p) for p in glob.glob(f"{checkpoint}/**/commits/*", recursive=True)}:
        last = max((f for f in os.listdir(folder) if f.isdigit()), key=int)
        os.remove(f"{folder}/{last}")
        os.remove(f"{folder}/.{last}.crc")


def test_replica_stream_survives_restart_and_redelivery(spark, scratch):
    export = spark.createDataFrame([_row(9)], ACTIVITY.schema)
    table = lambda: Counter(tuple(r) for r in replica_table(export, f"{scratch}/replica", 0).collect())
    for batch in BATCHES:
        _arrive(spark, scratch, batch)
        replicate.replicate_feed(_stream(spark, scratch), f"{scratch}/replica", f"{scratch}/ckpt", 0)
    everything = as_feed(spark.read.parquet(f"{scratch}/feed"))
    expect = Counter(tuple(r) for r in apply_changes(snapshot_then_changes(export, everything, ACTIVITY, 0), ACTIVITY).collect())
    assert table() == expect and {r[0] for r in expect} == {2, 3, 9}
    _forget_last_batch(f"{scratch}/ckpt")
    replicate.replicate_feed(_stream(spark, scratch), f"{scratch}/replica", f"{scratch}/ckpt", 0)
    assert table() == expect


def test_topics_stream_survives_a_repeated_batch(spark, scratch):
    """Records made up for this test: a row created, changed and deleted, and broken values."""
    value = lambda op, i, pos: json.dumps({"op": op, "source": {"db": "s", "table": "t", "file": "f.000001", "pos": pos, "row": 0}, ("before" if op == "d" else "after"): {"id": i}})
    batches = [[value("c", 1, 1), value("c", 2, 2), "{"], [value("d", 1, 3), None, value("c", 1, 1)], ["{}", value("c", 3, 4)]]
    for n, batch in enumerate(batches):
        rows = [("s.s.t", 0, 10 * n + k, None, None, v) for k, v in enumerate(batch)] + [("s.s.other", 0, n, None, None, value("c", 8, 1))]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topics")
        for again in (False, True):
            if again:
                _forget_last_batch(f"{scratch}/ckpt")
            records = replicate.read_records_stream(spark, f"{scratch}/topics", 1)
            replicate.replicate_topics(records, "s", r"s\.t", f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(r["id"] for r in replicate.read_replicas(spark, f"{scratch}/out").collect()) == [2, 3]
    decoded = replicate.read_decoded(spark, f"{scratch}/out")
    assert decoded.count() == 7
    assert sorted((r["offset"], r["value"], r["reason"]) for r in decoded.where("status = 'quarantined'").collect()) == [(2, "{", "malformed"), (20, "{}", "no_op")]


def test_offsets_stream_equals_batch(spark, scratch):
    for batch in BATCHES:
        _arrive(spark, scratch, batch)
        aggregates.capture_offsets_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    r = aggregates.read_capture_offsets(spark, f"{scratch}/out").first()
    assert (r.max_seq, r.n_c, r.n_u, r.n_d, r.n_delivered) == (6, 3, 2, 1, 8)


def test_empty_stream_reads_back_with_its_schema(spark, scratch):
    _arrive(spark, scratch, [])
    aggregates.changes_per_window_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    out = aggregates.read_window_counts(spark, f"{scratch}/out")
    assert out.count() == 0 and out.columns == ["window_start", "op", "n"]


def test_new_change_captured_weeks_late_is_kept(spark, scratch):
    early = [("c", 1, None, _row(1)), ("c", 2_000_000, None, _row(2))]
    late = [("c", 3, None, _row(3)), ("c", 2_000_000, None, _row(2)), ("c", 3, None, _row(3))]  # 23 days behind; the others are copies
    kept = lambda: sorted(r["after_id"] for r in aggregates.read_distinct(spark, f"{scratch}/out", _stream(spark, scratch)).collect())
    for batch in (early, late):
        _arrive(spark, scratch, batch)
        aggregates.drop_redelivered_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    assert kept() == [1, 2, 3]
    _forget_last_batch(f"{scratch}/ckpt")
    aggregates.drop_redelivered_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    assert kept() == [1, 2, 3]


def test_failed_listing_is_not_an_empty_folder(spark):
    assert read_batches(spark, "/no/such/folder", "x int").count() == 0
    with pytest.raises(Exception, match="(?i)scheme"):
        read_batches(spark, "nosuchstore://somewhere", "x int")


def test_capture_gaps(spark):
    feed = spark.createDataFrame([("d", "t", "f1", p) for p in (20, 50, 50, 60)], "source_db string, source_table string, source_file string, source_pos bigint")
    log = spark.createDataFrame([("f1", p, "Write_rows", "d", "t") for p in range(10, 80, 10)] + [("f1", 35, "Write_rows", "d", "other"), ("f2", 5, "Write_rows", "d", "t")],
                                "log_name string, pos bigint, event_type string, db string, table string")
    rows = {tuple(r)[2:] for r in capture_gaps(feed, log).collect()}
    assert rows == {("f1", 10, 10, 1, None, 20), ("f1", 30, 40, 2, 20, 50), ("f1", 70, 70, 1, 60, None), ("f2", 5, 5, 1, None, None)}


def test_late_rows_correct_their_window(spark, scratch):
    days = 86_400  # _stored captures a change ``seq`` seconds after the first
    for batch in ([1, 2, 3 * days], [3, 3 * days], [3 * days + 1]):
        _arrive(spark, scratch, [("c", seq, None, _row(seq)) for seq in batch])
        for again in (False, True):
            if again:
                _forget_last_batch(f"{scratch}/ckpt")
            aggregates.changes_per_window_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(r["n"] for r in aggregates.read_window_counts(spark, f"{scratch}/out").collect()) == [3, 3]
    assert [r["seq"] for r in spark.read.parquet(f"{scratch}/out/late").select("seq").collect()] == [3]
    emitted = read_batches(spark, f"{scratch}/out/emitted", aggregates.WINDOW_TOTALS)
    assert sorted((r["batch"], r["n"]) for r in emitted.collect()) == [(0, 2), (1, 3)]


def test_daily_sales_follow_changed_and_deleted_purchases(spark, scratch):
    export = spark.createDataFrame([_row(9, "purchase"), _row(8, "purchase")], ACTIVITY.schema)
    batches = [[("c", 1, None, _row(1, "purchase")), ("d", 5, _row(9), None)], [("u", 7, _row(1), _row(1)), ("c", 1, None, _row(1, "purchase"))],
               [("u", 2, _row(9), _row(9, "purchase")), ("c", 8, None, _row(2, "purchase"))]]
    for batch, expected in zip(batches, (2, 1, 2)):
        _arrive(spark, scratch, batch)
        for again in (False, True):
            if again:
                _forget_last_batch(f"{scratch}/ckpt")
            sales.daily_sales_stream(_stream(spark, scratch), export, 0, f"{scratch}/out", f"{scratch}/ckpt")
            assert [tuple(r)[1:] for r in sales.read_daily_sales(spark, f"{scratch}/out").collect()] == [(1001, expected, 950 * expected)]


def test_streamed_sessions_equal_batch_sessions(spark, scratch):
    """Inserts in random order over several micro-batches, with copies and days late."""
    rng, seq = random.Random(4), 0
    minutes = [0, 10, 30, 50, 81, 82, 200, 1_430, 1_450, 1_470, 9_000]
    inserts = []
    for user in (1, 2, 3):
        for m in rng.sample(minutes, 9):
            seq += 1
            inserts.append(("c", seq, None, dict(_row(seq, rng.choice(["view", "purchase"])), user_id=user, timestamp=T0 + dt.timedelta(minutes=m))))
    rng.shuffle(inserts)
    for at in range(0, len(inserts), 9):
        _arrive(spark, scratch, inserts[at : at + 9] + inserts[max(0, at - 2) : at])
        aggregates.sessions_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    _forget_last_batch(f"{scratch}/ckpt/sessions")
    aggregates.sessions_stream(_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt")
    rows = spark.createDataFrame([(r["user_id"], r["timestamp"], r["event_type"] == "purchase") for *_, r in inserts], "user_id bigint, ts timestamp_ntz, bought boolean")
    expected = sessionize(rows, "user_id", "ts", 1800, measures={"n_purchases": F.count_if("bought")})
    got = aggregates.read_sessions(spark, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_write_stream_numbers_every_row_once(spark, scratch):
    catalog = spark.createDataFrame([(1, "blue bolt", 9.5, "c")], PRODUCTS_SCHEMA)
    request = lambda i, user="7": (i, T0 + dt.timedelta(seconds=i), user, "1", "view", T0)
    for batch in ([request(2), request(1), request(1)], [request(5, "x"), request(4)], [request(3)]):
        spark.createDataFrame(batch, INCOMING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/requests")
        for again in (False, True):
            if again:
                _forget_last_batch(f"{scratch}/ckpt")
            writes.write_stream(spark, f"{scratch}/requests", catalog, 100, f"{scratch}/table", f"{scratch}/rejected", f"{scratch}/ckpt", 1)
    assert sorted((r["id"], r["batch"]) for r in writes.read_appended(spark, f"{scratch}/table").collect()) == [(101, 0), (102, 0), (103, 0), (104, 1), (105, 2)]
    assert [(r["request_id"], r["column"]) for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [(5, "user_id")]


def test_purchases_find_their_views_in_any_order(spark, scratch):
    def act(i, kind, days, user=7, product=1):
        return _row(i, kind) | dict(user_id=user, product_id=product, timestamp=T0 + dt.timedelta(days=days))

    def links():
        work = (f"{scratch}/out", f"{scratch}/checkpoint")
        attribution.attribute_purchases(_stream(spark, scratch), *work)
        once = Counter(tuple(r) for r in attribution.read_attributions(spark, work[0]).select("purchase_id", "view_id").collect())
        _forget_last_batch(work[1])
        attribution.attribute_purchases(_stream(spark, scratch), *work)
        assert once == Counter(tuple(r) for r in attribution.read_attributions(spark, work[0]).select("purchase_id", "view_id").collect())
        assert set(once.values()) <= {1}
        return dict(once.keys())

    _arrive(spark, scratch, [("c", 1, None, act(1, "purchase", 10)), ("c", 2, None, act(2, "view", 3)), ("c", 3, None, act(3, "view", 2.9)),
                             ("c", 4, None, act(4, "purchase", 10, user=None)), ("c", 5, None, act(5, "view", 9, product=2))])
    assert links() == {1: 2, 4: None}  # seven days to the second still count
    _arrive(spark, scratch, [("c", 6, None, act(6, "view", 8)), ("c", 7, None, act(7, "view", 8)), ("c", 8, None, act(8, "purchase", 20)), ("c", 1, None, act(1, "purchase", 10))])
    assert links() == {1: 7, 4: None, 8: None}  # late views; of equal times the highest id
    _arrive(spark, scratch, [("d", 7, act(70, "view", 8), None), ("d", 8, act(80, "purchase", 20), None), ("d", 9, act(9, "view", 10), None), ("u", 10, act(6, "view", 8), act(6, "refund", 8))])
    assert links() == {1: 6, 4: None}  # 7 and 8 turn out to be renamed rows
    _arrive(spark, scratch, [("c", 9, None, act(90, "view", 10)), ("c", 11, None, act(11, "view", 14)), ("c", 12, None, act(12, "purchase", 14))])
    assert links() == {1: 6, 4: None, 12: 11}  # the delete came before its insert
