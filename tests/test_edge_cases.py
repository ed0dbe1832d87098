"""Hand-written rows for the constraints, ordering, decoding and time rules.

All names, prices and users below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import from_epoch_ms, strict_bigint, to_epoch_ms, to_second
from tidemark.operators.changes import (
    add_tombstones,
    drop_redelivered,
    filter_captured,
    order_for_delivery,
    route_topics,
    snapshot_then_changes,
    to_change_events,
)
from tidemark.operators.codec import decode_records, encode_records
from tidemark.operators.replay import apply_changes
from tidemark.operators.tables import assign_ids, attach_product, diff_snapshots, key_conflicts, split_violations
from tidemark.operators.versions import schema_as_of
from tidemark.plans.writes import CHECKED, validate_requests
from tidemark.sources.batches import append_batch, read_batches
from tidemark.sources.replica import add_changes, replica_position, replica_table, stored_changes
from tidemark.spec import ACTIVITY, INCOMING_SCHEMA, PRODUCTS_SCHEMA, SCHEMA_HISTORY_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 7)


def feed_schema(spec) -> T.StructType:
    """Flat typed change feed of ``spec``: source coordinates, op, position,
    capture time and the before and after row images as prefixed columns."""
    fields = [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("source_row", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
    for side in ("before", "after"):
        fields += [T.StructField(f"{side}_{c.name}", c.dtype, True) for c in spec.columns]
    return T.StructType(fields)


def row(i, user=101, product=1001, name="blue bolt", price=25.99, et="view", ts=T0):
    return dict(id=i, user_id=user, product_id=product, product_name=name, product_price=price,
                event_type=et, timestamp=ts)


def feed(spark, changes):
    """changes: (op, seq, before row or None, after row or None)."""
    schema = feed_schema(ACTIVITY)
    out = []
    for op, seq, before, after in changes:
        r = {f.name: None for f in schema.fields}
        r.update(db="shop", table="user_activity_log", op=op, seq=seq, ts_ms=1704067207250,
                 source_file="mysql-bin.000001", source_pos=seq, source_row=0)
        for side, img in (("before", before), ("after", after)):
            for k, v in (img or {}).items():
                r[f"{side}_{k}"] = v
        out.append(r)
    return spark.createDataFrame(out, schema)


def table(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY.schema)


def requests(spark, rows):
    base = dict(request_id=1, received_at=dt.datetime(2024, 3, 18, 0, 0, 1), user_id="101", product_id="1001",
                event_type="view", event_time=dt.datetime(2024, 3, 18, 0, 0, 0, 500000))
    return spark.createDataFrame([{**base, **r} for r in rows], INCOMING_SCHEMA)


def catalog(spark, rows=None):
    rows = rows or [(1001, "blue bolt", 25.99, "tools"), (1002, "n" * 256, 9.99, "tools"),
                    (1003, "huge", 1e50, "tools"), (1004, "x" * 255, 1.5, None)]
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)


def test_violations_per_column(spark):
    reqs = requests(spark, [
        dict(request_id=1),
        dict(request_id=2, user_id=None),
        dict(request_id=3, user_id="x"),
        dict(request_id=4, product_id="1003"),
        dict(request_id=5, product_id=None),
        dict(request_id=6, event_type=None),
        dict(request_id=7, event_time=None),
        dict(request_id=8, product_id="9999"),
        dict(request_id=9, event_type="refund"),
        dict(request_id=10, user_id=" \t42 "),
        dict(request_id=11, user_id="４２"),
        dict(request_id=12, user_id="1.5"),
        dict(request_id=13, user_id="99999999999999999999"),
    ])
    valid, rejected = validate_requests(reqs, catalog(spark))
    got = sorted((r.request_id, r.column, r.reason) for r in rejected.collect())
    assert got == [
        (2, "user_id", "null"), (3, "user_id", "cast"), (4, "product_price", "not_finite"),
        (5, "product_id", "null"), (5, "product_name", "null"), (5, "product_price", "null"),
        (6, "event_type", "null"), (7, "timestamp", "null"),
        (8, "product_name", "null"), (8, "product_price", "null"),
        (11, "user_id", "cast"), (12, "user_id", "cast"), (13, "user_id", "cast"),
    ]
    ok = {r.request_id: r for r in valid.collect()}
    assert set(ok) == {1, 9, 10}
    assert ok[10].user_id == 42
    assert ok[1].timestamp == dt.datetime(2024, 3, 18, 0, 0, 0)


def test_length_limits_count_characters(spark):
    kr = "가" * 255  # 255 Korean characters, 765 bytes
    cat = catalog(spark, [(1, "a" * 255, 1.0, "c"), (2, "a" * 256, 1.0, "c"), (3, kr, 1.0, "c"),
                          (4, kr + "가", 1.0, "c")])
    reqs = requests(spark, [dict(request_id=i, product_id=str(i)) for i in (1, 2, 3, 4)]
                    + [dict(request_id=5, event_type="e" * 50), dict(request_id=6, event_type="e" * 51),
                       dict(request_id=7, event_type="é" * 51)])
    cat = cat.unionByName(catalog(spark, [(1001, "blue bolt", 25.99, "tools")]))
    _, rejected = validate_requests(reqs, cat)
    got = sorted((r.request_id, r.column, r.reason) for r in rejected.collect())
    assert got == [(2, "product_name", "length"), (4, "product_name", "length"),
                   (6, "event_type", "length"), (7, "event_type", "length")]


def test_unknown_product_gets_nulls(spark):
    events = spark.createDataFrame([(1, 1001), (2, 5555), (3, None)], "request_id bigint, product_id bigint")
    got = {r.request_id: (r.product_name, r.product_price) for r in attach_product(events, catalog(spark)).collect()}
    assert got[2] == (None, None) and got[3] == (None, None)
    assert got[1][0] == "blue bolt"


def test_key_conflicts(spark):
    batch = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id bigint")
    existing = spark.createDataFrame([(3,)], "id bigint")
    got = sorted((r.id, r.n_batch, r.in_table) for r in key_conflicts(batch, ACTIVITY, existing).collect())
    assert got == [(1, 2, False), (3, 1, True)]


def test_assign_ids_in_tie_break_order(spark):
    t = dt.datetime(2024, 3, 18, 10, 0, 0)
    rows = spark.createDataFrame([(30, t), (10, t), (20, t)], "request_id bigint, received_at timestamp_ntz")
    out = assign_ids(rows, ["received_at", "request_id"], 10).orderBy("id").collect()
    assert [(r.id, r.request_id) for r in out] == [(11, 10), (12, 20), (13, 30)]


def test_assign_ids_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select(
        F.col("id").alias("request_id"),
        from_epoch_ms(F.lit(1710720000000) + (F.col("id") % 977) * 61_000).alias("received_at"))
    order = ["received_at", "request_id"]
    a = {(r.request_id, r.id) for r in assign_ids(base.repartition(1), order, 100, partitions=1).collect()}
    b = {(r.request_id, r.id) for r in assign_ids(base.repartition(7), order, 100, partitions=13).collect()}
    assert a == b
    assert sorted(i for _, i in a) == list(range(101, 5101))
    expect = {rid: 101 + k for k, (_, rid) in enumerate(sorted((r.received_at, r.request_id) for r in base.collect()))}
    assert dict(a) == expect


def test_assign_ids_splits_a_hot_second(spark):
    t = dt.datetime(2024, 3, 18, 10, 0, 0)
    rows = spark.range(0, 3000).select(F.col("id").alias("request_id"),
                                       F.lit(t).cast("timestamp_ntz").alias("received_at"))
    out = assign_ids(rows, ["received_at", "request_id"], 0, partitions=6)
    assert [r.id for r in out.orderBy("request_id").collect()] == list(range(1, 3001))


def test_truncate_and_epoch_are_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 1, 900000),), (T0,), (dt.datetime(9999, 12, 31, 23, 59, 59),)],
                               "ts timestamp_ntz")
    got = df.select(to_second("ts").alias("s"), to_epoch_ms("ts").alias("ms")).collect()
    assert got[0].s == dt.datetime(2024, 3, 10, 2, 30, 1)
    assert got[1].ms == 1704067207000
    assert got[2].ms == 253402300799000
    back = df.select(from_epoch_ms(to_epoch_ms("ts")).alias("b")).collect()
    assert back[1].b == T0 and back[2].b == dt.datetime(9999, 12, 31, 23, 59, 59)


def test_strict_bigint(spark):
    vals = [" 7 ", "+7", "-7", "x", "", "7.0", "1e3", "７", "9223372036854775807", "9223372036854775808", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(strict_bigint("s")).collect()] == [
        7, 7, -7, None, None, None, None, None, 9223372036854775807, None, None]


def test_include_lists_match_whole_names(spark):
    df = spark.createDataFrame([("shop", "Log"), ("shop", "log2"), ("other", "log"), ("SHOP", "log")], "db string, table string")
    got = sorted((r.db, r.table) for r in filter_captured(df, "shop", r"shop\.log").collect())
    assert got == [("SHOP", "log"), ("shop", "Log")]


def test_key_change_splits_into_delete_and_create(spark):
    pairs = feed(spark, [("u", 5, row(1), row(2))]).drop("op", "seq")
    ev = to_change_events(pairs, ACTIVITY, F.lit("u"), 5)
    got = sorted((r.op, r.before_id, r.after_id) for r in ev.collect())
    assert got == [("c", None, 2), ("d", 1, None)]
    routed = route_topics(ev, "shop", ACTIVITY)
    rec = add_tombstones(routed.select("topic", "key_id", "seq", "op", F.lit("v").alias("value")))
    ordered = order_for_delivery(rec, ["key_id"])
    got = sorted((r.key_id, r.position, r.op, r.tombstone, r.value) for r in ordered.collect())
    assert got == [(1, 1, "d", False, "v"), (1, 2, "d", True, None), (2, 1, "c", False, "v")]


def _record(value, key='{"id": 1}', offset=0):
    return ("shop.shop.user_activity_log", 0, offset, key, value)


BARE = {"before": None,
        "after": {"id": 1, "user_id": 101, "product_id": 7, "product_name": "blue bolt",
                  "product_price": 25.99, "event_type": "view", "timestamp": 1704067207000},
        "source": {"db": "shop", "table": "user_activity_log", "file": "binlog.000001", "pos": 400, "row": 0},
        "op": "c", "ts_ms": 1704067207250}


def test_decode_bare_wrapped_and_bad(spark):
    wrapped = {"schema": {"type": "struct"}, "payload": BARE}
    recs = spark.createDataFrame([
        _record(json.dumps(BARE), offset=0), _record(json.dumps(wrapped), offset=1), _record(None, offset=2),
        _record("{oops", offset=3), _record("{}", offset=4),
        _record(json.dumps({**BARE, "op": None}), offset=5), _record(json.dumps({**BARE, "op": "x"}), offset=6),
    ], "topic string, partition int, offset bigint, key string, value string")
    changes, rejected = decode_records(recs, ACTIVITY)
    ok = changes.orderBy("offset").collect()
    assert [r.offset for r in ok] == [0, 1]
    for r in ok:
        assert (r.seq, r.after_timestamp, r.after_product_name) == (1 * 10**13 + 4000, T0, "blue bolt")
        assert abs(r.after_product_price - 25.99) < 1e-5 and r.before_id is None
    assert sorted((r.offset, r.reason) for r in rejected.collect()) == [
        (3, "malformed"), (4, "no_op"), (5, "no_op"), (6, "bad_op")]


def test_encode_then_decode_gives_the_row_back(spark):
    f = feed(spark, [("c", 10, None, row(1, price=12.995)), ("u", 20, row(1), row(1, et="purchase")),
                     ("d", 30, row(1), None)])
    enc = encode_records(f, ACTIVITY)
    recs = enc.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                      F.col("seq").alias("offset"), "key", "value")
    dec, rej = decode_records(recs, ACTIVITY)
    assert rej.count() == 0
    cols = [c for c in f.columns if c not in ("seq",)]
    left = f.select(*cols).collect()
    right = dec.select(*cols).collect()
    assert sorted(map(tuple, left), key=str) == sorted(map(tuple, right), key=str)
    assert all('"before":null' in r.value for r in enc.where("op = 'c'").collect())


def test_diff_snapshots(spark):
    old = table(spark, [row(1), row(2), row(3)])
    new = table(spark, [row(2, et="purchase"), row(3), row(4)])
    got = sorted((r.id, r.op) for r in diff_snapshots(old, new, ACTIVITY, 9).collect())
    assert got == [(1, "d"), (2, "u"), (4, "c")]


def test_snapshot_then_changes_has_no_gap_or_overlap(spark):
    snap = table(spark, [row(1)])
    ch = feed(spark, [("c", 4, None, row(2)), ("c", 5, None, row(3)), ("c", 6, None, row(4))])
    got = sorted((r.op, r.seq) for r in snapshot_then_changes(snap, ch, ACTIVITY, 5).collect())
    assert got == [("c", 6), ("r", 5)]


def test_replay_rules(spark):
    late_insert = feed(spark, [("u", 2, row(1), row(1, et="purchase")), ("c", 1, None, row(1))])
    assert [r.event_type for r in apply_changes(late_insert, ACTIVITY).collect()] == ["purchase"]
    cdc = feed(spark, [("c", 1, None, row(1)), ("d", 2, row(1), None), ("c", 3, None, row(1, et="add_to_cart"))])
    assert [r.event_type for r in apply_changes(cdc, ACTIVITY).collect()] == ["add_to_cart"]
    assert apply_changes(cdc, ACTIVITY, up_to_seq=2).count() == 0
    tie = feed(spark, [("r", 5, None, row(1)), ("u", 5, row(1), row(1, et="purchase"))])
    assert [r.event_type for r in apply_changes(tie, ACTIVITY).collect()] == ["purchase"]


def test_snapshot_rows_sharing_a_position_are_kept(spark):
    f = feed(spark, [("r", 7, None, row(1)), ("r", 7, None, row(2)), ("r", 7, None, row(2))])
    assert sorted(r.key_id for r in drop_redelivered(f, ACTIVITY).collect()) == [1, 2]


def test_schema_as_of(spark):
    hist = spark.createDataFrame([
        ("shop", "t", 10, 1, ["a"], ["INT"], "create"), ("shop", "t", 20, 2, ["a", "b"], ["INT", "INT"], "alter"),
        ("shop", "t", 20, 2, ["a", "b"], ["INT", "INT"], "alter"),
    ], SCHEMA_HISTORY_SCHEMA)
    ch = spark.createDataFrame([("shop", "t", s) for s in (5, 10, 19, 20)], "db string, table string, seq bigint")
    got = sorted((r.seq, r.version) for r in schema_as_of(ch, hist).collect())
    assert got == [(5, None), (10, 1), (19, 1), (20, 2)]


def test_empty_inputs_keep_their_schema(spark):
    empty = feed(spark, [])
    out = apply_changes(empty, ACTIVITY)
    assert out.count() == 0 and out.columns == ACTIVITY.names
    dec, rej = decode_records(spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string"), ACTIVITY)
    assert dec.count() == 0 and rej.count() == 0
    v, r = split_violations(spark.createDataFrame([], "_raw_user_id string, user_id bigint"), ACTIVITY, ["user_id"])
    assert v.count() == 0 and r.columns == ["column", "reason"]
    assert set(CHECKED) <= set(ACTIVITY.names)


def test_resume_after_stored_offsets(spark, scratch):
    from tidemark.plans.feeds import capture_offsets, changes_after, read_offsets, store_offsets

    first = feed(spark, [("c", 1, None, row(1)), ("c", 2, None, row(2)), ("c", 2, None, row(2))])
    assert read_offsets(spark, f"{scratch}/offsets").count() == 0
    r = store_offsets(capture_offsets(first), f"{scratch}/offsets").first()
    stored = read_offsets(spark, f"{scratch}/offsets")
    assert (r.max_seq, r.n_c, r.n_delivered) == (2, 2, 3)
    later = first.unionByName(feed(spark, [("u", 3, row(2), row(2, et="purchase"))]))
    assert [(x.op, x.seq) for x in changes_after(later, stored).collect()] == [("u", 3)]


def test_key_change_chains_follow_to_the_end(spark):
    from tidemark.plans.feeds import follow_chains

    edges = [(1, 2), (2, 3), (3, 4), (10, 11)] + [(100 + i, 101 + i) for i in range(40)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = sorted(map(tuple, follow_chains(df).collect()))
    assert got == [(1, 4, 3), (10, 11, 1), (100, 140, 40)]


def test_net_changes_rules(spark):
    from tidemark.operators.replay import net_changes

    f = feed(spark, [
        ("c", 10, None, row(1)), ("d", 12, row(1), None),
        ("c", 11, None, row(2)), ("u", 13, row(2), row(2, et="purchase")),
        ("u", 11, row(3), row(3, et="purchase")), ("u", 14, row(3, et="purchase"), row(3)),
        ("u", 11, row(4), row(4, et="purchase")), ("d", 15, row(4, et="purchase"), None),
        ("u", 30, row(5), row(5, et="purchase")),
    ])
    got = {r.key_id: (r.op, r.before_event_type, r.after_event_type)
           for r in net_changes(f, ACTIVITY, 10, 20).collect()}
    assert got == {2: ("c", None, "purchase"), 3: ("u", "view", "view"), 4: ("d", "view", None)}


def test_decode_rejects_odd_shapes(spark):
    no_source = {k: v for k, v in BARE.items() if k != "source"}
    # made-up damaged values, as a broker might hold them
    recs = spark.createDataFrame([
        _record(json.dumps({"schema": {}, "payload": None}), offset=0),
        _record("[1, 2]", offset=1),
        _record(json.dumps(no_source), offset=2),
        _record(json.dumps({"schema": {}, "payload": BARE})[:-20], offset=3),
        _record(json.dumps({**BARE, "op": "r"}), offset=4),
    ], "topic string, partition int, offset bigint, key string, value string")
    changes, rejected = decode_records(recs, ACTIVITY)
    assert [r.offset for r in changes.collect()] == [4]
    assert sorted((r.offset, r.reason) for r in rejected.collect()) == [
        (0, "no_op"), (1, "malformed"), (2, "no_source"), (3, "malformed")]


def test_topic_folders_prune_by_topic(spark, scratch):
    from tidemark.sources.topics import read_topics, write_topics

    recs = spark.createDataFrame([(t, 0, i, None, '{"id": 1}', "v") for t in ("a.a.t", "b.b.t") for i in range(3)],
                                 "topic string, partition int, offset bigint, timestamp timestamp, key string, "
                                 "value string")
    write_topics(recs, f"{scratch}/topics")
    df = spark.read.parquet(f"{scratch}/topics").where(F.col("topic") == "a.a.t")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan
    assert sorted(r.offset for r in df.collect()) == [0, 1, 2]
    stream_reader = read_topics(spark, f"{scratch}/topics", topics=["b.b.t"], streaming=True)
    assert stream_reader.isStreaming


def test_catalog_problems(spark, scratch):
    from tidemark.plans.writes import validate_catalog

    # made-up catalog rows, one problem each (and one clean row)
    rows = [(1, "ok", 9.5, "c"), (2, None, 9.5, "c"), (3, "n" * 256, 9.5, "c"), (4, " padded", 9.5, "c"),
            (5, "x", None, "c"), (6, "x", float("nan"), "c"), (7, "x", 1e50, "c"), (8, "x", 0.0, "c"),
            (9, "x", 9.5, None), (10, "가" * 255, 9.5, "c")]
    spark.createDataFrame(rows, PRODUCTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/products.parquet")
    got = sorted((r.product_id, r.problem) for r in validate_catalog(spark, scratch).collect())
    assert got == [(2, "name_null"), (3, "name_too_long"), (4, "name_space"), (5, "price_null"),
                   (6, "price_not_finite"), (7, "price_not_finite"), (8, "price_not_positive"), (9, "category_null")]


def test_late_arrival_boundaries(spark, scratch):
    from tidemark.plans.writes import late_incoming_events

    r0 = dt.datetime(2024, 3, 18, 12, 0, 0)
    reqs = requests(spark, [
        dict(request_id=1, received_at=r0, event_time=r0 - dt.timedelta(hours=1)),
        dict(request_id=2, received_at=r0, event_time=r0 - dt.timedelta(hours=1, microseconds=1)),
        dict(request_id=3, received_at=r0, event_time=r0 + dt.timedelta(seconds=5)),
        dict(request_id=4, received_at=r0, event_time=None),
        dict(request_id=5, received_at=r0, event_time=r0 - dt.timedelta(seconds=7199, microseconds=900000)),
    ])
    reqs.coalesce(1).write.parquet(f"{scratch}/incoming_activity.parquet")
    r = late_incoming_events(spark, scratch).first()
    assert (r.n_rows, r.n_late, r.n_no_time, r.max_delay_s) == (5, 2, 1, 7199)


def test_duplicate_requests_compare_nulls_as_equal(spark, scratch):
    from tidemark.plans.writes import incoming_duplicate_requests

    r0 = dt.datetime(2024, 3, 18, 12, 0, 0)
    reqs = requests(spark, [
        dict(request_id=1, received_at=r0, user_id=None), dict(request_id=1, received_at=r0, user_id=None),
        dict(request_id=2, received_at=r0), dict(request_id=2, received_at=r0 + dt.timedelta(seconds=3), event_type="view "),
        dict(request_id=3, received_at=r0),
    ])
    reqs.coalesce(1).write.parquet(f"{scratch}/incoming_activity.parquet")
    got = sorted((r.request_id, r.n_rows, r.n_distinct_received, r.same_content)
                 for r in incoming_duplicate_requests(spark, scratch).collect())
    assert got == [(1, 2, 1, True), (2, 2, 2, False)]


def test_price_drift_counts_nan_and_exact_names(spark, scratch):
    from tidemark.plans.activity import price_drift_vs_catalog

    table(spark, [row(1, product=1, price=9.5), row(2, product=2, price=9.5), row(3, product=3, name="Bolt"),
                  row(4, product=4, price=25.99), row(5, product=99)]).coalesce(1).write.parquet(
        f"{scratch}/activity_log.parquet")
    catalog(spark, [(1, "blue bolt", float("nan"), "c"), (2, "blue bolt", None, "c"), (3, "bolt", 25.99, "c"),
                    (4, "blue bolt", 25.99, "c")]).coalesce(1).write.parquet(f"{scratch}/products.parquet")
    got = sorted((r.product_id, r.n_rows, r.n_price_diff, r.n_name_diff)
                 for r in price_drift_vs_catalog(spark, scratch).collect())
    assert got == [(1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 0, 1)]


def test_text_behind_an_envelope_is_malformed(spark):
    """Values made up for this test: an envelope alone, then with something behind it."""
    from tidemark.operators.codec import decode_records
    from tidemark.spec import ACTIVITY_WIDE

    envelope = '{"op": "c", "source": {"db": "s", "table": "t", "file": "f.000001", "pos": 1, "row": 0}, "after": {"id": 1}}'
    values = [envelope, f" {envelope} ", f"{envelope} stray", envelope * 2, f"{envelope},{envelope}", envelope[:-9], "", "[]", "null"]
    records = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset bigint, value string")
    changes, rejected = decode_records(records, ACTIVITY_WIDE)
    assert sorted(r["offset"] for r in changes.collect()) == [0, 1]
    assert sorted(r["offset"] for r in rejected.collect()) == list(range(2, len(values)))


def test_capture_by_id_starts_where_the_last_run_stopped(spark, scratch):
    from tidemark.plans.capture import capture_since_last_run

    table = lambda *ids: spark.createDataFrame([row(i) for i in ids], ACTIVITY.schema)
    run = lambda rows, seq: sorted(r["after_id"] for r in capture_since_last_run(spark, rows, ACTIVITY, seq, f"{scratch}/marks", table(1)).collect())
    assert run(table(1, 2, 3), 10) == [2, 3]
    assert run(table(1, 2, 3, 4), 20) == [4]
    assert run(table(1, 2, 3, 4), 20) == [4]  # repeated: the same stored mark gives the same rows
    assert run(table(1, 2, 3), 10) == [2, 3]


def test_replica_remembers_deletes(spark, scratch):
    export, path = table(spark, [row(9)]), f"{scratch}/replica"
    add_changes(feed(spark, [("c", 1, None, row(1)), ("d", 2, row(1), None), ("d", 0, row(9), None)]), path, 0, after_seq=0)
    for _ in range(2):  # an older insert again, and that batch repeated
        add_changes(feed(spark, [("c", 1, None, row(1))]), path, 1, after_seq=0)
        assert [r.id for r in replica_table(export, path, 0).collect()] == [9]
        assert stored_changes(spark, path).count() == 2


def test_replica_merge_writes_its_batch_alone(spark, scratch):
    export, path = table(spark, [row(i) for i in range(1, 41)]), f"{scratch}/replica"
    assert replica_position(spark, path, 100) == 100
    batch = feed(spark, [("u", 200, row(3), row(3, et="purchase")), ("d", 201, row(4), None), ("c", 50, None, row(99))])
    add_changes(batch, path, 7, after_seq=100)
    assert {(r.key_id, r.op, r.batch) for r in stored_changes(spark, path).collect()} == {(3, "u", 7), (4, "d", 7)}
    now = {r.id: r.event_type for r in replica_table(export, path, 100).collect()}
    assert len(now) == 39 and now[3] == "purchase" and replica_position(spark, path, 100) == 201


def test_interrupted_batch_is_completed_not_repeated(spark, scratch):
    rows = lambda *x: spark.createDataFrame([(v,) for v in x], "x bigint")
    assert read_batches(spark, f"{scratch}/sink", "x bigint").count() == 0
    append_batch(rows(1, 1, 2, None), f"{scratch}/sink", 0)
    rows(5, 6).write.parquet(f"{scratch}/sink/batch=1")  # what an interrupted attempt left
    for _ in range(2):
        append_batch(rows(5, 5, 6, 7), f"{scratch}/sink", 1)
        got = [(r.x, r.batch) for r in read_batches(spark, f"{scratch}/sink", "x bigint").collect()]
        assert sorted(got, key=str) == sorted([(1, 0), (1, 0), (2, 0), (None, 0), (5, 1), (5, 1), (6, 1), (7, 1)], key=str)


def test_schema_as_of_is_the_same_by_broadcast_and_shuffle(spark):
    hist = spark.createDataFrame([
        ("shop", "t", 10, 1, ["a"], ["INT"], "create"), ("shop", "t", 20, 2, ["a", "b"], ["INT", "INT"], "alter"),
        ("shop", "u", 15, 1, ["x"], ["INT"], "create"),
    ], SCHEMA_HISTORY_SCHEMA)
    ch = spark.createDataFrame([("shop", t, s) for t in ("t", "u", "v") for s in range(0, 40)],
                               "db string, table string, seq bigint")
    a = sorted(map(tuple, schema_as_of(ch, hist).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    b = sorted(map(tuple, schema_as_of(ch, hist).collect()), key=str)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert a == b and len(a) == 120


def test_key_check_reads_only_files_that_can_hold_the_keys(spark, scratch):
    table(spark, [row(i) for i in range(1, 101)]).repartitionByRange(4, "id").write.parquet(f"{scratch}/table")
    stored = spark.read.schema(ACTIVITY.schema).parquet(f"{scratch}/table")
    batch = spark.createDataFrame([(30,), (31,), (31,), (200,), (210,)], "id bigint")
    assert {tuple(r) for r in key_conflicts(batch, ACTIVITY, stored).collect()} == {(30, 1, True), (31, 2, True)}
    plan = key_conflicts(batch.where("id >= 200"), ACTIVITY, stored)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,200)" in plan and "LessThanOrEqual(id,210)" in plan
    assert key_conflicts(batch.where("id > 500"), ACTIVITY, stored).count() == 0


def test_mistyped_fields_become_null(spark):
    """Values made up for this test: fields with another type than the table declares."""
    source = '"source": {"db": "s", "table": "t", "file": "f.000001", "pos": 1, "row": 0}'
    values = [f'{{"op": "c", "ts_ms": "soon", {source}, "after": {{"id": 1, "user_id": "nobody", "event_type": "view"}}}}',
              f'{{"payload": {{"op": "c", {source}, "after": {{"id": "2", "product_price": [1]}}}}}}', f'{{"op": "c", {source}, "after": 7}}', '{"op": "c", "source": "s"}']
    records = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset bigint, value string")
    changes, rejected = decode_records(records, ACTIVITY)
    got = {r["offset"]: (r["seq"], r["ts_ms"], r["after_id"], r["after_user_id"], r["after_product_price"], r["after_event_type"]) for r in changes.collect()}
    assert got == {0: (10**13 + 10, None, 1, None, None, "view"), 1: (10**13 + 10, None, 2, None, None, None), 2: (10**13 + 10, None, None, None, None, None)}
    assert [(r["offset"], r["reason"]) for r in rejected.collect()] == [(3, "no_source")]


def test_a_repeated_capture_run_publishes_nothing_twice(spark, scratch):
    from datetime import date

    from tidemark.plans.runs import read_ledger, run_capture
    from tidemark.sources.tables import as_feed
    from tidemark.spec import stored_feed_schema

    day = 86_400_000
    rows = [dict(op="c", seq=seq, ts_ms=ts, after_id=i, source_db="s", source_table="t") for i, seq, ts in
            [(1, 10, 0), (1, 10, 5), (2, 30, 9), (3, 20, day), (2, 30, day + 1), (4, 40, 3 * day)]]  # a late change and a copy on the second day
    schema = stored_feed_schema(ACTIVITY)
    captured = as_feed(spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in rows], schema))
    expected = [(None, 30, 3, 2, 0), (30, 30, 2, 1, 1), (30, 40, 1, 1, 0)]
    for name, days in (("daily", (1, 1, 2, 2, 3, 4)), ("backlog", (4, 4))):
        for d in days:
            run_capture(captured, f"{scratch}/{name}", date(1970, 1, d))
        assert [tuple(r)[1:] for r in read_ledger(spark, f"{scratch}/{name}").orderBy("run_date").collect()] == expected
        assert sorted(r["after_id"] for r in spark.read.parquet(f"{scratch}/{name}/published").collect()) == [1, 2, 3, 4]


def test_interrupted_capture_run_is_completed(spark, scratch):
    from tidemark.plans.runs import read_ledger, run_capture

    captured = feed(spark, [("c", 1, None, row(1)), ("c", 2, None, row(2))]).withColumn("ts_ms", F.lit(5).cast("bigint"))
    run_capture(captured.where("seq = 1"), f"{scratch}/a")
    spark.read.parquet(f"{scratch}/a/published").write.partitionBy("topic", "run_date").parquet(f"{scratch}/b/published")  # published, but no ledger row
    run_capture(captured, f"{scratch}/b")
    assert [tuple(r)[1:] for r in read_ledger(spark, f"{scratch}/b").collect()] == [(None, 2, 2, 2, 0)]
    assert spark.read.parquet(f"{scratch}/b/published").count() == 2
