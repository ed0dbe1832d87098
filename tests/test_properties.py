"""Properties that hold for any input: order and repeats do not matter,
round trips are exact, answers do not depend on partitioning or session
zone, and the skew-safe windows equal a brute-force version."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tidemark.operators.changes import drop_redelivered
from tidemark.operators.codec import decode_records, encode_records
from tidemark.operators.replay import apply_changes, merge_into
from tidemark.operators.sessions import max_in_window, sessionize
from tidemark.operators.synth import synthesize_activity
from tidemark.operators.tables import diff_snapshots
from tidemark.plans import activity, feeds, topics
from tidemark.sources.tables import read_change_feed, read_products, read_snapshot, table_path
from tidemark.spec import ACTIVITY


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.01")


def test_replay_ignores_order_and_repeats(spark, small):
    f = read_change_feed(spark, table_path(small, "change_events"))
    shuffled = f.unionByName(f.sample(fraction=0.3, seed=7)).orderBy(F.rand(3)).repartition(5)
    assert rows(apply_changes(f, ACTIVITY)) == rows(apply_changes(shuffled, ACTIVITY))


def test_diff_applied_to_old_gives_new(spark, small):
    old = read_snapshot(spark, table_path(small, "activity_log_prev"))
    new = read_snapshot(spark, table_path(small, "activity_log"))
    d = diff_snapshots(old, new, ACTIVITY, 1).withColumn("db", F.lit("shop")).withColumn("table", F.lit("t"))
    assert rows(merge_into(old, d, ACTIVITY)) == rows(new)


def test_encode_decode_round_trip_on_the_feed(spark):
    f = read_change_feed(spark, table_path(data_dir("sf0.001"), "change_events"))
    enc = encode_records(f, ACTIVITY)
    recs = enc.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"), "key", "value")
    dec, rej = decode_records(recs, ACTIVITY)
    assert rej.count() == 0
    cols = [c for c in f.columns]
    assert rows(dec.select(*cols)) == rows(f.select(*cols))
    keys = enc.select(F.get_json_object("key", "$.payload.id").cast("bigint").alias("k"),
                      F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id")).alias("id"))
    assert keys.where("k <> id").count() == 0


@pytest.mark.parametrize("job", [activity.events_by_type_hourly, activity.sliding_activity_counts,
                                 activity.user_sessions, activity.burst_users, topics.decode_records_job,
                                 feeds.capture_lag_quantiles])
def test_results_do_not_depend_on_session_zone(spark, small, job):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    a = rows(job(spark, small))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    b = rows(job(spark, small))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert a == b


def _events(spark, n=3000, seed=11):
    """Made-up activity: user 1 is hot (half the rows), bursty and spans
    bucket boundaries; others are sparse."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 0, 50)
    out = []
    t = base
    for _ in range(n // 2):
        t += dt.timedelta(seconds=rnd.choice([0, 1, 2, 5, 30, 900, 1800, 1801, 2400]))
        out.append((1, t, rnd.choice(["view", "purchase"])))
    for _ in range(n // 2):
        out.append((rnd.randint(2, 40), base + dt.timedelta(seconds=rnd.randint(0, 86400 * 2)), "view"))
    return out, spark.createDataFrame(out, "user_id bigint, timestamp timestamp_ntz, event_type string")


def test_sessions_equal_brute_force(spark):
    data, df = _events(spark)
    got = sessionize(df, "user_id", "timestamp", 1800, bucket_seconds=600,
                     measures={"n_purchases": F.count_if(F.col("event_type") == "purchase")})
    expect = Counter()
    by_user = defaultdict(list)
    for u, t, e in data:
        by_user[u].append((t, e))
    for u, evs in by_user.items():
        evs.sort()
        start = prev = None
        n = p = 0
        for t, e in evs:
            if prev is not None and (t - prev).total_seconds() > 1800:
                expect[(u, start, prev, n, p)] += 1
                start, n, p = t, 0, 0
            if start is None:
                start = t
            n += 1
            p += e == "purchase"
            prev = t
        expect[(u, start, prev, n, p)] += 1
    assert rows(got.select("user_id", "session_start", "session_end", "n_events", "n_purchases")) == expect


def test_burst_windows_equal_brute_force(spark):
    data, df = _events(spark)
    got = {(r.user_id, r.start_s): r.n for r in max_in_window(df, "user_id", "timestamp", 59, 600).collect()}
    epoch = dt.datetime(1970, 1, 1)
    secs = defaultdict(list)
    for u, t, _ in data:
        secs[u].append(int((t - epoch).total_seconds()))
    expect = {}
    for u, ss in secs.items():
        for s in set(ss):
            expect[(u, s)] = sum(1 for x in ss if s <= x <= s + 59)
    assert got == expect


def test_approximate_counts_within_bounds(spark, small):
    a = read_snapshot(spark, table_path(small, "activity_log"))
    exact = {r.day: r.n for r in a.groupBy(F.col("timestamp").cast("date").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in activity.daily_active_users_approx(spark, small).collect():
        assert abs(r.approx_users - exact[r.day]) <= 0.03 * exact[r.day]
    keys = defaultdict(set)
    for r in spark.read.parquet(table_path(small, "topic_records")).select("topic", "timestamp", "key").collect():
        keys[(r.topic, r.timestamp.date())].add(r.key)
    exact = {k: len(v) for k, v in keys.items()}
    for r in topics.approx_distinct_keys_per_topic(spark, small).collect():
        assert abs(r.approx_keys - exact[(r.topic, r.day)]) <= 0.03 * exact[(r.topic, r.day)]


def test_price_quantiles_rank_error(spark, small):
    a = read_snapshot(spark, table_path(small, "activity_log"))
    prices = defaultdict(list)
    for r in a.select("event_type", F.col("product_price").cast("double").alias("p")).collect():
        prices[r.event_type].append(r.p)
    for r in activity.price_quantiles_approx(spark, small).collect():
        ps = sorted(prices[r.event_type])
        n = len(ps)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact(spark, small):
    a = read_snapshot(spark, table_path(small, "activity_log"))
    n = a.count()
    counts = {r.product_id: r["count"] for r in a.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_rows for r in activity.heavy_hitter_products(spark, small).collect()}
    assert got == {p: c for p, c in counts.items() if c >= 0.01 * n}


def test_synthetic_activity_is_reproducible_and_uniform(spark, small):
    cat = read_products(spark, table_path(small, "products"))
    a = synthesize_activity(spark, 20000, cat, seed=42, partitions=3)
    b = synthesize_activity(spark, 20000, cat, seed=42, partitions=11)
    assert rows(a) == rows(b)
    n = 20000
    for col, k in (("user_id", 100), ("event_type", 3)):
        for r in a.groupBy(col).count().collect():
            mean = n / k
            assert abs(r["count"] - mean) <= 5 * (mean * (1 - 1 / k)) ** 0.5
    assert a.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (1, n, n)


def test_drop_redelivered_counts(spark, small):
    f = read_change_feed(spark, table_path(small, "change_events"))
    d = drop_redelivered(f, ACTIVITY)
    assert d.count() == f.dropDuplicates().count()


def test_published_topics_decode_back_to_the_feed(spark, small):
    from tidemark.plans.capture import publish_change_topics
    from tidemark.plans.replicas import EXPORT_CUT

    out = publish_change_topics(spark, small).cache()
    f = read_change_feed(spark, table_path(small, "change_events")).where(F.col("seq") > EXPORT_CUT)
    distinct = drop_redelivered(f, ACTIVITY)
    snap = read_snapshot(spark, table_path(small, "activity_log"))
    assert out.where("not tombstone").count() == distinct.count() + snap.count()
    assert out.where("tombstone").count() == distinct.where("op = 'd'").count()
    assert out.where("tombstone and value is not null").count() == 0
    per_id = out.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"),
                                   F.countDistinct("position").alias("k"))
    assert per_id.where("n <> m or n <> k").count() == 0
    recs = out.where("not tombstone").select("topic", F.lit(0).alias("partition"),
                                             F.col("position").alias("offset"), "key", "value")
    dec, rej = decode_records(recs, ACTIVITY)
    assert rej.count() == 0
    images = [f"after_{n}" for n in ACTIVITY.names] + ["op", "seq"]
    expect = distinct.select(*images).unionByName(
        snap.select(*[F.col(n).alias(f"after_{n}") for n in ACTIVITY.names], F.lit("r").alias("op"),
                    F.lit(EXPORT_CUT).cast("bigint").alias("seq")))
    assert rows(dec.select(*images)) == rows(expect)


def test_published_feed_is_dealt_into_parts_of_bounded_size(spark, small, monkeypatch):
    from tidemark.plans import capture
    from tidemark.plans.replicas import EXPORT_CUT

    monkeypatch.setattr(capture, "ROWS_A_PART", 100)
    snap = read_snapshot(spark, table_path(small, "activity_log"))
    feed = read_change_feed(spark, table_path(small, "change_events"))
    out = capture.publish_changes(snap, feed, ACTIVITY, EXPORT_CUT, "shop", "shop", r"shop\.user_activity_log")
    parts = out.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.countDistinct("key_id").alias("keys")).collect()
    assert len(parts) > 5 and max(r["n"] for r in parts) < 300
    assert sum(r["keys"] for r in parts) == out.select("key_id").distinct().count()


def test_capture_lag_quantiles_rank_error(spark, small):
    f = drop_redelivered(read_change_feed(spark, table_path(small, "change_events")).where("op = 'c'"), ACTIVITY)
    epoch = dt.datetime(1970, 1, 1)
    lags = defaultdict(list)
    for r in f.select("ts_ms", "after_timestamp").collect():
        lag = r.ts_ms - int((r.after_timestamp - epoch).total_seconds() * 1000)
        lags[(epoch + dt.timedelta(milliseconds=r.ts_ms)).date()].append(lag)
    for r in feeds.capture_lag_quantiles(spark, small).collect():
        vals = sorted(lags[r.day])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _grouped_rows(spark, seed=5):
    """Made-up keyed rows: key 0 holds half of them, others few; ties on
    the order value are absent within a key."""
    rnd = random.Random(seed)
    out = []
    for i in range(4000):
        k = 0 if i % 2 == 0 else rnd.randint(1, 60)
        out.append((k, i * 7 + rnd.randint(0, 6), rnd.randint(0, 10**6)))
    return out, spark.createDataFrame(out, "k bigint, pos bigint, v bigint")


def test_next_in_group_equals_brute_force(spark):
    from tidemark.operators.ordered import next_in_group

    data, df = _grouped_rows(spark)
    got = {(r.k, r.pos): (r.nv, r.npos) for r in
           next_in_group(df, ["k"], ["pos"], {"nv": "v", "npos": "pos"}, partitions=7).collect()}
    by = defaultdict(list)
    for k, pos, v in data:
        by[k].append((pos, v))
    expect = {}
    for k, rs in by.items():
        rs.sort()
        for i, (pos, v) in enumerate(rs):
            expect[(k, pos)] = (rs[i + 1][1], rs[i + 1][0]) if i + 1 < len(rs) else (None, None)
    assert got == expect


def test_max_before_in_group_equals_brute_force(spark):
    from tidemark.operators.ordered import max_before_in_group

    data, df = _grouped_rows(spark, seed=9)
    got = {(r.k, r.pos): r.m for r in max_before_in_group(df, ["k"], ["pos"], "v", "m", partitions=5).collect()}
    by = defaultdict(list)
    for k, pos, v in data:
        by[k].append((pos, v))
    expect = {}
    for k, rs in by.items():
        rs.sort()
        best = None
        for pos, v in rs:
            expect[(k, pos)] = best
            best = v if best is None else max(best, v)
    assert got == expect


def test_delivery_keeps_each_key_in_one_partition_in_order(spark, small):
    from tidemark.operators.changes import add_tombstones, order_for_delivery

    d = drop_redelivered(read_change_feed(spark, table_path(small, "change_events")), ACTIVITY)
    recs = add_tombstones(d.select("key_id", "seq", "op"))
    placed = order_for_delivery(recs, ["key_id"], partitions=6, topic=None)
    tagged = placed.select("key_id", "position", F.spark_partition_id().alias("p"),
                           F.monotonically_increasing_id().alias("m"))
    per_key = tagged.groupBy("key_id").agg(F.countDistinct("p").alias("np"),
                                           F.collect_list(F.struct("m", "position")).alias("seen"))
    assert per_key.where("np <> 1").count() == 0
    for r in per_key.collect():
        positions = [s.position for s in sorted(r.seen, key=lambda s: s.m)]
        assert positions == list(range(1, len(positions) + 1))


def test_position_and_id_filters_reach_the_scan(spark, small):
    from tidemark.plans.capture import capture_new_rows
    from tidemark.plans.replicas import EXPORT_CUT, bootstrap_replica

    table = read_snapshot(spark, table_path(small, "activity_log"))
    plan = capture_new_rows(table, ACTIVITY, 1000, 1)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(id,1000)" in plan
    feed = read_change_feed(spark, table_path(small, "change_events"))
    plan = bootstrap_replica(table, feed, EXPORT_CUT)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThan(seq,{EXPORT_CUT})" in plan


def test_each_value_is_parsed_once(spark, small):
    for df in (topics.decode_records_job(spark, small), topics.topic_partition_offsets(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson(") == 1 and "from_json(" not in plan, plan
