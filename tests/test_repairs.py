"""Repairs after the fact on small rows made up for these tests."""

import datetime as dt
import json

from tidemark.plans.repairs import corrections, erase_users, repair_replicas, restated_sales, roll_back
from tidemark.plans.topics import ROW
from tidemark.sources.tables import as_feed
from tidemark.spec import ACTIVITY, TOPIC_RECORD_SCHEMA, image_names, stored_feed_schema, table_export_schema

T0 = dt.datetime(2024, 1, 3, 12)


def row(i, kind="view", price=9.5):
    return dict(id=i, user_id=7, product_id=1, product_name="bolt", product_price=price, event_type=kind, timestamp=T0)


def feed(spark, changes):
    schema, rows = stored_feed_schema(ACTIVITY), []
    for op, seq, before, after in changes:
        r = {f.name: None for f in schema} | dict(source_db="s", source_table="t", op=op, seq=seq, ts_ms=seq)
        r |= {f"{side}_{k}": v for side, image in (("before", before), ("after", after)) for k, v in (image or {}).items()}
        rows.append(r)
    return as_feed(spark.createDataFrame(rows, schema))


def test_roll_back_treats_renamed_keys_as_one(spark):
    changes = feed(spark, [
        ("u", 10, row(1), row(1, "purchase")), ("u", 11, row(1, "purchase"), row(1, "refund")),  # two updates undone
        ("c", 12, None, row(2)), ("d", 13, row(3), None),  # an insert and a delete undone
        ("d", 14, row(4), None), ("c", 14, None, row(5)), ("d", 15, row(5), None), ("c", 15, None, row(6)),  # 4 became 5 became 6,
        ("u", 30, row(6), row(6, "purchase")),  # which changed again later: all three stay
        ("d", 16, row(7), None), ("c", 16, None, row(8))])  # 7 became 8: undone together
    current = spark.createDataFrame([row(1, "refund"), row(2), row(6, "purchase"), row(8), row(9)], ACTIVITY.schema)
    table, kept = roll_back(current, changes, 10, 20)
    assert {(r["id"], r["event_type"], r["rolled_back"]) for r in table.collect()} == {
        (1, "view", True), (3, "view", True), (7, "view", True), (6, "purchase", False), (9, "view", False)}
    assert {r["id"] for r in kept.collect()} == {4, 5, 6}


def test_sales_move_only_after_their_day(spark):
    day = 10**13  # one log file a day
    changes = feed(spark, [("c", 3 * day, None, row(1, "purchase")), ("u", 4 * day, row(1, "purchase"), row(1, "purchase", 4.0)), ("c", 5 * day, None, row(2, "purchase")),
                           ("c", 5 * day, None, row(2, "purchase")), ("d", 6 * day, row(2, "purchase"), None), ("c", 6 * day, None, row(3, "purchase"))])
    assert {(r[1].day, r[2], r[3]) for r in restated_sales(changes).collect()} == {(4, 0, -550), (5, 1, 950)}


def test_a_repeated_repair_corrects_nothing(spark, scratch):
    wide = lambda r: r | dict(session_id=None)
    schema = stored_feed_schema(ROW)
    rows = [{f.name: None for f in schema} | dict(source_db="s", source_table="t", op="c", seq=seq, ts_ms=1) | {f"after_{k}": v for k, v in wide(row(i)).items()} for i, seq in ((1, 1), (2, 2), (3, 3), (4, 200))]
    changes = as_feed(spark.createDataFrame(rows, schema))
    exports = spark.createDataFrame([dict(db="s", table="t") | wide(r) for r in (row(1), row(2, "purchase"), row(5))], table_export_schema(ROW))
    for _ in range(2):
        made = repair_replicas(changes, exports, 100, f"{scratch}/repair")
        assert {(r["op"], r["before_id"], r["after_id"]) for r in made.collect()} == {("u", 2, 2), ("d", 3, None), ("c", None, 5)}
        assert made.count() == spark.read.parquet(f"{scratch}/repair/topics").count() == 3
    names = ["db", "table", "op", "seq", *image_names(ROW, "before"), *image_names(ROW, "after")]
    assert corrections(changes.select(*names).unionByName(made), exports, 100).isEmpty()


def test_erased_users_leave_no_record(spark, scratch):
    value = lambda user: json.dumps({"op": "c", "source": {"db": "s"}, "after": {"id": 1, "user_id": user}})
    key = lambda i: json.dumps({"id": i})
    rows = [(key(1), value(7)), (key(1), value(8)), (json.dumps({"payload": {"id": 1}}), None), (key(1), "{"),  # once held user 7: all go
            (key(2), value(8)), (key(2), "{"), (key(3), "{"), (key(3), None), ("no id", value(8)), ("no id", value(7)), (None, None)]
    records = spark.createDataFrame([("t", 0, i, T0, k, v) for i, (k, v) in enumerate(rows)], TOPIC_RECORD_SCHEMA)
    kept, aside = erase_users(records, [7], f"{scratch}/a")
    assert sorted(r["offset"] for r in kept.collect()) == [4, 5, 7, 8, 10]
    assert [r["offset"] for r in aside.collect()] == [6]
    again, none = erase_users(kept, [7], f"{scratch}/b")
    assert again.count() == 5 and none.isEmpty()
