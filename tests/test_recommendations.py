"""Recommendations on small made-up activity, against a plain Python version."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.plans import recommendations as rec
from tidemark.spec import ACTIVITY, PRODUCTS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _tables(spark, events, catalog):
    rows = [dict(id=i, user_id=u, product_id=p, product_name="x", product_price=1.0, event_type=e, timestamp=T0 + dt.timedelta(hours=h))
            for i, (u, p, e, h) in enumerate(events)]
    products = [{f.name: None for f in PRODUCTS_SCHEMA} | {"product_id": p} for p in catalog]
    return spark.createDataFrame(rows, ACTIVITY.schema), spark.createDataFrame(products, PRODUCTS_SCHEMA)


def _expected(events, catalog, top=10):
    first = defaultdict(dict)
    for u, p, e, h in events:
        first[u, p][e] = min(h, first[u, p].get(e, h))
    users, rate = {u for u, *_ in events}, {}
    for kind in ("view", "add_to_cart"):
        shares = []
        for user in users:
            came = ["purchase" in f for (u, _), f in first.items() if u == user and kind in f and f.get("purchase", 10**9) > f[kind]]
            if came:
                shares.append(sum(came) / len(came))
        rate[kind] = sum(shares) / len(shares) if shares else 0.0
    rate["add_to_cart"] = max(rate.values())

    def interest(pair):
        f = first.get(pair, {})
        return 0.0 if "purchase" in f else rate["add_to_cart"] if "add_to_cart" in f else rate["view"] if "view" in f else 0.0

    listed = {p for _, p, *_ in events} & set(catalog)
    appeal = {p: round(sum(("purchase" in first[u, q]) + interest((u, q)) for u, q in list(first) if q == p) / len(users), 12) for p in listed}
    out = {}
    for u in users:
        open_to = [p for p in listed if "purchase" not in first.get((u, p), {})]
        out[u] = sorted((round(-appeal[p] - interest((u, p)), 9), p) for p in open_to)[:top]
    return out


def test_recommendations_equal_plain_version(spark, scratch):
    draw = random.Random(5)
    events = [(draw.choice([1, 1, 1, 2, 3, 4, 5, 6]), int(20 * draw.random() ** 2), draw.choice(["view", "view", "add_to_cart", "purchase", "refund"]), draw.randrange(200)) for _ in range(160)]
    events += [(7, 99, "purchase", 1)] + [(8, p, "purchase", 5) for p in range(20)]  # one knows no listed product, one has bought them all
    catalog = [p for p in range(25) if p != 3]
    got = defaultdict(list)
    for r in rec.learn_recommendations(*_tables(spark, events, catalog), f"{scratch}/model").orderBy("user_id", "rank").collect():
        assert r["rank"] == len(got[r["user_id"]]) + 1
        got[r["user_id"]].append((round(-r["score"], 9), r["product_id"]))
    expected = _expected(events, catalog)
    assert not expected.pop(8) and set(got) == set(expected)
    for user, best in expected.items():
        assert [s for s, _ in got[user]] == [s for s, _ in best]
        last = best[-1][0]  # products that score alike to the last digit may swap places
        assert {p for s, p in got[user] if s < last} == {p for s, p in best if s < last}


def test_no_activity_gives_no_recommendation(spark, scratch):
    activity, products = _tables(spark, [(1, 1, "view", 0)], [1])
    assert rec.learn_recommendations(activity.where(F.lit(False)), products, f"{scratch}/model").isEmpty()
