"""Reproducible synthetic activity, like the shop's traffic writer.

Row ``k`` draws its user, product and event type uniformly and
independently, each from a 64-bit hash of (seed, field, k).  Every value is a
function of the seed and ``k`` alone, so the same parameters give the same
rows at any partition count, and any size is generated in parallel by
``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import from_epoch_ms, is_finite_float
from tidemark.operators.tables import assign_ids

# Event types the writer draws from.
EVENT_TYPES = ("view", "add_to_cart", "purchase")


def _draw(seed: int, field: str, k, n):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), k), F.lit(n))


def storable_catalog(products: DataFrame, max_name_chars: int = 255) -> DataFrame:
    """Catalog rows the table can store: a name of at most ``max_name_chars``
    characters and a price finite and positive as FLOAT."""
    price = F.col("product_price").cast("float")
    return products.where(
        F.col("product_name").isNotNull() & (F.length("product_name") <= max_name_chars)
        & price.isNotNull() & is_finite_float(price) & (price > 0)
    )


def synthesize_activity(spark: SparkSession, rows: int, catalog: DataFrame, seed: int = 42,
                        users: tuple[int, int] = (101, 200), event_types: tuple[str, ...] = EVENT_TYPES,
                        start: dt.datetime = dt.datetime(2024, 1, 1), partitions: int | None = None) -> DataFrame:
    """``rows`` activity rows with ids 1..rows, one second apart from
    ``start``.  The catalog is numbered by product id, in parallel, and each row
    picks one catalog row by its number."""
    cat = storable_catalog(catalog).select("product_id", "product_name",
                                           F.col("product_price").cast("float").alias("product_price"))
    numbered = assign_ids(cat, ["product_id", "product_name", "product_price"], -1, "_idx")
    n_cat = numbered.count()
    if n_cat == 0:
        raise ValueError("no storable product in the catalog")
    k = spark.range(1, rows + 1, numPartitions=partitions).select(F.col("id").alias("k"))
    lo, hi = users
    start_ms = int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    types = F.array(*[F.lit(t) for t in event_types])
    drawn = k.select(
        F.col("k").alias("id"),
        (F.lit(lo) + _draw(seed, "user", F.col("k"), hi - lo + 1)).cast("bigint").alias("user_id"),
        _draw(seed, "product", F.col("k"), n_cat).alias("_idx"),
        F.element_at(types, (_draw(seed, "event", F.col("k"), len(event_types)) + 1).cast("int")).alias("event_type"),
        from_epoch_ms(F.lit(start_ms) + (F.col("k") - 1) * 1000).alias("timestamp"),
    )
    j = drawn.join(numbered, "_idx")
    return j.select("id", "user_id", "product_id", "product_name", "product_price", "event_type", "timestamp")
