"""Replaying change feeds into tables.

The replay rule is the consumer side of the log: per key, the change with the
highest position wins (a snapshot read losing ties to log changes), and a
winning delete means the key has no row.  Because the rule only looks at the
maximum, it ignores input order and any number of repeated copies, which is
what at-least-once delivery needs.

All of these reduce per key with a single shuffle on the key.  The per-key
reductions (``max_by`` / ``min_by``) combine map-side before the exchange, so
a key with many changes never ships them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import key_names, op_rank, with_key
from tidemark.operators.ordered import next_in_group
from tidemark.spec import TableSpec


def _keyed(feed: DataFrame, spec: TableSpec) -> DataFrame:
    if all(k in feed.columns for k in key_names(spec)):
        return feed
    return with_key(feed, spec)


def change_order() -> Column:
    """Log order of a key's changes as one comparable value."""
    return F.struct(F.col("seq"), op_rank().alias("rank"))


def latest_changes(feed: DataFrame, spec: TableSpec, scope: tuple[str, ...] = ("db", "table"),
                   up_to_seq: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The winning change per key: one row per (scope, key) with its ``op``,
    ``seq`` and after image."""
    keyed = _keyed(feed, spec)
    if up_to_seq is not None:
        keyed = keyed.where(F.col("seq") <= F.lit(up_to_seq))
    scope = tuple(s for s in scope if s in keyed.columns)
    payload = F.struct(
        F.col("op"), F.col("seq"), *[F.col(f"after_{n}") for n in spec.names], *[F.col(c) for c in carry]
    )
    winners = keyed.groupBy(*scope, *key_names(spec)).agg(F.max_by(payload, change_order()).alias("w"))
    return winners.select(*scope, *key_names(spec), "w.*")


def apply_changes(feed: DataFrame, spec: TableSpec, up_to_seq: int | None = None,
                  scope: tuple[str, ...] = ("db", "table"), keep_scope: bool = False) -> DataFrame:
    """Rebuild the table from a feed: the latest change per key wins and a
    final delete removes the row.  With ``up_to_seq`` only changes at or below
    that position count, which gives the table as it stood there."""
    winners = latest_changes(feed, spec, scope, up_to_seq)
    live = winners.where(F.col("op") != "d")
    cols = [F.col(f"after_{c.name}").alias(c.name) for c in spec.columns]
    kept = [s for s in scope if keep_scope and s in live.columns]
    return live.select(*kept, *cols)


def net_changes(feed: DataFrame, spec: TableSpec, from_seq: int, to_seq: int) -> DataFrame:
    """Condense the changes with ``from_seq <= seq < to_seq`` into one net
    change per key, as an incremental export would: the first change's before
    image and the last change's after image.  A key created and then deleted
    in the range nets to nothing."""
    keyed = _keyed(feed, spec).where((F.col("seq") >= F.lit(from_seq)) & (F.col("seq") < F.lit(to_seq)))
    first = F.struct(F.col("op"), *[F.col(f"before_{n}") for n in spec.names])
    last = F.struct(F.col("op"), *[F.col(f"after_{n}") for n in spec.names])
    per_key = keyed.groupBy(*key_names(spec)).agg(
        F.min_by(first, change_order()).alias("first"),
        F.max_by(last, change_order()).alias("last"),
    )
    first_c = F.col("first.op") == "c"
    last_d = F.col("last.op") == "d"
    net_op = (
        F.when(first_c & ~last_d, F.lit("c"))
        .when(first_c & last_d, F.lit(None).cast("string"))
        .when(~first_c & last_d, F.lit("d"))
        .otherwise(F.lit("u"))
    )
    before = [
        F.when(F.col("first.op") == "c", F.lit(None).cast(c.dtype)).otherwise(F.col(f"first.before_{c.name}"))
        .alias(f"before_{c.name}")
        for c in spec.columns
    ]
    after = [
        F.when(last_d, F.lit(None).cast(c.dtype)).otherwise(F.col(f"last.after_{c.name}")).alias(f"after_{c.name}")
        for c in spec.columns
    ]
    out = per_key.select(*key_names(spec), net_op.alias("op"), *before, *after)
    return out.where(F.col("op").isNotNull())


def version_history(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Slowly changing history (type 2): one row per inserted or updated row
    image with the log range ``[valid_from_seq, valid_to_seq)`` in which it
    was current.  ``valid_to_seq`` is the position of the key's next change of
    any op, null while the image is still current.  The next change is found
    by a range-partitioned ordered scan, so a key with very many changes is
    still spread over several tasks."""
    keyed = _keyed(feed, spec).withColumn("_rank", op_rank())
    nxt = next_in_group(keyed, key_names(spec), ["seq", "_rank"], {"valid_to_seq": "seq"})
    versions = nxt.where(F.col("op").isin("c", "u", "r"))
    return versions.select(
        *[F.col(f"after_{c.name}").alias(c.name) for c in spec.columns],
        F.col("seq").alias("valid_from_seq"),
        F.col("valid_to_seq"),
        F.col("valid_to_seq").isNull().alias("is_current"),
    )


def merge_into(table_rows: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge a batch of changes into a table: per key the batch's latest
    change decides (a delete removes the row, an insert or update sets it to
    the after image); keys the batch does not touch keep their rows."""
    winners = latest_changes(changes, spec, scope=())
    keys = key_names(spec)
    touched = winners.select(*[F.col(k).alias(k.removeprefix("key_")) for k in keys])
    untouched = table_rows.join(touched, on=list(spec.key), how="left_anti")
    updated = winners.where(F.col("op") != "d").select(
        *[F.col(f"after_{c.name}").alias(c.name) for c in spec.columns]
    )
    return untouched.select(*spec.names).unionByName(updated)
