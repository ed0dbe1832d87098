"""Shaping change feeds: envelopes, topics, tombstones, delivery order, dedup.

A *feed* here is a flat DataFrame with ``db``, ``table``, ``op``, ``seq`` and
the row images as ``before_<col>`` / ``after_<col>`` columns (all null for an
absent image).  Ops follow the connector: ``r`` snapshot read, ``c`` insert,
``u`` update, ``d`` delete.  ``seq`` is the log position and orders the log;
several changes may share one ``seq`` (a snapshot, or a key change), so a
change is identified by ``(db, table, key, seq, op)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.spec import TableSpec, image_names


def op_rank(op: str = "op") -> Column:
    """Tie-break of changes at one ``seq``: a snapshot read loses to any log
    change, and a delete of a key comes before a create of the same key, so
    r < d < c, u."""
    return F.when(F.col(op) == "r", F.lit(0)).when(F.col(op) == "d", F.lit(1)).otherwise(F.lit(2))


def key_columns(spec: TableSpec) -> list[Column]:
    """The change's key columns, ``key_<k>``: from the old image on a delete,
    the new image otherwise."""
    return [
        F.when(F.col("op") == "d", F.col(f"before_{k}")).otherwise(F.col(f"after_{k}")).alias(f"key_{k}")
        for k in spec.key
    ]


def with_key(feed: DataFrame, spec: TableSpec) -> DataFrame:
    return feed.select("*", *key_columns(spec))


def key_names(spec: TableSpec) -> list[str]:
    return [f"key_{k}" for k in spec.key]


def null_image(spec: TableSpec, side: str) -> list[Column]:
    return [F.lit(None).cast(c.dtype).alias(f"{side}_{c.name}") for c in spec.columns]


def image_from_row(spec: TableSpec, side: str, prefix: str = "") -> list[Column]:
    """Row columns ``<prefix><col>`` renamed to image columns ``<side>_<col>``."""
    return [F.col(f"{prefix}{c.name}").cast(c.dtype).alias(f"{side}_{c.name}") for c in spec.columns]


def to_change_events(
    images: DataFrame,
    spec: TableSpec,
    op: Column | str,
    seq: Column | int,
    db: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Wrap (before, after) image pairs in change envelopes.

    ``images`` carries ``before_*`` and ``after_*`` columns.  A pair whose key
    differs between the images is a key change: it becomes a ``d`` of the old
    key and a ``c`` of the new key at the same position, as the connector
    publishes it.  Other columns of ``images`` are carried along.
    """
    op_col = F.col(op) if isinstance(op, str) else op
    seq_col = seq if isinstance(seq, Column) else F.lit(seq).cast("bigint")
    before_key = F.struct(*[F.col(f"before_{k}") for k in spec.key])
    after_key = F.struct(*[F.col(f"after_{k}") for k in spec.key])
    has_both = reduce(
        lambda a, b: a & b,
        [F.col(f"before_{k}").isNotNull() & F.col(f"after_{k}").isNotNull() for k in spec.key],
    )
    key_change = has_both & ~before_key.eqNullSafe(after_key)
    ops = F.when(key_change, F.array(F.lit("d"), F.lit("c"))).otherwise(F.array(op_col))
    carried = [c for c in images.columns if c not in image_names(spec, "before") + image_names(spec, "after")]
    carried = [c for c in carried if c not in ("op", "seq", "db", "table")]
    exploded = images.select(
        *carried,
        *[F.col(n) for n in image_names(spec, "before") + image_names(spec, "after")],
        key_change.alias("_key_change"),
        F.explode(ops).alias("_op"),
        seq_col.alias("_seq"),
        (F.lit(db) if db is not None else F.col("db")).alias("_db"),
        (F.lit(table) if table is not None else F.col("table")).alias("_table"),
    )
    split_create = F.col("_key_change") & (F.col("_op") == "c")
    split_delete = F.col("_key_change") & (F.col("_op") == "d")
    before = [
        F.when(split_create, F.lit(None).cast(c.dtype)).otherwise(F.col(f"before_{c.name}")).alias(f"before_{c.name}")
        for c in spec.columns
    ]
    after = [
        F.when(split_delete, F.lit(None).cast(c.dtype)).otherwise(F.col(f"after_{c.name}")).alias(f"after_{c.name}")
        for c in spec.columns
    ]
    return exploded.select(
        F.col("_db").alias("db"),
        F.col("_table").alias("table"),
        F.col("_op").alias("op"),
        F.col("_seq").alias("seq"),
        *before,
        *after,
        *carried,
    )


def rows_as_changes(rows: DataFrame, spec: TableSpec, op: str, seq: int, db: str | None = None,
                    table: str | None = None) -> DataFrame:
    """Table rows as single-image changes: ``c`` or ``r`` put the row in the
    after image, ``d`` in the before image."""
    if op == "d":
        imgs = rows.select(*image_from_row(spec, "before"), *null_image(spec, "after"))
    else:
        imgs = rows.select(*null_image(spec, "before"), *image_from_row(spec, "after"))
    return imgs.select(
        F.lit(db if db is not None else spec.db).alias("db"),
        F.lit(table if table is not None else spec.table).alias("table"),
        F.lit(op).alias("op"),
        F.lit(seq).cast("bigint").alias("seq"),
        *image_names(spec, "before"),
        *image_names(spec, "after"),
    )


def snapshot_then_changes(snapshot: DataFrame, changes: DataFrame, spec: TableSpec, cut_seq: int) -> DataFrame:
    """One feed without gap or overlap: every snapshot row as an ``r`` at the
    cut, then only the changes logged after the cut (repeats kept)."""
    reads = rows_as_changes(snapshot, spec, "r", cut_seq)
    later = changes.where(F.col("seq") > F.lit(cut_seq))
    return reads.unionByName(later.select(*reads.columns))


def filter_captured(changes: DataFrame, databases: str, tables: str, db: Column | str = "db",
                    table: Column | str = "table") -> DataFrame:
    """Keep changes whose database matches an entry of ``databases`` and whose
    ``db.table`` matches an entry of ``tables``.  Both are comma-separated
    regexes matched against the whole name, ignoring case, as the connector's
    include lists are."""
    db_col = F.col(db) if isinstance(db, str) else db
    tbl_col = F.col(table) if isinstance(table, str) else table
    return changes.where(
        db_col.rlike(include_pattern(databases))
        & F.concat_ws(".", db_col, tbl_col).rlike(include_pattern(tables))
    )


def include_pattern(include_list: str) -> str:
    alts = [p.strip() for p in include_list.split(",") if p.strip()]
    return "(?i)^(?:" + "|".join(f"(?:{a})" for a in alts) + ")$"


def topic_parts(topic: Column | str = "topic") -> tuple[Column, Column, Column]:
    """Split ``<prefix>.<db>.<table>`` into its three names."""
    t = F.col(topic) if isinstance(topic, str) else topic
    parts = F.split(t, r"\.", 3)
    return parts.getItem(0), parts.getItem(1), parts.getItem(2)


def route_topics(changes: DataFrame, prefix: str, spec: TableSpec) -> DataFrame:
    """Give each change its topic ``<prefix>.<db>.<table>`` and its primary
    key (``key_<k>`` columns), taken from the old image when there is no new
    one (deletes)."""
    keys = [
        F.coalesce(F.col(f"after_{k}"), F.col(f"before_{k}")).alias(f"key_{k}") for k in spec.key
    ]
    return changes.select(
        F.concat_ws(".", F.lit(prefix), F.col("db"), F.col("table")).alias("topic"), *keys, "*"
    )


def add_tombstones(records: DataFrame, value_col: str | None = "value") -> DataFrame:
    """Follow every delete record with a tombstone: the same key and position,
    op ``d``, ``tombstone`` true and a null value.  Each delete, repeats
    included, gets its own tombstone; other records get none."""
    exploded = records.select(
        "*",
        F.explode(
            F.when(F.col("op") == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        ).alias("tombstone"),
    )
    if value_col and value_col in records.columns:
        exploded = exploded.withColumn(
            value_col, F.when(F.col("tombstone"), F.lit(None).cast("string")).otherwise(F.col(value_col))
        )
    return exploded


def delivery_order(seq: str = "seq") -> list[Column]:
    """Order of one key's records: log position, a delete before a create at
    one position, and a tombstone right after its delete."""
    return [F.col(seq), F.when(F.col("op") == "d", 0).otherwise(1), F.col("tombstone").cast("int")]


def order_for_delivery(records: DataFrame, key_cols: list[str], partitions: int | None = None,
                       topic: str | None = "topic") -> DataFrame:
    """Place each key's records in one partition, in log order, and number
    them (``position`` from 1).  Records of different keys keep no order
    relative to one another, so the work spreads over all partitions.

    With ``partitions`` the records are hash-partitioned by key into that
    many partitions; otherwise an existing partitioning by (a subset of) the
    key is kept, and the numbering window adds a shuffle only when there is
    none.  The final sort is the window's own order, so it costs nothing."""
    part_cols = ([topic] if topic else []) + key_cols
    placed = records.repartition(partitions, *key_cols) if partitions else records
    w = Window.partitionBy(*part_cols).orderBy(*delivery_order())
    numbered = placed.withColumn("position", F.row_number().over(w).cast("bigint"))
    return numbered.sortWithinPartitions(*part_cols, *delivery_order())


def identity_columns(spec: TableSpec) -> list[str]:
    return ["db", "table", *key_names(spec), "seq", "op"]


def drop_redelivered(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the repeated copies that at-least-once delivery leaves.  A change
    is identified by database, table, key, position and op; copies are
    identical, so any one may stay.  Changes that share a position but not a
    key (a snapshot, a key change) are all kept."""
    keyed = changes if all(k in changes.columns for k in key_names(spec)) else with_key(changes, spec)
    return keyed.dropDuplicates(identity_columns(spec))
