"""Table rules on the write path: conform, check, enrich, number, compare.

The activity table declares every column NOT NULL, bounds two strings and
stores a 32-bit price; the database would enforce that.  Here the rules are
column expressions, so a batch is checked in one pass and bad rows are set
aside with their reasons instead of stopping the load at the first one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions import is_finite_float, strict_bigint
from tidemark.spec import TableSpec


def cast_value(c: Column, dtype: T.DataType) -> Column:
    """Cast by the table's rules: integers from text need a plain signed
    decimal (after trimming ASCII white space); other casts that fail give
    null rather than an error."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(strict_bigint(c.cast("string")).try_cast(dtype))
    return c.try_cast(dtype)


def conform(df: DataFrame, spec: TableSpec, columns: list[str] | None = None,
            carry: tuple[str, ...] = ()) -> DataFrame:
    """Select ``spec``'s columns by name, in declared order, cast to their
    declared types; a value that will not cast becomes null.  Columns named
    in ``carry`` ride along in front."""
    names = columns or spec.names
    out = []
    for n in names:
        c = spec.column(n)
        src = F.col(n)
        same = dict(df.dtypes).get(n) == c.dtype.simpleString()
        out.append((src if same else cast_value(src, c.dtype)).alias(n))
    return df.select(*[F.col(c) for c in carry], *out)


def violations(spec: TableSpec, columns: list[str]) -> Column:
    """Array of ``struct(column, reason)`` for one candidate row, first reason
    per column: ``null`` (absent where the table forbids it), ``cast``
    (present but not castable), ``length`` (too many characters) and
    ``not_finite`` (NaN or infinite float).  A nullable column may be absent."""
    checks = []
    for n in columns:
        c = spec.column(n)
        raw_c = F.col(f"_raw_{n}")
        val = F.col(n)
        reason = F.when(raw_c.isNull(), F.lit("null")).when(val.isNull(), F.lit("cast"))
        if c.max_chars is not None:
            reason = reason.when(F.length(val) > c.max_chars, F.lit("length"))
        if isinstance(c.dtype, (T.FloatType, T.DoubleType)):
            reason = reason.when(~is_finite_float(val), F.lit("not_finite"))
        if c.nullable:
            reason = F.when(raw_c.isNotNull(), reason)
        checks.append(F.when(reason.isNotNull(), F.struct(F.lit(n).alias("column"), reason.alias("reason"))))
    return F.array_compact(F.array(*checks))


def split_violations(candidates: DataFrame, spec: TableSpec, columns: list[str],
                     carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Check candidate rows against ``spec``.

    ``candidates`` holds, for each checked column ``c``, the raw value as
    ``_raw_c`` and the typed value as ``c``.  Returns ``(valid, rejected)``:
    valid rows with the typed columns, and one rejected row per violated
    column with ``column`` and ``reason``, repeats kept.
    """
    with_v = candidates.withColumn("_violations", violations(spec, columns))
    valid = with_v.where(F.size("_violations") == 0).select(*carry, *columns)
    rejected = with_v.where(F.size("_violations") > 0).select(
        *carry, F.explode("_violations").alias("_v")
    ).select(*carry, F.col("_v.column").alias("column"), F.col("_v.reason").alias("reason"))
    return valid, rejected


def attach_product(events: DataFrame, catalog: DataFrame, product_id: str = "product_id",
                   name: str = "product_name", price: str = "product_price",
                   price_type: T.DataType = T.FloatType()) -> DataFrame:
    """Copy name and price from the catalog onto each event by product id;
    unknown products get nulls.  Spark broadcasts a catalog whose size in bytes
    allows it, and splits hot products of a larger one."""
    cat = catalog.select(
        F.col(product_id).alias("_cat_id"),
        F.col(name).alias("_cat_name"),
        F.col(price).cast(price_type).alias("_cat_price"),
    )
    j = events.join(cat, F.col(product_id) == F.col("_cat_id"), "left")
    return j.drop("_cat_id").withColumnRenamed("_cat_name", name).withColumnRenamed("_cat_price", price)


def within_keys(table: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``table`` whose leading key lies between the lowest and highest
    of ``batch``.  The range reaches the scan, so files and row groups beyond it are
    not read: for new ids after the table's highest, none are."""
    key = spec.key[0]
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return table.where(F.lit(False) if low is None else F.col(key).between(F.lit(low), F.lit(high)))


def key_conflicts(batch: DataFrame, spec: TableSpec, existing: DataFrame | None = None) -> DataFrame:
    """Keys of ``batch`` that repeat within it or already exist in
    ``existing``: one row per such key with ``n_batch`` and ``in_table``."""
    keys = list(spec.key)
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_batch"))
    if existing is None:
        return counts.where(F.col("n_batch") > 1).withColumn("in_table", F.lit(False))
    present = within_keys(existing.select(*keys), batch, spec).withColumn("_present", F.lit(True))
    flagged = counts.join(present, keys, "left").select(
        *keys, "n_batch", F.coalesce(F.col("_present"), F.lit(False)).alias("in_table")
    )
    return flagged.where((F.col("n_batch") > 1) | F.col("in_table"))


ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in its low 33 bits


def assign_ids(rows: DataFrame, order_by: list[str], start: Column | int, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Give rows increasing, gap-free ids ``start + 1 ...`` in ``order_by``
    order, the same at any partitioning.

    A global row number would run in one task.  Instead the rows are range
    partitioned on ``order_by`` (boundaries from a sample, so partitions are
    balanced and even a burst within one second is split), sorted within each
    partition, and numbered there: the low bits of
    ``monotonically_increasing_id`` are the row's place in its partition.
    The small table of per-partition counts gets a running sum, which is each
    partition's offset.  ``order_by`` must be a total order up to identical
    rows.  The numbered rows are checkpointed once, so the counts and the
    numbering read the same partitioning: two range exchanges over the same
    input may sample different boundaries, and a recomputed partition after
    a lost executor must not move rows.  The input is shuffled once.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    ranged = rows.repartitionByRange(*([partitions] if partitions else []), *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), ROW_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_p")
    return numbered.withColumn(id_col, (start_col + F.col("_offset") + local + F.lit(1)).cast("bigint")).drop(
        "_p", "_m", "_offset"
    )


def diff_snapshots(old: DataFrame, new: DataFrame, spec: TableSpec, seq: int) -> DataFrame:
    """Net changes between two versions of a table: ``c`` for keys only in
    ``new``, ``d`` for keys only in ``old``, ``u`` where any column differs
    (strings by code point, floats by value); identical rows emit nothing."""
    keys = list(spec.key)
    o = old.select(*[F.col(n).alias(f"before_{n}") for n in spec.names], *[F.col(k).alias(f"_k_{k}") for k in keys])
    n = new.select(*[F.col(c).alias(f"after_{c}") for c in spec.names], *[F.col(k).alias(f"_j_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(f"_k_{k}") == F.col(f"_j_{k}") for k in keys])
    j = o.join(n, cond, "full_outer")
    in_old = F.col(f"_k_{keys[0]}").isNotNull()
    in_new = F.col(f"_j_{keys[0]}").isNotNull()
    same = reduce(
        lambda a, b: a & b,
        [_same_value(F.col(f"before_{c.name}"), F.col(f"after_{c.name}"), c.dtype) for c in spec.columns],
    )
    op = F.when(in_old & ~in_new, F.lit("d")).when(~in_old & in_new, F.lit("c")).when(~same, F.lit("u"))
    out = j.select(
        *[F.coalesce(F.col(f"_j_{k}"), F.col(f"_k_{k}")).alias(k) for k in keys],
        op.alias("op"), F.lit(seq).cast("bigint").alias("seq"),
        *[F.col(f"before_{c}") for c in spec.names], *[F.col(f"after_{c}") for c in spec.names],
    )
    return out.where(F.col("op").isNotNull())


def _same_value(a: Column, b: Column, dtype: T.DataType) -> Column:
    """Exact equality with nulls equal; NaN equals NaN (Spark's float rule)."""
    return a.eqNullSafe(b)
