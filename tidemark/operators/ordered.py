"""Ordered scans within groups that stay balanced when one group is hot.

"The next row of my key" and "the largest value of my key so far" are
window functions, and a window partitioned by the group alone sends a whole
group to one task.  Here rows are range partitioned on (group, order), so a
hot group is cut into several contiguous pieces in consecutive partitions;
the window runs per (partition, group), and the little that crosses a
partition boundary (the first row of the next partition, the running maximum
of earlier partitions) comes from a small table with one row per partition
or per (partition, group).  The rows are checkpointed once so every step
reads the same partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _ranged(df: DataFrame, group: list[str], order: list, partitions: int | None) -> DataFrame:
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *group, *order).sortWithinPartitions(*group, *order)
    return ranged.select("*", F.spark_partition_id().alias("_p")).checkpoint()


def next_in_group(df: DataFrame, group: list[str], order: list, values: dict[str, str],
                  partitions: int | None = None) -> DataFrame:
    """Add, for each row, ``out`` = the ``src`` value of the next row of its
    group in ``order`` (null for the group's last row), for each
    ``out: src`` in ``values``."""
    t = _ranged(df, group, order, partitions)
    w = Window.partitionBy("_p", *group).orderBy(*order)
    local = t.select(
        "*", *[F.lead(src).over(w).alias(out) for out, src in values.items()],
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
    )
    head = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)],
                    *[F.col(src).alias(f"v{i}") for i, src in enumerate(values.values())])
    first_order = F.struct(*[F.col(g) for g in group], *[o if not isinstance(o, str) else F.col(o) for o in order])
    firsts = t.groupBy("_p").agg(F.min_by(head, first_order).alias("_f"))
    nexts = firsts.select("_p", F.lead("_f").over(Window.orderBy("_p")).alias("_nf"))
    j = local.join(F.broadcast(nexts), "_p", "left")
    same = reduce(lambda a, b: a & b, [F.col(f"_nf.g{i}").eqNullSafe(F.col(g)) for i, g in enumerate(group)])
    carried = F.col("_last") & F.col("_nf").isNotNull() & same
    for i, out in enumerate(values):
        j = j.withColumn(out, F.when(carried, F.col(f"_nf.v{i}")).otherwise(F.col(out)))
    return j.drop("_p", "_last", "_nf")


def max_before_in_group(df: DataFrame, group: list[str], order: list, value: str, out: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the largest ``value`` among the earlier rows of the same
    group in ``order`` (null for the group's first row)."""
    t = _ranged(df, group, order, partitions)
    before = Window.partitionBy("_p", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = t.withColumn("_lm", F.max(value).over(before))
    piece = t.groupBy("_p", *group).agg(F.max(value).alias("_pm"))
    earlier = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    carry = piece.select("_p", *group, F.max("_pm").over(earlier).alias("_cm"))
    j = local.join(carry, ["_p", *group], "left")
    return j.withColumn(out, F.greatest("_lm", "_cm")).drop("_p", "_lm", "_cm")
