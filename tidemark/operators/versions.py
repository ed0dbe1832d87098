"""Schema versions by log position.

The schema history lists each table definition with the position from which
it holds.  Tagging a change with the version in force is an as-of join:
versions become validity ranges ``[seq, next seq)`` per table, and each
change falls in exactly one range.  The history holds one row per DDL
statement, so it is tiny next to the feed.  Spark chooses the join by its size in
bytes: a usual history is broadcast and the feed stays where it is; for a very
large one both sides are shuffled by table, and a hot table's changes are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def version_ranges(history: DataFrame) -> DataFrame:
    """One row per (db, table, version) with ``from_seq`` and ``to_seq``
    (null for the version still in force).  Copies are dropped."""
    h = history.dropDuplicates(["db", "table", "version"])
    w = Window.partitionBy("db", "table").orderBy("seq", "version")
    return h.select(
        F.col("db").alias("_h_db"), F.col("table").alias("_h_table"), F.col("seq").alias("from_seq"),
        F.lead("seq").over(w).alias("to_seq"), "version", F.col("column_names").alias("columns"),
        "column_types",
    )


def schema_as_of(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``version``, ``columns`` and ``column_types`` of the schema in
    force at each change's ``seq`` (null when no version precedes it)."""
    in_range = (F.col("seq") >= F.col("from_seq")) & (F.col("to_seq").isNull() | (F.col("seq") < F.col("to_seq")))
    same = (F.col("db") == F.col("_h_db")) & (F.col("table") == F.col("_h_table"))
    return changes.join(version_ranges(history), same & in_range, "left").drop("_h_db", "_h_table", "from_seq", "to_seq")
