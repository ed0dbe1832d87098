"""Joins that leave large texts where they are when the other side is small, and
short batches of texts for Python workers."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of narrow keys that may be sent to every executor (some 20 bytes each);
#: more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Spark's setting for the size of a batch of rows on its way to a Python worker.
#: By itself Spark counts rows alone, so that long texts make batches of any size.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20


def in_short_batches(job: Callable) -> Callable:
    """A function of a table that runs its Spark jobs itself, with no more than about
    BATCH_BYTES of rows at once in a Python worker; a longer row goes alone."""

    @wraps(job)
    def run(df: DataFrame, *args, **kwargs):
        conf = df.sparkSession.conf
        before = conf.get(BATCH_SETTING)
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
        try:
            return job(df, *args, **kwargs)
        finally:
            conf.set(BATCH_SETTING, before)

    return run


def small(df: DataFrame) -> DataFrame:
    """A stored table of narrow keys, marked for broadcast if its size allows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


@in_short_batches
def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is not in ``ids``, a table of that one column.
    Rows that share an id stay or go together; a null id is an id like others."""
    gone = small(ids.select(F.col(id_col).alias("_gone")).distinct().checkpoint())
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone"]), "left_anti")
