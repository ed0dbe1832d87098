"""Groups of documents with exactly the same text.

Each partition counts the fingerprints of its texts in counting quotient filters.
A filter gives its fingerprints back in order, so filters of all partitions merge
without loss, one range of fingerprints per task.  Only texts whose fingerprint
counts more than once are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path

#: Bits of a fingerprint; texts that share one by chance are told apart afterwards.
FINGERPRINT_BITS = 56
#: Fingerprints that a task holds at once, about: it builds or merges filters of that size.
TASK_FINGERPRINTS = 1_000_000


def to_filter(values: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes, bytes, bytes]:
    """A counting quotient filter of distinct ascending values below ``2**bits``.

    The high bits of a value (its quotient) are not stored: the first part has a 0
    for each step to the next quotient and a 1 for each value.  The second holds
    the remaining bits, the last two which values count more than once, and how often.
    """
    high = min(bits, max(1, int(len(values)).bit_length()))
    low = np.uint64(bits - high)
    runs = np.zeros((1 << high) + len(values), np.uint8)
    runs[(values >> low).astype(np.int64) + np.arange(len(values))] = 1
    rest = (values & np.uint64((1 << int(low)) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-int(low) // 8)]
    return np.packbits(runs).tobytes(), rest.tobytes(), np.packbits(counts > 1).tobytes(), counts[counts > 1].astype("<i8").tobytes()


def from_filter(n: int, runs: bytes, rest: bytes, repeated: bytes, times: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` values of a filter, ascending, and their counts."""
    high = min(bits, max(1, int(n).bit_length()))
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8), count=(1 << high) + n)) - np.arange(n)
    wide = np.zeros((n, 8), np.uint8)
    wide[:, : -(-(bits - high) // 8)] = np.frombuffer(rest, np.uint8).reshape(n, -1) if bits > high else 0
    counts = np.ones(n, np.int64)
    counts[np.unpackbits(np.frombuffer(repeated, np.uint8), count=n) == 1] = np.frombuffer(times, "<i8")
    return (quotient.astype(np.uint64) << np.uint64(bits - high)) | wide.reshape(-1).view("<u8"), counts


def repeated_fingerprints(prints: DataFrame, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """(fingerprint, n) of the fingerprints that occur more than once in the only
    column of ``prints``, whole numbers below ``2**bits``."""
    ranges = min(bits - 1, max(0, (prints.count() // TASK_FINGERPRINTS).bit_length()))
    low = bits - ranges
    names = ["range", "n", "runs", "rest", "repeated", "times"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters() -> Iterator[pa.RecordBatch]:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            number = (values >> np.uint64(low)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(values)]
            out = [(int(number[a]), b - a, *to_filter(values[a:b] & np.uint64((1 << low) - 1), counts[a:b], low)) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 2 + [pa.binary()] * 4)], names)

        held, n = [], 0
        for b in batches:
            if b.num_rows:
                held.append(b.column(0).to_numpy().astype(np.uint64))
                n += b.num_rows
            if n >= TASK_FINGERPRINTS:
                yield from filters()
                held, n = [], 0
        if held:
            yield from filters()

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        each = [from_filter(*row, low) for row in part[names[1:]].itertuples(index=False, name=None)]
        values, counts = (np.concatenate(x) for x in zip(*each))
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        total = np.add.reduceat(counts, first)
        found = values[first][total > 1].astype(np.int64) + (int(part["range"].iloc[0]) << low)
        return pd.DataFrame({"fingerprint": found, "n": total[total > 1]})

    filters = prints.mapInArrow(build, "range bigint, n bigint, runs binary, rest binary, repeated binary, times binary")
    return filters.groupBy("range").applyInPandas(merge, "fingerprint bigint, n bigint")


def group_exact_copies(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", bits: int = FINGERPRINT_BITS) -> DataFrame:
    """One row per document: id, ``keep_id`` (the largest id with the same text),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.

    A null text equals an empty one.  Rows that repeat the kept id and its text are
    all kept.  A null id is smaller than any other; rows of a text that has no
    other id are all kept.  An empty table gives no rows.  Other columns are
    ignored.  Fingerprints and groups are written to ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("fingerprint", F.shiftrightunsigned(F.xxhash64("text"), 64 - bits))
    rows.select("id", "fingerprint", F.unhex(F.sha2("text", 256)).alias("digest")).write.parquet(f"{folder}/fingerprints")
    signed = spark.read.parquet(f"{folder}/fingerprints")

    repeated_fingerprints(signed.select("fingerprint"), bits).select("fingerprint").write.parquet(f"{folder}/repeated")
    same = rows.join(spark.read.parquet(f"{folder}/repeated"), "fingerprint", "left_semi").groupBy("fingerprint", "text").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
    same.select("fingerprint", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "n").write.parquet(f"{folder}/groups")

    found = signed.join(spark.read.parquet(f"{folder}/groups"), ["fingerprint", "digest"], "left")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of exact copies and whether it is the one to keep."""
    return group_exact_copies(spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "exact_dedup"))
