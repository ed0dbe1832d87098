"""Dropping lines that an earlier line repeats, word for word or but for one word.

Two lines are within one edit exactly if they are equal after one word is deleted
from one or both.  So each line is written down once for each word it could lose,
as a hash; lines that share such a variant are checked word by word, and only the
earliest stays.  Lines that share neither their first nor their second half with
another cannot be that close and write no variants.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import small
from tidemark.session import run_dir
from tidemark.sources.tables import table_path

#: Shorter lines are never dropped: greetings, brackets and list marks may recur.
LEAST_WORDS = 5
#: From this length on one word may differ.
NEAR_WORDS = 10


def _lines(docs: DataFrame) -> DataFrame:
    """(id, mark, key, place, line, n) of each line long enough to drop; ``n`` counts
    its words, which single spaces part.  ``place`` orders lines by document and
    position; ``mark`` names a line in its document."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    place = F.coalesce("id", F.lit(-(2**63))).cast("decimal(38,0)") * F.lit(2**32).cast("decimal(12,0)") + F.col("at")
    n = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return lines.withColumn("n", n).where(f"n >= {LEAST_WORDS} and trim(line) != ''").select(
        "id", F.xxhash64("at", "line").alias("mark"), F.xxhash64("line").alias("key"), place.cast("decimal(38,0)").alias("place"), "line", "n")


def _halves() -> list[Column]:
    """Keys of both halves of a line, cut as for its own length and for one word
    less: two lines within one edit share one of them."""
    n, words = F.col("n"), lambda line, k: F.call_function("substring_index", F.col(line), F.lit(" "), k)
    cuts = [(x / 2).cast("int") for x in (n, n - 1)]
    starts = [F.xxhash64(F.lit(0), c, words("line", c)) for c in cuts]
    ends = [F.xxhash64(F.lit(1), m, words("line", -m)) for m in (n - cuts[0], n - 1 - cuts[1])]
    return [F.when(n >= NEAR_WORDS, half).alias(f"half{i}") for i, half in enumerate(starts + ends)]


def _without(words: Column, at: Column) -> Column:
    """The words but the one at ``at``, counted from 0."""
    return F.concat(F.slice(words, F.lit(1), at), F.slice(words, at + 2, F.size(words)))


def _sums(seed: int, ordered: bool) -> tuple[Column, Column]:
    """A sum over hashes of a line's words, and the part of the word ``word`` at
    ``at`` in it; ``ordered`` hashes a word together with its place."""
    part = lambda w, at: F.shiftrightunsigned(F.xxhash64(F.lit(seed), w, *[at] * ordered), 22)  # 42 bits: sums of two million words fit
    return F.aggregate(F.transform("words", part), F.lit(0).cast("bigint"), lambda s, x: s + x), part(F.col("word"), F.col("at"))


def _variants(lines: DataFrame) -> DataFrame:
    """One row per line and word that it could lose: ``rest`` stands for the other
    words in any order, ``fixed`` for the other words each at its place.  Of equal
    words in a row, losing any leaves the same line; only the first has a ``rest``."""
    sums = [_sums(seed, seed > 2) for seed in (1, 2, 3, 4)]
    marked = F.transform("words", lambda w, at: F.struct(w.alias("word"), F.get("words", at - 1).eqNullSafe(w).alias("again")))
    each = lines.select("place", marked.alias("words"), *[total.alias(f"s{i}") for i, (total, _) in enumerate(sums)]).select(
        "place", *[f"s{i}" for i in range(4)], F.posexplode("words").alias("at", "w")).select("*", "w.*")
    less = [F.col(f"s{i}") - part for i, (_, part) in enumerate(sums)]
    return each.select("place", "at", F.when(~F.col("again"), F.xxhash64(*less[:2])).alias("rest"), F.xxhash64("at", *less[2:]).alias("fixed"))


def _near_copies(lines: DataFrame) -> DataFrame:
    """Places of the lines that an earlier line equals but for one word."""
    variants = _variants(lines)
    changed = variants.select("place", "at", "fixed")
    shared = small(changed.groupBy("fixed").count().where("count > 1").select("fixed").checkpoint())
    changed = changed.join(shared, "fixed").checkpoint()
    first = changed.groupBy("fixed").agg(F.min("place").alias("earliest"))
    swapped = changed.join(first, "fixed").where("earliest < place").select("place", F.col("earliest").alias("other"), "at", F.col("at").alias("other_at"))

    # Sums find the lines that may be another one less a word; only the order of the words tells which are.
    whole = lines.select("place", F.xxhash64(*[_sums(seed, False)[0] for seed in (1, 2)]).alias("rest"), F.xxhash64("words").alias("line"))
    sums = small(whole.select("rest").distinct().checkpoint())
    less = variants.select("place", "at", "rest").join(sums, "rest").join(lines.select("place", "words"), "place").select(
        "place", "at", F.xxhash64(_without(F.col("words"), F.col("at"))).alias("line")).checkpoint()
    shorter = whole.groupBy("line").agg(F.min("place").alias("short"))
    met = less.join(shorter, "line").checkpoint()
    longer = met.groupBy("line", "short").agg(F.min_by(F.struct("place", "at"), "place").alias("long"))
    every = met.where("short < place").select("place", F.col("short").alias("other"), "at", F.lit(None).cast("int").alias("other_at"))
    after = whole.join(longer, "line").where("long.place < place")
    added = after.select("place", F.col("long.place").alias("other"), F.lit(None).cast("int").alias("at"), F.col("long.at").alias("other_at"))

    pairs = swapped.unionAll(every).unionAll(added).distinct()
    texts = lines.select("place", "words")
    both = pairs.join(texts, "place").join(texts.select(F.col("place").alias("other"), F.col("words").alias("other_words")), "other")
    left = lambda words, at: F.when(F.col(at).isNull(), F.col(words)).otherwise(_without(F.col(words), F.col(at)))
    return both.where(left("words", "at") == left("other_words", "other_at")).select("place").distinct()


def drop_repeated_lines(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, less each line that an earlier line
    repeats; ``n_dropped_lines`` counts them.

    A column of that name is replaced.  Earlier means a smaller id, then a place further up; ids are whole numbers and
    a null id comes first.  Rows that share an id count as one document, so their
    equal lines at equal places all stay.  A line is also dropped if the earlier
    one is itself dropped for a third.  Null and empty texts stay as they are.
    Lines to compare are kept in ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    lines = _lines(rows)
    keyed = lines.select("key", "place", *_halves())
    keyed.groupBy("key").agg(F.min("place").alias("place"), F.count("*").alias("n"), *[F.min(f"half{i}").alias(f"half{i}") for i in range(4)]).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    half = distinct.select("key", F.explode(F.array(*[f"half{i}" for i in range(4)])).alias("half")).where("half is not null")
    shared = half.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b").select("half")
    close = half.join(shared, "half").select("key").distinct().join(distinct.select("key", "place"), "key").select("key", "place").checkpoint()
    lines.select("key", "place", F.split("line", " ").alias("words")).join(small(close), ["key", "place"]).dropDuplicates(["place"]).write.parquet(f"{folder}/compared")
    copies = _near_copies(spark.read.parquet(f"{folder}/compared")).withColumn("is_copy", F.lit(True))

    found = distinct.select("key", "n", F.col("place").alias("first")).join(copies.withColumnRenamed("place", "first"), "first", "left").where("n > 1 or is_copy")
    found = small(found.select("key", "first", F.coalesce("is_copy", F.lit(False)).alias("is_copy")).checkpoint())
    dropped = lines.select("id", "mark", "key", "place").join(found, "key").where("is_copy or place > first").groupBy("id").agg(F.collect_set("mark").alias("marks"))
    # The documents' columns travel in one struct, so none of their names can clash with those used here.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("bigint").alias("of"), F.col(text_col).alias("text"))
    joined = packed.join(dropped, packed["of"].eqNullSafe(dropped["id"]), "left")
    every, whole = F.split("text", "\n"), F.col("marks").isNull()
    kept = F.filter(F.transform(every, lambda line, at: F.struct(line.alias("line"), F.array_contains("marks", F.xxhash64(at, line)).alias("drop"))), lambda x: ~x["drop"])
    text = F.when(whole, F.col("text")).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    n = F.when(whole, 0).otherwise(F.size(every) - F.size(kept)).cast("bigint")
    left = joined.select("row", text.alias("left"), n.alias("n"))
    return left.select(*[F.col("left" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns if c != "n_dropped_lines"], F.col("n").alias("n_dropped_lines"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that earlier ones hold."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, run_dir(spark, "line_dedup"))
