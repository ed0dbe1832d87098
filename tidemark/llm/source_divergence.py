"""How far the words of each source differ from those of other sources.

Identical texts of a language are collapsed first, with the number of copies in
each source, so every text is split into words once and its counts are weighted.
Sources are then compared in pairs, only by the words that both hold; what words
of one source alone and of neither add follows from counts of counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
LISTED_TERMS = 10
#: Counted terms that a task holds before it hands them on.
HELD_TERMS = 500_000

#: ASCII letters in lower case and all other characters' bytes; the rest parts terms.
_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, and of characters beyond ASCII."""
    return text.translate(_LETTERS).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) from (lang, text, copies by source), summed
    as far as a task's memory allows."""
    held, size = {}, 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            same = [pa.array([v], pa.string()).take(pa.array([0] * len(n), pa.int32())) for v in (lang, source)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])

    for b in batches:
        for lang, text, copies in zip(*(c.to_pylist() for c in b.columns)):
            found = Counter(terms(text))
            for c in copies:
                n, docs = held.setdefault((lang, c["source"]), (Counter(), Counter()))
                size -= len(n)
                times = c["copies"]
                for term, k in found.items():
                    n[term] += k * times
                    docs[term] += times
                size += len(n)
            if size >= HELD_TERMS:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def share(n: Column | str, total: str, size: str) -> Column:
    """Smoothed billionths of all ``total`` words that ``n`` words are, rounded
    down, plus one; ``size`` is the number of different terms."""
    n = F.col(n) if isinstance(n, str) else n
    return F.expr("1") + F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"), (F.col(total) + 2 * F.col(size)).cast("decimal(20,0)"))


def distance(p: str, q: str) -> str:
    """SQL for how far two shares are apart: their squared difference by their sum."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def audit_sources(docs: DataFrame, folder: str, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS,
                  lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` lists every other source of the language by the summed distance of
    all terms' shares, the most different first.  Part ``term`` lists up to
    ``listed`` terms that the source uses more than its language does, by distance.
    Ties go by item.  Terms in fewer than ``least_documents`` documents of the
    language do not count; without any left, pairs have the value 0.

    A null language, source or text is an empty string; repeated rows each count.
    An empty table gives no rows; other columns are ignored.  Counts are written to ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))

    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("copies"))
    once = rows.groupBy("lang", "digest").agg(F.any_value("text").cast("binary").alias("text"))
    counted = once.join(copies, ["lang", "digest"]).select("lang", "text", "copies").mapInArrow(
        count_terms, "lang string, source string, term binary, n bigint, docs bigint")
    # Counts are summed already as far as they can be; dealt by term alone, they need no second shuffle for the sums over sources.
    each = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")  # one row per source
    each = each.select("lang", "source", F.col("term").cast("string").alias("term"), "n", F.sum("n").over(of_term).alias("n_lang"), F.sum("docs").over(of_term).alias("docs"),
                       (F.min("source").over(of_term) == F.col("source")).alias("first"))
    each.where(F.col("docs") >= least_documents).drop("docs").write.parquet(f"{folder}/terms")
    each = spark.read.parquet(f"{folder}/terms")

    langs = each.groupBy("lang").agg(F.sum("n").alias("total_lang"), F.count_if("first").alias("size"))
    sources = rows.select("lang", "source").distinct().join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "total_lang", "size"])
    unseen = F.when(F.col("size") > 0, share(F.lit(0), "total", "size")).otherwise(1)
    sources.withColumn("unseen", unseen).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    each = each.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "size"))

    over = each.withColumn("q", share("n_lang", "total_lang", "size")).where("p > q")
    top = over.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(distance("p", "q")).alias("value"))

    one, two = (sources.select("lang", "size", F.col("source").alias(s), F.col("unseen").alias(f"{s}0")) for s in ("a", "b"))
    neither = one.join(two.drop("size"), "lang").where("a < b").select("lang", "a", "b", F.expr(f"size * {distance('a0', 'b0')}").alias("value"))
    alike = each.groupBy("lang", F.col("source").alias("a"), F.col("unseen").alias("a0"), "p").agg(F.count("*").alias("terms"))
    either = alike.join(two, "lang").where("a != b").select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.expr(f"terms * ({distance('p', 'b0')} - {distance('a0', 'b0')})").alias("value"))
    x, y = (each.select("lang", "term", F.col("source").alias(s), F.col("p").alias(f"{s}1"), F.col("unseen").alias(f"{s}0")) for s in ("a", "b"))
    both = x.join(y, ["lang", "term"]).where("a < b").select(
        "lang", "a", "b", F.expr(f"{distance('a1', 'b1')} - {distance('a1', 'b0')} - {distance('a0', 'b1')} + {distance('a0', 'b0')}").alias("value"))
    apart = neither.unionByName(either).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("side")
    pairs = apart.select("lang", "value", sides).select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return top.select("*", rank).where(F.col("rank") <= listed).unionByName(pairs.select("*", rank))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each source's words differ from those of its language and of each other source."""
    return audit_sources(spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "source_divergence"))
