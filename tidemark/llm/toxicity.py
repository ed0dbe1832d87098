"""Toxic passages: the highest-scoring runs of words in a text.

Each word weighs its log-odds between toxic and clean documents, shrunk by a
Dirichlet prior.  One linear scan finds every maximal run, and the runs of clean
documents tell how often chance alone brings such a score (an extreme-value law).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labels import in_fold, labelled_texts
from tidemark.sources.tables import table_path

#: Weighted words at most; bounds the model that every task gets.
MOST_TERMS = 50_000
#: Words or word pairs that a task gathers before it hands them on.
MOST_AT_ONCE = 500_000
#: Log-odds from which a word counts (8 times likelier in toxic texts), and the
#: standard deviations by which they must exceed 0.
LEAST_WEIGHT = math.log(8)
LEAST_Z = 1.5
#: Different words that must stand before a weighted word, as a share of the
#: toxic documents that hold it: words of one copied text always follow the same.
LEAST_NEIGHBOURS = 0.3
#: Pseudo-documents that the prior spreads over the words by their overall frequency.
PRIOR_DOCUMENTS = 20.0
#: What each unweighted word between two weighted ones takes from a run.
GAP_COST = 0.5

#: Runs as good that chance brings to a text of the same length, at most, for a run
#: to be a toxic passage.
MOST_BY_CHANCE = 0.01

#: Bytes of a word's beginning that also count, for forms not seen before.
STEM_BYTES = 4

_SPLIT = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    return text.encode("utf-8", "replace").lower().translate(_SPLIT).split() if text else []


def maximal_runs(scored: list[tuple[int, float]], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """(first, last, score) of all maximal-scoring runs, in one pass.

    ``scored`` holds the places and positive weights of words, in order; each
    place between them costs ``gap_cost``.
    """
    runs: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest earlier run that starts lower
    total, place = 0.0, None
    for at, weight in scored:
        if place is not None:
            total -= gap_cost * (at - place - 1)
        before, total, place, first = total, total + weight, at, at
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][0] >= before:
                j = runs[j][4]
            if j < 0 or runs[j][1] >= total:
                runs.append((before, total, first, at, j))
                break
            before, first = runs[j][0], runs[j][2]
            del runs[j:]
    return [(first, last, after - before) for before, after, first, last, _ in runs]


def stem(term: bytes) -> bytes:
    """What stands for a longer word's beginning; no word looks like it."""
    return b"^" + term[:STEM_BYTES]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and stems, the law of the runs that clean texts hold by
    chance (``rate * words * exp(-decay * excess)`` with at least that score above the lowest), and how
    the logarithm of that number turns into a probability."""

    weights: dict[bytes, float]
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 1.0
    base: float = 0.0

    def runs(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        found, get = terms(text), self.weights.get
        return len(found), maximal_runs([(i, w) for i, t in enumerate(found) if (w := get(t) or get(stem(t)))])

    def surprise(self, n: int, best: float) -> float:
        """How unlikely chance is to bring a run that good: minus the logarithm
        of its expected number; 0 without a run."""
        return self.decay * (best - LEAST_WEIGHT) - math.log(self.rate * max(1, n)) if best else 0.0

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Probability that the text is toxic, by its best run, and all significant
        passages: (start, end) in code points, their score, and how many as good
        chance brings.  A model without weights finds nothing toxic."""
        if not self.weights:
            return 0.0, []
        n, runs = self.runs(text)
        z = self.slope * self.surprise(n, max((s for *_, s in runs), default=0.0)) + self.base
        found = [(first, last, s, chance) for first, last, s in runs if (chance := math.exp(-self.surprise(n, s))) <= MOST_BY_CHANCE]
        if found:
            data = text.encode("utf-8", "replace")
            places = [m.span() for m in _TERM.finditer(data)]
            chars = lambda end: len(data[:end].decode("utf-8"))
            found = [(chars(places[first][0]), chars(places[last][1]), s, chance) for first, last, s, chance in found]
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z)))), found


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope (not below 0) and intercept of a logistic curve, by Newton's method;
    ``n`` says how often each point occurs."""
    mean = np.average(x, weights=n)
    scale = math.sqrt(np.average((x - mean) ** 2, weights=n)) + 1e-9
    a = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w = w + np.clip(np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + ridge * np.eye(2), a.T @ (n * (y - p)) - ridge * w), -1, 1)
    slope = max(0.0, float(w[0])) / scale
    return slope, float(w[1]) - slope * mean


def fit_toxicity(rows: DataFrame, most_terms: int = MOST_TERMS) -> ToxicityModel:
    """Fit on (text, label) rows, all of them; a quarter only calibrates the scores.
    Without rows of both labels nothing tells them apart: no word has a weight, and
    no text is found toxic.  Repeated rows count once for the weights and each for
    itself when scores are calibrated."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            for label, words in enumerate(seen):
                yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array([label] * len(words), pa.int32()), pa.array(list(words.values()), pa.int64())], ["term", "label", "n"])
                words.clear()

        for b in batches:
            for text, label in zip(*(c.to_pylist() for c in b.columns)):
                seen[label > 0].update({b""}.union(found := terms(text), map(stem, found)))  # b"" counts the documents
                if len(seen[label > 0]) > MOST_AT_ONCE:
                    yield from counted()
        yield from counted()

    rows = rows.withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(4)) == 0).persist()
    fitted = rows.where("not calibrates").select("text", "label")
    each = fitted.distinct().mapInArrow(count, "term binary, label int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
    each = each.persist()
    size = each.where(F.length("term") == 0).first()
    if size is None or not size["toxic"] or not size["clean"]:
        rows.unpersist()
        return ToxicityModel({})
    prior = PRIOR_DOCUMENTS * (F.col("toxic") + F.col("clean")) / (size["toxic"] + size["clean"])
    odds = lambda c, n: F.log((F.col(c) + prior) / (n + PRIOR_DOCUMENTS - F.col(c) - prior))
    weighed = each.where(F.length("term") > 0).withColumn("weight", odds("toxic", size["toxic"]) - odds("clean", size["clean"])).withColumn(
        "z", F.col("weight") / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)))
    top = {bytes(r["term"]): r for r in weighed.where(f"weight >= {LEAST_WEIGHT} and z >= {LEAST_Z}").orderBy(F.desc("z"), "term").limit(most_terms).select("term", "weight", "toxic").collect()}
    each.unpersist()

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = set()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["term", "before"])
        for b in batches:
            for text in b.column(0).to_pylist():
                found = terms(text)
                pairs.update((x, before) for before, t in zip([b"", *found], found) for x in (t, stem(t)) if x in top)
                if len(pairs) > MOST_AT_ONCE:
                    yield as_batch()
                    pairs.clear()
        yield as_batch()

    varied = {bytes(r["term"]): r["n"] for r in fitted.where("label = 1").select("text").distinct().mapInArrow(neighbours, "term binary, before binary").distinct().groupBy("term").agg(F.count("*").alias("n")).collect()}
    model = ToxicityModel({t: r["weight"] for t, r in top.items() if varied.get(t, 0) >= LEAST_NEIGHBOURS * r["toxic"]})

    def best_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, runs = zip(*map(model.runs, b.column(1).to_pylist())) if b.num_rows else ((), ())
            scores = [[s for *_, s in r] for r in runs]
            excess = [round(1e9 * sum(s - LEAST_WEIGHT for s in each)) for each in scores]  # whole numbers add up to the same sum in any order
            best = [max(each, default=0.0) for each in scores]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(map(len, scores), pa.int64()), pa.array(excess, pa.int64()), pa.array(best, pa.float64())], ["label", "n", "runs", "excess", "best"])

    read = lambda rows: rows.select("label", "text").mapInArrow(best_runs, "label int, n bigint, runs bigint, excess bigint, best double").persist()
    rest = read(rows.where("calibrates"))
    if rest.select("label").distinct().count() < 2:  # very few rows
        rest.unpersist()
        rest = read(rows)
    chance = rest.where("label = 0").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "runs", "excess")]).first()
    decay = (chance["runs"] + 1) / (chance["excess"] / 1e9 + 1)  # exponential tail, with one excess of 1 assumed
    rate = (chance["runs"] + 1) / (1 + chance["n"])
    surprise = F.when(F.col("best") > 0, decay * (F.col("best") - LEAST_WEIGHT) - F.log(rate * F.greatest("n", F.lit(1)))).otherwise(0.0)
    points = rest.withColumn("x", surprise).groupBy(F.round("x", 3).alias("near"), "label").agg(
        F.count("*").alias("n"), (F.sum(F.round(F.col("x") * 1e9).cast("bigint")) / F.count("*") / 1e9).alias("x")).orderBy("near", "label").collect()
    rest.unpersist()
    rows.unpersist()
    return ToxicityModel(model.weights, rate, decay, *_logistic(*(np.array([r[c] for r in points], float) for c in ("x", "label", "n"))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` from 0 to 1, and ``passages``, all
    significant toxic ones with their place in code points, their score and
    ``by_chance``, the number of passages as good that a clean text of that length
    holds.  Null and empty texts score as low as others without a weighted word;
    an empty table gives no rows."""
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("by_chance", pa.float64())]))
    names = [passage.value_type.field(i).name for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores, found = zip(*map(model.score, b.column(1).to_pylist())) if b.num_rows else ((), ())
            found = [[dict(zip(names, p)) for p in each] for each in found]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores, pa.float64()), pa.array(found, passage)], ["id", "score", "passages"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double, passages array<struct<start: bigint, end: bigint, score: double, by_chance: double>>").withColumnRenamed("id", id_col)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labelled
    ones; ``held_out`` marks the quarter that the model has not seen."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    model = fit_toxicity(labelled_texts(docs, labels.where(~in_fold("doc_id", 4, 2)), "toxic"))
    return score_toxicity(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")
