"""Text quality as a ranking: documents get scores from preference pairs.

Bradley-Terry: the odds that one document beats another are the exponential of
their score difference.  Scores are linear in a few features of the text, fitted
by logistic loss on all pairs of a good and a bad document.  A quantile of the
scores, at the share of bad documents, then parts the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import in_short_batches
from tidemark.llm.labels import in_fold, known_labels
from tidemark.llm.words import words
from tidemark.sources.tables import table_path

#: Score from which a document counts as good.
THRESHOLD = 0.3
#: Documents of one label whose scores differ by less are summed up together while fitting.
SCORE_STEP = 0.05
FEATURES = 11

_LETTERS = bytes(c for c in range(256) if chr(c).isalpha() and c < 128 or c >= 128)
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_DIGITS = b"0123456789"


def features(text: str | None) -> list[float]:
    """Shares and logarithms that tell prose from junk; all finite, also for no text."""
    w, raw = words(text), (text or "").encode("utf-8", "replace")
    n, size = max(1, len(w)), max(1, len(raw))
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    symbols, repeats = count(_SYMBOLS) / size, sum(map(eq, w, w[1:])) / n
    marked = sum(1 for x in w if len(x) == 1 and not x.isalnum()) / n
    short = sum(1 for x in w if len(x) <= 3) / n
    distinct = math.log(max(1, len(set(w)))) / math.log(n + 1)
    return [math.log(n), math.sqrt(symbols), math.sqrt(repeats), math.sqrt(marked), short, distinct, len(b"".join(w)) / n / 10,
            count(_DIGITS) / size, count(_LETTERS) / size, (raw.count(b".") + raw.count(b",")) / n, raw.count(b"\n") / n]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def expanded(self, rows: np.ndarray) -> np.ndarray:
        """Standardised features and their squares, so that both ends can count as bad."""
        z = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.hstack([z, z * z / 4])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, THRESHOLD at the cut between bad and good."""
        z = self.expanded(rows) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)) * (1 / THRESHOLD - 1))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, FEATURES)


def newton_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """One step of Newton's method on the mean logistic loss over all pairs of a good
    and a bad document.  Each row sums up documents of nearly the same score: their
    number, features, and products of features."""
    d = len(weights)
    (n, x, xx), (m, y, yy) = ((t[:, 0], t[:, 1 : d + 1] / t[:, :1], t[:, d + 1 :].reshape(-1, d, d) / t[:, :1, None]) for t in (good, bad))
    lost = 1 / (1 + np.exp(np.clip((x @ weights)[:, None] - y @ weights, -30, 30)))
    pairs = np.outer(n / n.sum(), m / m.sum())
    wrong, curved = pairs * lost, pairs * lost * (1 - lost)
    across = x.T @ curved @ y
    bend = np.tensordot(curved.sum(1), xx, 1) + np.tensordot(curved.sum(0), yy, 1) - across - across.T
    return np.linalg.solve(bend + ridge * np.eye(d), wrong.sum(1) @ x - wrong.sum(0) @ y - ridge * weights)


def _featured(rows: DataFrame, keep: str) -> DataFrame:
    """``keep`` and the features of each row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(list(map(features, b.column(1).to_pylist())), pa.list_(pa.float64()))], [keep, "features"])

    return rows.select(keep, "text").mapInArrow(run, f"{keep} {rows.schema[keep].dataType.simpleString()}, features array<double>")


def _by_score(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Of good and of bad documents, the sums that ``newton_step`` takes, one row per
    ``SCORE_STEP`` of score: few rows, however many documents there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for b in batches:
            x = model.expanded(_matrix(b.column(1)))
            keys = np.column_stack([b.column(0).to_numpy(zero_copy_only=False) != 0, np.floor(x @ model.weights / SCORE_STEP)]).astype(np.int64)
            kinds, of = np.unique(keys, axis=0, return_inverse=True)
            for i, kind in enumerate(map(tuple, kinds.tolist())):
                own = x[of.reshape(-1) == i]
                found[kind] = found.get(kind, 0) + np.concatenate([[len(own)], own.sum(0), (own.T @ own).reshape(-1)])
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int64()), pa.array(list(found.values()), pa.list_(pa.float64()))], ["good", "step", "sums"])

    each = rows.select("label", "features").mapInArrow(run, "good bigint, step bigint, sums array<double>")
    sums = each.groupBy("good", "step").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    return tuple(np.array([r["sums"].toArray() for r in sums if r["good"] == kind]) for kind in (1, 0))


def fit_features(rows: DataFrame, steps: int = 30) -> QualityModel:
    """Fit on (label, features) rows, all of them: each pass sums them up where they
    lie.  Without both labels every document counts as good.  Numbers are rounded,
    so that the order in which rows are summed up does not show."""
    rows = rows.persist()
    try:
        size = rows.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 0).alias("bad"), Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("of")).first()
        if size["bad"] in (0, size["n"]):
            return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(2 * FEATURES), -1.0)
        model = QualityModel(size["of"]["mean"].toArray().round(9), size["of"]["std"].toArray().round(9) + 1e-6, np.zeros(2 * FEATURES), 0.0)
        for _ in range(steps):
            step = newton_step(*_by_score(rows, model), model.weights)
            model = replace(model, weights=(model.weights + step * min(1.0, 5 / (1e-9 + np.abs(step).max()))).round(9))
            if np.abs(step).max() < 1e-3:
                break

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield pa.RecordBatch.from_arrays([pa.array(model.expanded(_matrix(b.column(0))) @ model.weights)], ["z"])

        share = size["bad"] / size["n"]
        around = [max(0.0, share - 0.002), min(1.0, share + 0.002)]
        cut = rows.select("features").mapInArrow(run, "z double").agg(F.percentile_approx("z", around, 100_000).alias("cut")).first()["cut"]
        return replace(model, cut=sum(cut) / 2)
    finally:
        rows.unpersist()


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on (text, label) rows, all of them."""
    return fit_features(_featured(rows, "label"))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score`` from 0 to 1; null and empty texts
    are scored like any other, by the features of an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.array(list(map(features, b.column(1).to_pylist()))).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(rows))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


@in_short_batches
def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of all labelled documents outside the held-out fifth.  Labels are
    joined to features, so that no text crosses the network."""
    seen = docs.where(~in_fold("doc_id", 5, 0)).select(F.col("doc_id").alias("id"), "text")
    return fit_features(_featured(seen, "id").join(known_labels(labels, "quality"), "id").select("label", "features"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labelled ones;
    ``held_out`` marks the fifth that the model has not seen."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    return score_quality(docs, quality_model(docs, labels)).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
