"""Labels of documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import small


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts dealt by its id; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def known_labels(labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """(id, label) of every labelled id.  Rows without an id or a label take no
    part; of labels that disagree the higher counts."""
    given = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    return given.groupBy("id").agg(F.max("label").alias("label"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of every labelled document; equal texts stay, each with its own label."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(small(known_labels(labels, label, id_col)), "id").select("text", "label")
