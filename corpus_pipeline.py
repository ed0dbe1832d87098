"""Preparing a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents that it keeps, with their columns; the last returns where each piece of
each document lies in the training sequences.  Between stages the documents are
written and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.frames import without
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.packing import packed_pieces
from tidemark.llm.quality import THRESHOLD, quality_model, score_quality
from tidemark.session import run_dir
from tidemark.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return without(docs, score_quality(docs, model).where(F.col("score") < THRESHOLD).select("doc_id"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold, and documents of which nothing is left."""
    left = drop_repeated_lines(docs, run_dir(spark, "pipeline_lines")).where("n_dropped_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = group_near_duplicates(docs, run_dir(spark, "pipeline_copies"), least=0.8)
    return without(docs, groups.where("not kept").select("doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_pieces(docs)


STAGES = [("quality", keep_good), ("line_dedup", drop_lines), ("near_duplicates", keep_one_of_each), ("decontamination", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = run_dir(spark, "corpus_pipeline"), spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
