"""Synthetic activity built from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.synth import synthesize_activity
from tidemark.sources.tables import read_products, table_path


def synthesize_activity_job(spark: SparkSession, root: str, rows: int = 1_000_000, seed: int = 42) -> DataFrame:
    """A million reproducible activity rows drawn over the storable catalog."""
    return synthesize_activity(spark, rows, read_products(spark, table_path(root, "products")), seed=seed)
