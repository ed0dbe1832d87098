"""Where jobs keep their outputs and state.

Jobs that write tables, topic folders or streaming checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path, so that a lost executor or a restarted driver finds them
again.  Each run takes a fresh sub-folder; what a job's next run must find has a
fixed one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            conf = current
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return conf.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which the runs of ``job`` over ``source`` leave their resume points."""
    return f"{shared_dir(spark)}/tidemark/state/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist.  Any other error
    (a refused or failed listing) stops the job: taking it for an empty folder
    would overwrite or renumber what is there."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
