"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor's own disk or memory, so losing executors costs only running tasks.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from firmscope.sources import folders

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="firmscope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application or current scope exits."""
    parent = _scope.get() or _application_folder(
        spark.sparkContext, get_checkpoint_dir(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Intended for long-running jobs."""
    with folders.temporary(spark, scratch_path(spark, "scope")) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``save``, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return save(rows.observe(observation, *metric_columns), path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once into a scratch table, which truncates lineage and provides size statistics."""
    return save(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the aggregate ``metrics`` in the same pass."""
    return save_with_metrics(rows, scratch_path(rows.sparkSession, "rows"), **metrics)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike a scratch table, it preserves partitions and their row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@cache
def _application_folder(context: SparkContext, parent: str) -> str:
    folder = f"{parent}/firmscope-{uuid.uuid4().hex}"
    folders.create_temp_folder(context, folder)
    return folder
