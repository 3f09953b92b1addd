"""Shared training utilities: the held-out split, model persistence and evaluation."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.operators.ordered import add_row_index

logger = logging.getLogger(__name__)

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 50_000
# Train until convergence, with effectively no iteration limit.
CONVERGENCE_PARAMS = {"tol": 1e-3, "maxIter": 2**31 - 1}


@dataclass(frozen=True)
class TrainingResult:
    """A saved model's scores for all domains, and its evaluation metric (``quality``) on the held-out set.

    ``quality`` is ``None`` if there was no data to train or evaluate on.
    """

    scored: DataFrame
    measure: str
    quality: float | None


def report_result(
    scored: DataFrame, metric_name: str, metric_value: float | None
) -> TrainingResult:
    """Log a model's held-out metric and return it with the scores."""
    logger.info("held-out %s: %s", metric_name, metric_value)
    return TrainingResult(scored, metric_name, metric_value)


def is_held_out() -> Column:
    """Return whether a domain is in the 25% held-out set. The split depends only on the domain name's hash."""
    return F.md5("domain") < "4"


@contextmanager
def arranged(training: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Yield the training data cached, partitioned and sorted by domain, so that fitting is reproducible."""
    parallelism = training.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        min(parallelism, n_rows // MIN_ROWS_PER_TASK),
    )
    cached = (
        training.repartition(n_partitions, "domain")
        .sortWithinPartitions("domain")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def fit_and_save(
    stages: list, training: DataFrame, n_rows: int, path: str
) -> PipelineModel:
    """Fit the stages on ``n_rows`` domains, save the model to ``path``, and return the reloaded model."""
    with arranged(training, n_rows) as cached:
        Pipeline(stages=stages).fit(cached).save(path)
    return PipelineModel.load(path)


def class_probabilities() -> Column:
    """Return a classifier's probabilities as an array indexed by class."""
    return vector_to_array(F.col("probability"))


def roc_auc(scored: DataFrame, is_positive: Column, score: Column) -> float | None:
    """Compute ROC AUC: the fraction of positive-negative pairs in which the positive row scores higher.

    Ties count as half. The rank sum of the positive rows gives the exact result without generating pairs.
    """
    predictions = scored.select(
        is_positive.alias("positive"), score.alias("score")
    ).dropna()
    by_score = (
        add_row_index(predictions, ["score"], "rank")
        .groupBy("score")
        .agg(
            F.count_if("positive").alias("hits"),
            F.count("*").alias("n_rows"),
            F.avg("rank").alias("rank"),
        )
    )
    n_positive = F.sum("hits").cast("double")
    u_statistic = (
        F.sum(F.col("hits") * F.col("rank")) - n_positive * (n_positive - 1) / 2
    )
    return by_score.agg(
        F.try_divide(u_statistic, n_positive * (F.sum("n_rows") - n_positive))
    ).first()[0]
