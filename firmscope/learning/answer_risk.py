"""Predict which stored categories are likely to be wrong, to prioritize them for manual review."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.cells import confidence_band, true_condition_names
from firmscope.functions.rules import contradictions
from firmscope.learning.training import (
    CONVERGENCE_PARAMS,
    TrainingResult,
    fit_and_save,
    is_held_out,
    class_probabilities,
    roc_auc,
    report_result,
)
from firmscope.operators.lists import get_finished_rows
from firmscope.operators.reviews import get_latest_labels
from firmscope.record import CHOICES, RESULT_COLUMNS
from firmscope.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from firmscope.sources.tables import read_table

HASHED_FEATURES = 2**10


def record_features(domain_list: DataFrame) -> DataFrame:
    """Return ``domain``, ``row_id`` and the risk features of each domain's latest finished record.

    ``dissent`` is the fraction of the domain's finished rows that have a different category.
    """
    record = F.struct("added_at", "row_id", *RESULT_COLUMNS)
    by_category = (
        get_finished_rows(domain_list)
        .filter(F.col("domain").isNotNull())
        .groupBy("domain", "category")
    )
    by_category = by_category.agg(
        F.max(record).alias("record"), F.count("*").alias("n_rows")
    )
    latest_records = by_category.groupBy("domain").agg(
        F.max("record").alias("record"),
        (1 - F.max_by("n_rows", "record") / F.sum("n_rows")).alias("dissent"),
    )
    confidence = F.col("confidence")
    return latest_records.select("domain", "record.*", "dissent").select(
        "domain",
        "row_id",
        "category",
        "website",
        "website_status",
        "dissent",
        F.when(confidence.between(1, 100), 1 - confidence / 100).alias("doubt"),
        F.when(confidence != 0, confidence_band(confidence))
        .otherwise("unstated")
        .alias("band"),
        F.col("category").isin(*CHOICES["category"]).alias("category_allowed"),
        F.col("company_size").isin(*CHOICES["company_size"]).alias("size_allowed"),
        F.size(true_condition_names(contradictions())).alias("contradictions"),
    )


def train_answer_risk(
    domain_list: DataFrame, reviews: DataFrame, model_path: str
) -> TrainingResult:
    """Train a model of the ``risk`` that a domain's stored category differs from a reviewer's label."""
    features = record_features(domain_list)
    is_wrong = F.col("wrong")
    held_out = F.col("held_out")
    labelled = features.join(
        get_latest_labels(reviews, "category"), "domain", "left"
    ).select(
        *features.columns,
        (F.col("category") != F.col("label")).alias("wrong"),
        is_held_out().alias("held_out"),
    )
    examples, class_counts = materialize_with_metrics(
        labelled,
        wrong=F.count_if(~held_out & is_wrong),
        right=F.count_if(~held_out & ~is_wrong),
    )
    risk = F.lit(None).cast("double")
    if all(class_counts.values()):
        feature_columns = [
            name for name in features.columns if name not in ("domain", "row_id")
        ]
        n_rows = sum(class_counts.values())
        stages = [
            FeatureHasher(
                inputCols=feature_columns,
                outputCol="features",
                numFeatures=HASHED_FEATURES,
            ),
            LogisticRegression(
                labelCol="target",
                regParam=1 / n_rows,
                standardization=False,
                **CONVERGENCE_PARAMS,
            ),
        ]
        training = examples.filter(~held_out & is_wrong.isNotNull()).withColumn(
            "target", is_wrong.cast("double")
        )
        examples = fit_and_save(stages, training, n_rows, model_path).transform(
            examples
        )
        risk = class_probabilities()[1]
    scored = materialize(
        examples.select("domain", "row_id", is_wrong, held_out, risk.alias("risk"))
    )
    return report_result(
        scored,
        "ranking quality",
        roc_auc(scored.filter(held_out), is_wrong, F.col("risk")),
    )


def learn_answer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk model and return each listed domain's probability of being misclassified."""
    domain_list = read_table(spark, data_dir, "domain_list")
    reviews = read_table(spark, data_dir, "domain_reviews")
    return train_answer_risk(domain_list, reviews, scratch_path(spark, "model")).scored
