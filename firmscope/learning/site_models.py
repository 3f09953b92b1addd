"""Models that predict result columns from a site's domain name and text.

Every model is linear in the site's hashed terms, so it trains in few iterations and scores
without a shuffle. A saved model can score any sites prepared by ``with_terms``.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.learning import terms
from firmscope.learning.training import (
    CONVERGENCE_PARAMS,
    TrainingResult,
    fit_and_save,
    is_held_out,
    class_probabilities,
    roc_auc,
    report_result,
)
from firmscope.operators.reviews import get_latest_labels
from firmscope.operators.sites import attach_site_text, get_latest_reachable_sites
from firmscope.record import UNREACHABLE
from firmscope.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from firmscope.sources.settings import allowed_values
from firmscope.sources.tables import read_table

# Feature hashing keeps the model size fixed without dropping any terms.
HASHED_FEATURES = 2**16
# Base L2 and L1 regularization strengths, scaled down as the training set grows.
_RIDGE, _LASSO = 2.0, 0.3


def with_terms(sites: DataFrame, field: str) -> DataFrame:
    """Add the ``terms`` column used by the model for ``field``, derived from ``domain`` and ``site_text``."""
    term_arrays = [terms.words(), terms.length_bucket_terms()]
    if field in ("category", "email_provider"):
        term_arrays.append(terms.domain_ngrams())
    if field == "company_size":
        term_arrays.append(terms.number_bigrams())
    return sites.withColumn("terms", F.array_distinct(F.concat(*term_arrays)))


def train_category(
    fetch_log: DataFrame, reviews: DataFrame, model_path: str
) -> TrainingResult:
    """Train the industry classifier. ``score`` is the probability of the ``predicted`` label."""
    return _train_classifier(
        _build_examples(fetch_log, reviews, "category"), "category", model_path
    )


def train_website_rating(
    fetch_log: DataFrame, reviews: DataFrame, model_path: str
) -> TrainingResult:
    """Train a classifier for how informative a site is. All input sites loaded, so none is rated unreachable."""
    examples = _build_examples(fetch_log, reviews, "website")
    return _train_classifier(examples, "website", model_path, ignored=[UNREACHABLE])


def train_mail_provider(
    fetch_log: DataFrame, reviews: DataFrame, model_path: str
) -> TrainingResult:
    """Train a binary classifier whose ``score`` is the probability that a domain is a mail provider."""
    is_positive = F.col("label") == "Yes"
    examples = _build_examples(fetch_log, reviews, "email_provider")
    n_rows, n_classes = _count_training_rows_and_labels(examples, is_positive)
    score = F.lit(None).cast("double")
    if n_classes == 2:
        examples = examples.withColumn("target", is_positive.cast("double"))
        examples = _fit_and_score(
            examples, "email_provider", [_build_classifier(n_rows)], n_rows, model_path
        )
        score = class_probabilities()[1]
    scored = materialize(
        examples.select("domain", "label", "held_out", score.alias("score"))
    )
    auc = roc_auc(scored.filter("held_out"), is_positive, F.col("score"))
    return report_result(scored, "ranking quality", auc)


def train_company_size(
    fetch_log: DataFrame, reviews: DataFrame, vocabulary: DataFrame, model_path: str
) -> TrainingResult:
    """Train the company size model on the labels that the vocabulary allows.

    Size ranges are ordinal, so the regression target is ``sort_no``, and ``predicted`` is the nearest
    range seen in training.
    """
    sizes = allowed_values(vocabulary, "company_size").toDF("label", "target")
    examples = _build_examples(fetch_log, reviews, "company_size").join(
        sizes, "label", "left"
    )
    nearest_range = F.lit(None).cast("struct<label: string, target: int>")
    n_rows, _ = _count_training_rows_and_labels(examples, F.col("target"))
    if n_rows:
        ranges = (
            examples.filter(_is_training())
            .agg(F.collect_set(F.struct("target", "label")))
            .scalar()
        )
        # Few terms are predictive of size, so use L1 regularization to zero out the other coefficients.
        regularization = {
            "regParam": _LASSO * n_rows**-0.5,
            "elasticNetParam": 1.0,
            "standardization": False,
        }
        estimator = LinearRegression(
            labelCol="target", **regularization, **CONVERGENCE_PARAMS
        )
        examples = _fit_and_score(
            examples, "company_size", [estimator], n_rows, model_path
        )
        examples = examples.withColumn("ranges", ranges)
        distances = F.transform(
            "ranges",
            lambda size: F.struct(
                F.abs(size.target - F.col("prediction")), size.alias("size")
            ),
        )
        nearest_range = F.array_min(distances)["size"]
    error = F.abs(nearest_range["target"] - F.col("target")).alias("error")
    scored, metrics = materialize_with_metrics(
        examples.select(
            "domain",
            "label",
            "held_out",
            nearest_range["label"].alias("predicted"),
            error,
        ),
        error=F.avg(F.when(F.col("held_out"), F.col("error"))),
    )
    return report_result(scored.drop("error"), "mean error", metrics["error"])


def learn_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each reachable domain's industry from its site."""
    return train_category(
        *_read_inputs(spark, data_dir), scratch_path(spark, "model")
    ).scored


def learn_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each reachable domain's size range from its site."""
    vocabulary = read_table(spark, data_dir, "vocabulary")
    return train_company_size(
        *_read_inputs(spark, data_dir), vocabulary, scratch_path(spark, "model")
    ).scored


def learn_mail_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each reachable domain's probability of being a mail provider."""
    return train_mail_provider(
        *_read_inputs(spark, data_dir), scratch_path(spark, "model")
    ).scored


def learn_website_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each reachable domain's site rating from its text."""
    result = train_website_rating(
        *_read_inputs(spark, data_dir), scratch_path(spark, "model")
    )
    return result.scored.drop("score")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fetch_log"), read_table(
        spark, data_dir, "domain_reviews"
    )


def _build_examples(fetch_log: DataFrame, reviews: DataFrame, field: str) -> DataFrame:
    """Materialize ``domain``, ``site_text``, ``label`` and ``held_out`` for every reachable domain."""
    sites = get_latest_reachable_sites(fetch_log).join(
        get_latest_labels(reviews, field), "domain", "left"
    )
    examples = attach_site_text(sites, fetch_log)
    return materialize(
        examples.select("domain", "site_text", "label", is_held_out().alias("held_out"))
    )


def _is_training() -> Column:
    return ~F.col("held_out") & F.col("target").isNotNull()


def _count_training_rows_and_labels(
    examples: DataFrame, label: Column
) -> tuple[int, int]:
    """Return the number of training rows with a non-null ``label`` and the number of distinct labels."""
    return (
        examples.filter(~F.col("held_out"))
        .agg(F.count(label), F.count_distinct(label))
        .first()
    )


def _build_classifier(n_rows: int) -> LogisticRegression:
    return LogisticRegression(
        labelCol="target",
        regParam=_RIDGE / n_rows,
        standardization=False,
        **CONVERGENCE_PARAMS
    )


def _train_classifier(
    examples: DataFrame, field: str, model_path: str, ignored: Sequence[str] = ()
) -> TrainingResult:
    label = F.col("label")
    examples = examples.withColumn(
        "usable_label", F.when(~F.col("held_out") & ~label.isin(list(ignored)), label)
    )
    n_rows, _ = _count_training_rows_and_labels(examples, F.col("usable_label"))
    predicted = F.lit(None).cast("string")
    score = F.lit(None).cast("double")
    if n_rows:
        indexer = StringIndexer(
            inputCol="usable_label", outputCol="index", handleInvalid="keep"
        ).fit(examples)
        examples = indexer.transform(examples).withColumn(
            "target", F.nullif("index", F.lit(len(indexer.labels)))
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        examples = _fit_and_score(
            examples,
            field,
            [_build_classifier(n_rows), label_converter],
            n_rows,
            model_path,
        )
        predicted = F.col("predicted")
        score = F.array_max(class_probabilities())
    scored, metrics = materialize_with_metrics(
        examples.select(
            "domain",
            label,
            "held_out",
            predicted.alias("predicted"),
            score.alias("score"),
        ),
        accuracy=F.avg(
            F.when(F.col("held_out"), (F.col("predicted") == label).cast("int"))
        ),
    )
    return report_result(scored, "accuracy", metrics["accuracy"])


def _fit_and_score(
    examples: DataFrame, field: str, stages: list, n_rows: int, model_path: str
) -> DataFrame:
    """Fit the pipeline stages on the training rows' ``target``, then score all examples."""
    sites = with_terms(examples, field)
    training = sites.filter(_is_training()).select("domain", "terms", "target")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    return fit_and_save([hashing_tf, *stages], training, n_rows, model_path).transform(
        sites
    )
