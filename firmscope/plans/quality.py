"""Data quality jobs that validate stored records against the rules given to the model and publish valid ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.cells import (
    confidence_band,
    normalized_industry,
    is_pending,
    true_condition_names,
)
from firmscope.functions.responses import is_html_page
from firmscope.functions.rules import contradictions, validation_errors
from firmscope.operators.enrichment import (
    enrich,
    build_lookup_records,
    resolve_company_sizes,
)
from firmscope.operators.lists import (
    get_finished_rows,
    get_latest_records,
    get_todo_rows,
)
from firmscope.operators.reviews import get_latest_industries, get_latest_labels
from firmscope.plans.industries import unify_industries
from firmscope.profiles import GAPFILL
from firmscope.record import CHOICES, CONFIDENCE_BANDS, UNKNOWN, UNREACHABLE
from firmscope.sources.scratch import materialize, scratch_path
from firmscope.sources.settings import allowed_values
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_list, read_logs, read_table


def vocabulary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in finished rows that are outside the allowed vocabulary, with their frequency."""
    finished = get_finished_rows(read_list(spark, data_dir, "domain_list"))
    field_values = finished.unpivot("row_id", list(CHOICES), "field_name", "bad_value")
    counts = field_values.groupBy("field_name", "bad_value").agg(
        F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id")
    )
    vocabulary = read_table(spark, data_dir, "vocabulary").withColumnRenamed(
        "allowed_value", "bad_value"
    )
    violations = counts.join(vocabulary, ["field_name", "bad_value"], "left_anti")
    return violations.withColumn(
        "row_share", F.col("n_rows") / finished.agg(F.count("*")).scalar()
    )


def cross_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished rows with inconsistent result columns, one row per violated rule."""
    finished = get_finished_rows(read_list(spark, data_dir, "domain_list"))
    rule_name = F.explode(true_condition_names(contradictions())).alias("rule_name")
    return finished.select("row_id", rule_name, "domain")


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of finished rows across confidence bands for each website rating."""
    finished = get_finished_rows(read_list(spark, data_dir, "domain_list"))
    bands = finished.groupBy(
        "website", confidence_band(F.col("confidence")).alias("band")
    ).agg(F.count("*").alias("n_rows"), F.avg("confidence").alias("mean_confidence"))
    rating_total = F.sum("n_rows").over(Window.partitionBy("website"))
    return bands.withColumn("website_share", F.col("n_rows") / rating_total)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of stored categories against human labels for each confidence band.

    Each labelled domain counts once, using its latest record. ``squared_error`` is the Brier score,
    treating confidence as a probability.
    """
    records = get_latest_records(
        read_table(spark, data_dir, "domain_list"), "category", "confidence"
    )
    labels = get_latest_labels(
        read_table(spark, data_dir, "domain_reviews"), "category"
    )
    confidence = F.col("confidence")
    is_correct = (F.col("category") == F.col("label")).cast("int")
    return (
        records.join(labels, "domain")
        .groupBy(confidence_band(confidence).alias("band"))
        .agg(
            F.count("*").alias("n_domains"),
            F.sum(is_correct).alias("n_agree"),
            F.avg(is_correct).alias("accuracy"),
            F.avg(confidence).alias("mean_confidence"),
            F.avg((confidence / 100 - is_correct) ** 2).alias("squared_error"),
        )
    )


def score_records_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each stored answer value against human labels.

    Each domain is scored on its latest record, and only in the fields for which it has a label.
    Free-text industries are compared using their canonical spelling.
    """
    list_df = read_table(spark, data_dir, "domain_list")
    reviews = read_table(spark, data_dir, "domain_reviews")
    industry_field = "other_industry_category"
    labels = {field: get_latest_labels(reviews, field) for field in CHOICES}
    labels[industry_field] = get_latest_industries(
        read_table(spark, data_dir, "industry_reviews")
    )
    labels = reduce(
        DataFrame.union,
        (df.withColumn("field_name", F.lit(field)) for field, df in labels.items()),
    )

    records = get_latest_records(list_df, *CHOICES, industry_field).withColumn(
        industry_field, normalized_industry()
    )
    answers = records.unpivot(
        "domain", [*CHOICES, industry_field], "field_name", "answer"
    )
    pair_counts = (
        answers.join(labels, ["domain", "field_name"])
        .groupBy("field_name", "answer", "label")
        .count()
    )
    spellings = unify_industries(list_df).select(
        F.lit(industry_field), "industry", "unified"
    )
    pair_counts = pair_counts.join(
        spellings.toDF("field_name", "answer", "unified"),
        ["field_name", "answer"],
        "left",
    )
    pair_counts = pair_counts.withColumn("answer", F.coalesce("unified", "answer"))

    value = F.col("field_value")
    is_answer = value.eqNullSafe(F.col("answer"))
    is_label = value.eqNullSafe(F.col("label"))
    count_conditions = {
        "n_answered": is_answer,
        "n_labelled": is_label,
        "n_agree": is_answer & is_label,
    }
    exploded = pair_counts.withColumn(
        "field_value", F.explode(F.array_distinct(F.array("answer", "label")))
    )
    scores = exploded.groupBy("field_name", value).agg(
        *[
            F.sum(F.col("count") * condition.cast("int")).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    return scores.withColumns(
        {
            "answer_precision": F.try_divide("n_agree", "n_answered"),
            "label_recall": F.try_divide("n_agree", "n_labelled"),
        }
    )


def size_source_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the signups' company sizes against human labels, grouped by size source.

    Shows whether the keyword rules and the two fixed fallback sizes are reliable. Each domain counts
    once per source, using its first signup; ``mean_error`` is measured in size ranges.
    """
    fetch_log, reply_log = read_logs(spark, data_dir)
    size_ranges = F.lit(list(CHOICES["company_size"]))
    labels = get_latest_labels(
        read_table(spark, data_dir, "domain_reviews"), "company_size"
    )
    lookups = build_lookup_records(fetch_log, reply_log).select(
        "row_id", "fetch_id", "failed", "company_size"
    )
    signup_lookups = lookups.join(
        get_todo_rows(read_list(spark, data_dir, "signups")), "row_id"
    )
    sizes = resolve_company_sizes(signup_lookups, fetch_log, GAPFILL).groupBy(
        "domain", "size_source"
    )
    sizes = sizes.agg(F.min_by("company_size", "row_id").alias("company_size"))
    predicted, actual = (
        F.nullifzero(F.array_position(size_ranges, F.col(name)))
        for name in ("company_size", "label")
    )
    return (
        sizes.join(labels.filter(actual.isNotNull()), "domain")
        .groupBy("size_source")
        .agg(
            F.count("*").alias("n_domains"),
            (F.count_if(predicted == actual) / F.count("*")).alias("accuracy"),
            F.avg(F.abs(predicted - actual)).alias("mean_error"),
        )
    )


def publish(enriched: DataFrame, vocabulary: DataFrame, output_path: str) -> DataFrame:
    """Validate the processed and finished rows of an enriched list and return them with the results.

    Atomically replaces the contents of ``output_path`` with two tables: ``published``, partitioned by
    category, and ``quarantine``, whose rows list their validation errors in ``problems``.
    """
    completed = materialize(enriched).filter(
        F.col("processed") | ~is_pending(F.col("category"))
    )
    is_allowed = {
        field: F.col(field).isin(allowed_values(vocabulary, field).drop("sort_no"))
        for field in CHOICES
    }
    validated = completed.drop("processed").withColumn(
        "problems", validation_errors(is_allowed)
    )
    is_valid = F.size("problems") == 0
    with BatchStore(enriched.sparkSession, output_path).new_version() as version_dir:
        valid_rows = (
            validated.filter(is_valid).drop("problems").hint("rebalance", "category")
        )
        valid_rows.write.partitionBy("category").parquet(
            f"{version_dir}/table=published"
        )
        validated.filter(~is_valid).write.parquet(f"{version_dir}/table=quarantine")
    return validated.withColumn("published", is_valid)


def publish_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each record of the enriched domain list, returning its status and errors."""
    enriched = enrich(
        read_list(spark, data_dir, "domain_list"), *read_logs(spark, data_dir)
    )
    validated = publish(
        enriched,
        read_table(spark, data_dir, "vocabulary"),
        scratch_path(spark, "release"),
    )
    return validated.select("row_id", "domain", "category", "problems", "published")


def recheck_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains whose latest record is low-quality or stale, which regular runs never reprocess.

    ``site_back`` means the site was recorded as unreachable but has served a page since.
    """
    list_df = read_table(spark, data_dir, "domain_list")
    records = get_latest_records(
        list_df, "confidence", "company_size", "website_status"
    )
    pages = read_table(spark, data_dir, "fetch_log").filter(is_html_page())
    latest_pages = pages.groupBy("domain").agg(
        F.max("fetched_at").alias("last_page_at")
    )
    was_unreachable = F.col("website_status") == UNREACHABLE
    reasons = {
        "low_confidence": F.col("confidence") < min(CONFIDENCE_BANDS["moderate"]),
        "no_size": F.coalesce("company_size", F.lit(UNKNOWN)) == UNKNOWN,
        "site_back": was_unreachable & (F.col("last_page_at") > F.col("added_at")),
    }
    queue = records.join(latest_pages, "domain", "left").select(
        "domain", "row_id", "confidence", true_condition_names(reasons).alias("reasons")
    )
    return queue.filter(F.size("reasons") > 0)
