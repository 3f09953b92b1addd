"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The working list, with raw cell values. row_id is unique across all lists and defines the row order.
    "domain_list": """
        row_id bigint, domain string, category string, company_size string, email_provider string,
        confidence string, other_industry_category string, website string, website_status string,
        website_reason string, added_at timestamp""",
    # Email domains of new users. This list has no result columns yet.
    "signups": "row_id bigint, country string, domain string, signed_up_at timestamp",
    # One row per CSV file. Record n of a file (zero-based) has row ID first_row_id + n.
    "csv_uploads": """
        upload_id bigint, file_name string, uploaded_at timestamp, first_row_id bigint,
        csv_text string""",
    # One entry per URL fetch attempt. In all logs, entries with the same ID are redelivered duplicates.
    "fetch_log": """
        fetch_id bigint, row_id bigint, domain string, run_name string, attempt int, url string,
        status_code int, content_type string, error_class string, error_text string, body string,
        fetched_at timestamp, logged_at timestamp""",
    # One entry per model call attempt.
    "reply_log": """
        reply_id bigint, row_id bigint, domain string, run_name string, attempt int,
        key_name string, reply string, error_text string, started timestamp, ended timestamp,
        logged_at timestamp""",
    # Model call attempts from reruns (pass 2 onward) of rows that were still pending.
    "rerun_log": """
        rerun_id bigint, row_id bigint, pass_no int, attempt int, reply string, error_text string,
        started timestamp, logged_at timestamp""",
    # Individual redirect hops observed by the HTTP client.
    "redirect_hops": """
        hop_id bigint, from_url string, to_url string, status_code int, seen_at timestamp,
        logged_at timestamp""",
    # Labels from human reviewers. Unlabeled fields are null.
    "domain_reviews": """
        review_id bigint, domain string, category string, company_size string,
        email_provider string, website string, reviewed_at timestamp""",
    # Free-text industry labels from human reviewers.
    "industry_reviews": """
        industry_review_id bigint, domain string, other_industry_category string,
        reviewed_at timestamp""",
    # Allowed values for each model output field.
    "vocabulary": "field_name string, allowed_value string, sort_no int",
    # Prompt templates that override those of the built-in profiles.
    "prompt_profiles": "profile_name string, snippet_len int, prompt_template string",
    # An existing web crawl.
    "pages": "page_id bigint, url string, html string",
}
LIST_NAMES = ("domain_list", "signups")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``domain_list`` or ``signups``, keeping only ``row_id`` and the list's data columns."""
    return read_table(spark, data_dir, name).drop("added_at", "signed_up_at")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the fetch log and the reply log from ``data_dir``."""
    return read_table(spark, data_dir, "fetch_log"), read_table(
        spark, data_dir, "reply_log"
    )


def read_validated(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read external Parquet files as table ``name``, raising ``ValueError`` if any column is missing.

    Spark would otherwise fill missing columns with nulls, so a log without ``status_code`` would
    look as if every site were down.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [
        column for column in df.columns if column not in actual_columns
    ]:
        raise ValueError(f"{path} is no {name}: it lacks {', '.join(missing_columns)}")
    return df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its input splits would leave most of them idle.

    Use before expensive per-row work. A table with enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )
