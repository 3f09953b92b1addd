"""Jobs that read, validate and enrich uploaded CSV lists, file by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.operators.enrichment import (
    apply_records,
    finish_records,
    build_lookup_records,
)
from firmscope.operators.groups import repartition_by_keys, with_group_aggregates
from firmscope.operators.uploads import (
    get_accepted_files,
    as_list_rows,
    completed_header,
    render_csv_lines,
    inspect_files,
    parse_upload_records,
)
from firmscope.profiles import STANDARD, Profile
from firmscope.record import RESULT_COLUMNS
from firmscope.sources.scratch import materialize, scratch_path
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_logs, read_table

_RECORD_COLUMNS = ("upload_id", "record_no", "row_id", "domain")


def load_uploads(uploads: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse and materialize the uploaded records, quarantining input that cannot be enriched.

    Writes ``rejected_files`` and ``overlong_records`` to the current batch of ``quarantine_path``.
    """
    records = materialize(parse_upload_records(uploads))
    BatchStore(uploads.sparkSession, quarantine_path).append(
        rejected_files=inspect_files(uploads)
        .filter(F.col("rejection").isNotNull())
        .drop("header"),
        overlong_records=records.filter("overlong").select(*_RECORD_COLUMNS, "fields"),
    )
    return records


def enrich_uploads(
    uploads: DataFrame,
    fetch_log: DataFrame,
    reply_log: DataFrame,
    output_dir: str,
    profile: Profile = STANDARD,
) -> DataFrame:
    """Write one enriched CSV file per accepted upload, and return the enriched records.

    Files are partitioned by ``upload_id`` in the current batch of ``output_dir/enriched``.
    Rejected files and records go to ``output_dir/quarantine``.
    """
    spark = uploads.sparkSession
    list_rows = as_list_rows(load_uploads(uploads, f"{output_dir}/quarantine"))
    records = finish_records(
        build_lookup_records(fetch_log, reply_log), fetch_log, profile
    )
    enriched = materialize(apply_records(list_rows, records))

    # Each upload fit in a single column value, so it is small enough for one task to write.
    lines = repartition_by_keys(render_csv_lines(uploads, enriched), "upload_id")
    with BatchStore(spark, f"{output_dir}/enriched").new_version() as version_dir:
        sorted_lines = lines.sortWithinPartitions("upload_id", "record_no").drop(
            "record_no"
        )
        sorted_lines.write.partitionBy("upload_id").text(version_dir)
    return enriched.select(
        *_RECORD_COLUMNS, *RESULT_COLUMNS, "other_fields", "processed"
    )


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data records of all readable uploads, with row ids and missing-value markers as null."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    records = load_uploads(uploads, scratch_path(spark, "quarantine"))
    return records.select(*_RECORD_COLUMNS, "fields", "overlong")


def enrich_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all uploads and return the records written to the output CSV files."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    return enrich_uploads(
        uploads, *read_logs(spark, data_dir), scratch_path(spark, "uploads")
    )


def validate_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's verdict, invalid record counts and any earlier upload it duplicates.

    The verdict is ``unclosed_quote``, ``empty``, ``no_domain_column``, ``no_records`` or ``ok``;
    counts are null for the first three. Duplicate files are detected by SHA-256 digest.
    """
    uploads = read_table(spark, data_dir, "csv_uploads")
    count_conditions = {
        "n_records": F.lit(True),
        "n_short": F.col("short"),
        "n_overlong": F.col("overlong"),
        "n_without_domain": ~F.col("overlong") & F.col("domain").isNull(),
    }
    counts = parse_upload_records(uploads).groupBy("upload_id")
    counts = counts.agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )

    files = inspect_files(uploads).select(
        "upload_id", "rejection", F.sha2("csv_text", 256).alias("digest")
    )
    files = with_group_aggregates(
        materialize(files), ["digest"], "upload_id", first_id=F.min("upload_id")
    )
    verdict = F.coalesce(
        "rejection", F.when(F.col("n_records") > 0, "ok").otherwise("no_records")
    )
    return files.join(counts, "upload_id", "left").select(
        "upload_id",
        verdict.alias("verdict"),
        *[
            F.when(F.col("rejection").isNull(), F.coalesce(name, F.lit(0))).alias(name)
            for name in count_conditions
        ],
        F.nullif("first_id", "upload_id").alias("same_as"),
    )


def upload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema of each accepted upload after adding any missing result columns."""
    files = get_accepted_files(read_table(spark, data_dir, "csv_uploads"))
    columns = files.withColumn("names", completed_header()).select(
        "upload_id",
        F.size("header").alias("width"),
        F.array_position("names", "confidence").alias("confidence_no"),
        F.posexplode_outer("names").alias("index", "column_name"),
    )
    column_no = F.col("index") + 1
    column_type = F.when(column_no == F.col("confidence_no"), "bigint").otherwise(
        "string"
    )
    return columns.select(
        "upload_id",
        column_no.alias("column_no"),
        "column_name",
        column_type.alias("column_type"),
        (column_no > F.col("width")).alias("added"),
    )
