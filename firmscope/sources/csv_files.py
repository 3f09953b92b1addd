"""Read and write domain lists as CSV files."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions import csv_text
from firmscope.functions.cells import written_cell
from firmscope.operators.ordered import add_row_index, with_running_aggregates
from firmscope.record import RESULT_COLUMNS, RUN_COLUMNS
from firmscope.sources.store import BatchStore

logger = logging.getLogger(__name__)

# Exceeds the record count of any file that fits in a single string value.
ROW_IDS_PER_UPLOAD = 2**31

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Spark quotes a first field that starts with the comment character; a comma is quoted anyway.
    "comment": ",",
}


def read_csv_list(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a list of any size from CSV files with a common header, keeping all fields as strings.

    Large files are split across tasks. ``row_id`` is the record's 0-based position across the files
    in name order. The first occurrence of a column name is kept; duplicates, and names that Spark
    would confuse with the job's own columns, get underscores appended. No data is dropped silently:
    mismatched headers and unclosed quotes raise ``ValueError``. So do records with too many fields,
    unless ``quarantine_path`` is set, in which case they go to its ``overlong_records`` table.
    """
    records = _read_records(spark, path).withColumn(
        "fields", csv_text.split_fields(F.col("record"))
    )
    is_header = F.col("is_header")
    n_fields = F.size("fields")
    file_header = F.when(is_header, F.struct("fields", "file"))
    min_header, max_header, max_fields = records.agg(
        F.min(file_header), F.max(file_header), F.max(n_fields)
    ).first()
    if min_header and min_header.fields != max_header.fields:
        raise ValueError(
            f"{min_header.file} and {max_header.file} have different headers; enrich them as uploads"
        )
    if min_header is None or "domain" not in min_header.fields:
        raise ValueError(f"{path} has no column named domain")

    n_columns = len(min_header.fields)
    rows = records.filter(~is_header)
    overlong_records = rows.filter(n_fields > n_columns).select(
        "row_id", "file", "record"
    )
    if quarantine_path:
        BatchStore(spark, quarantine_path).replace("overlong_records", overlong_records)
    if max_fields > n_columns:
        message = f"{overlong_records.first().file} has a record with more fields than its header"
        if not quarantine_path:
            raise ValueError(message)
        logger.warning("%s; all such records are in %s", message, quarantine_path)
    names = _deduplicate_column_names(min_header.fields)
    columns = [
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(names)
    ]
    return rows.filter(n_fields <= n_columns).select("row_id", *columns)


def read_upload_folder(spark: SparkSession, path: str, registry_path: str) -> DataFrame:
    """Read a directory of CSV files as ``csv_uploads`` rows. Files may be empty or differ in schema.

    Files not yet in the registry are assigned the next ids in name order. Ids are permanent, so
    adding, modifying or removing a file does not change any other file's row ids.
    """
    contents = spark.read.text(path, wholetext=True)
    listing = spark.createDataFrame(
        pa.table({"path": pa.array(contents.inputFiles(), pa.string())})
    )
    files = listing.select(_strip_uri_scheme(F.col("path")))
    store = BatchStore(spark, registry_path)
    schema = "file_name string, upload_id bigint"
    registered_files = store.read("files", schema)
    new_files = add_row_index(
        files.join(registered_files, "file_name", "left_anti"),
        ["file_name"],
        "upload_id",
    )
    store.append(
        files=new_files.withColumn(
            "upload_id", F.col("upload_id") + registered_files.count()
        )
    )

    uploaded_at = F.col("_metadata.file_modification_time").alias("uploaded_at")
    contents = contents.select(
        _strip_uri_scheme(F.col("_metadata.file_path")), uploaded_at, "value"
    )
    return (
        files.join(store.read("files", schema), "file_name")
        .join(contents, "file_name", "left")
        .select(
            "upload_id",
            "file_name",
            F.coalesce("uploaded_at", F.current_timestamp()).alias("uploaded_at"),
            (F.col("upload_id") * ROW_IDS_PER_UPLOAD).alias("first_row_id"),
            F.coalesce("value", F.lit("")).alias("csv_text"),
        )
    )


def write_csv_list(sorted_rows: DataFrame, path: str) -> None:
    """Write sorted rows as UTF-8 CSV files with a header. File name order preserves the row order."""
    columns = [written_cell(name).alias(name) for name in sorted_rows.columns]
    sorted_rows.select(*columns).write.options(**_WRITE_OPTIONS).csv(path)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records as ``file``, ``record``, ``is_header`` and ``row_id`` (valid for data rows only)."""
    file = F.col("_metadata.file_path")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(file, position, "value")
        .toDF("file", "place", "record")
    )
    if not lines.filter(
        csv_text.line_ends_inside_quotes(F.col("record"), starts_inside=False)
    ).isEmpty():
        lines = _join_quoted_lines(lines)
    records = lines.withColumn(
        "record", F.regexp_replace("record", r"\r\z", "")
    ).filter(F.col("record") != "")
    # The running maximum of this key identifies the current file's first record.
    header_key = F.struct("file", (-F.col("number")).alias("number"))
    is_header = F.col("first") == header_key
    numbered_records = with_running_aggregates(
        records,
        ["file", "place"],
        number=(F.sum, F.lit(1)),
        first=(F.max, header_key),
        n_rows=(F.sum, (~is_header).cast("int")),
    )
    return numbered_records.select(
        "file",
        "record",
        is_header.alias("is_header"),
        (F.col("n_rows") - 1).alias("row_id"),
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble records with multiline quoted fields, without reading a whole file in one task.

    Each line preserves, toggles or resets the quote state (open or closed). The state after a line
    is the one set by the last reset, inverted if an odd number of lines have toggled it since.
    """
    open_if_outside, open_if_inside = (
        csv_text.line_ends_inside_quotes(F.col("record"), inside)
        for inside in (False, True)
    )
    is_toggled = F.col("n_flips") % 2 == 1
    state_reset = F.when(
        open_if_outside == open_if_inside,
        F.struct("file", "place", (open_if_outside != is_toggled).alias("unflipped")),
    )
    in_quotes = F.coalesce("fixed.unflipped", F.lit(False)) != is_toggled
    lines_with_state = with_running_aggregates(
        lines,
        ["file", "place"],
        n_flips=(F.sum, (open_if_outside & ~open_if_inside).cast("int")),
        fixed=(F.max, state_reset),
        n_ended=(F.sum, (~in_quotes).cast("int")),
    )
    files = lines_with_state.groupBy("file").agg(
        F.max_by(in_quotes, "place").alias("is_cut")
    )
    if malformed_file := files.filter("is_cut").agg(F.min("file")).first()[0]:
        raise ValueError(f"{malformed_file} has a quote that is never closed")
    record = F.array_join(
        F.array_sort(F.collect_list(F.struct("place", "record")))["record"], "\n"
    )
    records = lines_with_state.groupBy("file", F.col("n_ended") + in_quotes.cast("int"))
    return records.agg(F.min("place").alias("place"), record.alias("record")).select(
        *lines.columns
    )


def _strip_uri_scheme(uri: Column) -> Column:
    """Strip the URI scheme from a file path, since file listings and scans format it differently."""
    return F.regexp_replace(uri, "^[A-Za-z0-9]+:/*", "/").alias("file_name")


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    job_columns = ("domain", *RESULT_COLUMNS)
    names = []
    for index, name in enumerate(header):
        name = name or f"_c{index}"
        reserved_names = {*job_columns, "row_id", *RUN_COLUMNS, *map(str.lower, names)}
        while name.lower() in reserved_names and (
            name not in job_columns or name in names
        ):
            name += "_"
        names.append(name)
    return names
