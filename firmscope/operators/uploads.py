"""Parse and render uploaded CSV lists from the ``csv_uploads`` table, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions import csv_text
from firmscope.functions.cells import lenient_int, null_if_missing, written_cell
from firmscope.operators.groups import repartition_by_keys
from firmscope.operators.lists import default_result_value
from firmscope.record import RESULT_COLUMNS

_NAMED_COLUMNS = ("domain", *RESULT_COLUMNS)
_BLOCK_RECORDS = 1000


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Add each upload's parsed ``header`` and, if it cannot be enriched, a ``rejection`` reason."""
    text = F.col("csv_text")
    rejection = (
        F.when(csv_text.ends_inside_quotes(text), "unclosed_quote")
        .when(F.col("header_record") == "", "empty")
        .when(~F.array_contains("header", "domain"), "no_domain_column")
    )
    return (
        uploads.withColumn("header_record", csv_text.header_record(text))
        .withColumn("header", csv_text.split_fields(F.col("header_record")))
        .select(*uploads.columns, "header", rejection.alias("rejection"))
    )


def get_accepted_files(uploads: DataFrame) -> DataFrame:
    """Return the uploads that pass validation, with their parsed ``header``."""
    return inspect_files(uploads).filter(F.col("rejection").isNull())


def completed_header() -> Column:
    """Return a file's ``header`` with any missing result columns appended."""
    return F.concat("header", F.array_except(F.lit(list(RESULT_COLUMNS)), "header"))


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse the accepted files into one row per data record.

    ``fields`` holds the record's values with NA markers converted to null. A ``short`` record is
    padded to the header's length, and an ``overlong`` one has a null ``domain``. ``places`` holds the
    index in ``fields`` of the domain and of each result column, or -1 if the file lacks that column.
    """
    positions = [
        (F.array_position("header", name) - 1).cast("int") for name in _NAMED_COLUMNS
    ]
    files = get_accepted_files(uploads).withColumns(
        {"width": F.size("header"), "places": F.array(*positions)}
    )
    lines = files.select(
        "upload_id",
        "first_row_id",
        "width",
        "places",
        F.posexplode(csv_text.split_records(F.col("csv_text"))).alias(
            "line_no", "record"
        ),
    )
    # Only record splitting needs a whole file in one task. Repartition to parallelize the rest.
    blocks = lines.filter(F.col("line_no") > 0).withColumn(
        "block", F.floor(F.col("line_no") / _BLOCK_RECORDS)
    )
    records = repartition_by_keys(blocks, "upload_id", "block").withColumns(
        {
            "record_no": F.col("line_no").cast("bigint") - 1,
            "values": F.transform(
                csv_text.split_fields(F.col("record")), null_if_missing
            ),
        }
    )
    n_fields = F.size("values")
    has_extra_fields = n_fields > F.col("width")
    padding = F.array_repeat(F.lit(None).cast("string"), F.col("width") - n_fields)
    return records.select(
        "upload_id",
        "record_no",
        (F.col("first_row_id") + F.col("record_no")).alias("row_id"),
        F.when(~has_extra_fields, F.get("values", _column_position("domain"))).alias(
            "domain"
        ),
        F.concat("values", padding).alias("fields"),
        has_extra_fields.alias("overlong"),
        (n_fields < F.col("width")).alias("short"),
        "places",
    )


def as_list_rows(records: DataFrame) -> DataFrame:
    """Convert records to cleaned list rows with ``other_fields``, dropping ``overlong`` records."""

    def get_result_value(name: str) -> Column:
        value = F.get("fields", _column_position(name))
        value = lenient_int(value) if name == "confidence" else value
        return F.when(_column_position(name) >= 0, value).otherwise(
            default_result_value(name)
        )

    other_fields = F.filter(
        "fields", lambda _, position: ~F.array_contains("places", position)
    )
    result_values = {name: get_result_value(name) for name in RESULT_COLUMNS}
    return records.filter(~F.col("overlong")).withColumns(
        {**result_values, "other_fields": other_fields}
    )


def render_csv_lines(uploads: DataFrame, list_rows: DataFrame) -> DataFrame:
    """Render each file's header and list rows as ``upload_id``, ``record_no`` and a CSV ``line``.

    The header has ``record_no`` -1. Column order is preserved, and missing result columns are appended.
    """
    named_values = F.col("named")

    def get_updated_value(value: Column, position: Column) -> Column:
        match_position = F.array_position("places", position).cast("int")
        return F.when(
            match_position > 0, F.get(named_values, match_position - 1)
        ).otherwise(value)

    appended_values = F.filter(
        named_values, lambda _, index: F.get("places", index) < 0
    )
    line = csv_text.join_fields(
        F.concat(F.transform("fields", get_updated_value), appended_values)
    )
    records = list_rows.withColumn("named", F.array(*map(written_cell, _NAMED_COLUMNS)))
    headers = get_accepted_files(uploads).select(
        "upload_id",
        F.lit(-1).alias("record_no"),
        csv_text.join_fields(completed_header()).alias("line"),
    )
    return records.select("upload_id", "record_no", line.alias("line")).unionByName(
        headers
    )


def _column_position(name: str) -> Column:
    return F.col("places")[_NAMED_COLUMNS.index(name)]
