"""Clean a domain list and identify the rows that need a lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.cells import (
    quoted_col,
    is_missing,
    is_pending,
    lenient_int,
    null_if_missing,
)
from firmscope.operators.groups import last_per_group
from firmscope.record import RESULT_COLUMNS


def default_result_value(col_name: str) -> Column:
    """Return the default value for a result column that is missing from the list."""
    return F.lit(0).cast("bigint") if col_name == "confidence" else F.lit("")


def clean_list(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and parse ``confidence`` as an integer."""

    def clean_column(name: str, data_type: str) -> Column:
        if name == "confidence":
            return lenient_int(quoted_col(name).cast("string"))
        return (
            null_if_missing(quoted_col(name))
            if data_type == "string"
            else quoted_col(name)
        )

    return df.select(
        *[clean_column(name, data_type).alias(name) for name, data_type in df.dtypes]
    )


def add_result_columns(df: DataFrame) -> DataFrame:
    """Append any missing result columns with their default values."""
    missing_columns = [name for name in RESULT_COLUMNS if name not in df.columns]
    return df.select(
        "*", *[default_result_value(name).alias(name) for name in missing_columns]
    )


def prepare_list(df: DataFrame) -> DataFrame:
    """Clean the list and ensure it has all eight result columns, ready for enrichment."""
    return add_result_columns(clean_list(df))


def needs_lookup() -> Column:
    """Check whether a list row is pending and has a domain."""
    return is_pending(F.col("category")) & ~is_missing(F.col("domain"))


def row_route() -> Column:
    """Classify a list row as ``done`` if it has a category, otherwise as ``no_domain`` or ``todo``."""
    return (
        F.when(~is_pending(F.col("category")), "done")
        .when(is_missing(F.col("domain")), "no_domain")
        .otherwise("todo")
    )


def get_todo_rows(df: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``domain`` for the rows that need a lookup."""
    return add_result_columns(df).filter(needs_lookup()).select("row_id", "domain")


def get_finished_rows(df: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a category."""
    return clean_list(df.filter(~is_pending(F.col("category"))))


def get_latest_records(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``added_at``, ``row_id`` and ``columns`` from each domain's latest finished row."""
    with_domain = get_finished_rows(df).filter(F.col("domain").isNotNull())
    return last_per_group(with_domain, ["domain"], ["added_at", "row_id"], columns)
