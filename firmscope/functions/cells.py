"""Parsing and normalization of the loosely typed cells in a domain list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.text import SPACE, squeeze
from firmscope.record import CONFIDENCE_BANDS, TEXT_RESULT_COLUMNS

# Missing-value markers used by spreadsheets and pandas.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder written for nulls in text result columns when a list is exported.
MISSING_TEXT = "nan"

# Categories that, like a blank value, mark a row as not yet classified.
UNRESOLVED_CATEGORIES = ("Unknown", "nan", "NaN")

_DECIMAL_PATTERN = (
    r"^\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*+\z"
)


def quoted_col(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since CSV headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def written_cell(name: str) -> Column:
    """Format a domain list column as a string for CSV output."""
    cell = quoted_col(name).cast("string")
    return (
        F.coalesce(cell, F.lit(MISSING_TEXT)) if name in TEXT_RESULT_COLUMNS else cell
    )


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or exactly matches a missing-value marker."""
    return cell.isNull() | cell.isin(*NA_VALUES)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null. Values are not trimmed, so padded markers are kept."""
    return F.when(~cell.isin(*NA_VALUES), cell)


def is_pending(category: Column) -> Column:
    """Return whether a row with this category still needs to be classified."""
    unresolved_pattern = rf"^{SPACE}*+(?:{'|'.join(UNRESOLVED_CATEGORIES)})?{SPACE}*+\z"
    return is_missing(category) | category.rlike(unresolved_pattern)


def normalized_industry() -> Column:
    """Lowercase the free-text industry and collapse its whitespace. Return null if missing or blank."""
    return F.nullif(
        squeeze(F.lower(null_if_missing(F.col("other_industry_category")))), F.lit("")
    )


def truncate_to_int(number: Column) -> Column:
    """Parse a decimal string and truncate toward zero. Return null on invalid input or 64-bit overflow.

    The decimal point is shifted with string operations, since a double would lose precision.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _DECIMAL_PATTERN, n) for n in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    width = F.length(digits) - F.length(fraction) + shift
    return (
        F.when(number.rlike(r"^[0-9]++\z"), number)
        .when(number.rlike(_DECIMAL_PATTERN) & ((digits == "") | (width < 1)), "0")
        .when(
            width.between(1, 19), F.concat(sign, F.rpad(digits, width.cast("int"), "0"))
        )
        .try_cast("bigint")
    )


def lenient_int(cell: Column) -> Column:
    """Parse a decimal string and truncate toward zero. Return 0 on invalid input or 64-bit overflow."""
    return F.coalesce(truncate_to_int(cell), F.lit(0))


def confidence_band(confidence: Column) -> Column:
    """Return the band name for a confidence score, or ``invalid`` if it is outside 0 to 100."""
    bands = [
        F.when(confidence.between(*bounds), band)
        for band, bounds in CONFIDENCE_BANDS.items()
    ]
    return F.coalesce(*bands, F.lit("invalid"))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )
