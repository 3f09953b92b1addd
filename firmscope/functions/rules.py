"""Validation rules for enriched records, evaluated on the columns of a normalized domain list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.cells import is_missing, true_condition_names, null_if_missing
from firmscope.record import OTHER, REACHABLE, UNREACHABLE


def contradictions() -> dict[str, Column]:
    """Map each cross-column consistency rule to a condition that is true when it is violated."""
    is_other = F.col("category").eqNullSafe(OTHER)
    has_other_industry = ~is_missing(F.col("other_industry_category"))
    status = F.col("website_status")
    rating = null_if_missing(F.col("website"))
    return {
        "other_missing": is_other & ~has_other_industry,
        "other_unexpected": ~is_other & has_other_industry,
        "rated_though_down": (status == UNREACHABLE) & (rating != UNREACHABLE),
        "unrated_though_up": (status == REACHABLE) & (rating == UNREACHABLE),
    }


def validation_errors(is_allowed: dict[str, Column]) -> Column:
    """Return the sorted names of the failed checks that block a record from being published.

    ``is_allowed`` maps each field to whether its value is in the vocabulary.
    """
    return true_condition_names(
        {
            "confidence": ~F.col("confidence").between(0, 100),
            "domain": is_missing(F.col("domain")),
            **{
                field: is_missing(F.col(field)) | ~allowed
                for field, allowed in is_allowed.items()
            },
            **contradictions(),
        }
    )
