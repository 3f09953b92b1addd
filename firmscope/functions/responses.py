"""Expressions that derive website status from the columns of a fetch log entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.record import REACHABLE, UNREACHABLE

# Maps each recorded network error reason to the error classes it covers.
ERROR_LABELS = {
    "Timeout": ("Timeout", "ConnectTimeout", "ReadTimeout"),
    "SSL Error": ("SSLError",),
    "Connection Error": ("ConnectionError", "ProxyError"),
}


def has_response() -> Column:
    """Return whether the attempt received any HTTP response, including an error response."""
    return F.col("status_code").isNotNull()


def is_html_page() -> Column:
    """Return true if the attempt received a successful HTML response, otherwise false or null."""
    return (F.col("status_code") < 400) & F.col("content_type").contains("text/html")


def website_status() -> Column:
    """Return ``reachable`` for a successful HTML response and ``unreachable`` for anything else."""
    return F.when(is_html_page(), REACHABLE).otherwise(UNREACHABLE)


def website_reason() -> Column:
    """Return the HTTP status code as a string, falling back to a known error label, then the error message."""
    labels = [
        F.when(F.col("error_class").isin(*classes), label)
        for label, classes in ERROR_LABELS.items()
    ]
    return F.coalesce(F.col("status_code").cast("string"), *labels, F.col("error_text"))
