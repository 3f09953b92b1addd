"""Extraction of employee head counts from website text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.record import CHOICES

# _STAFF terms indicate a head count whenever they follow a number. _PEOPLE terms also need a verb
# such as "employs". _WORKFORCE terms precede "of" and a number, as in "team of 12".
_STAFF = "employees?|colleagues|staff|co-?workers|team members|specialists|(?:co-?)?founders|of us"
_PEOPLE = "people|persons?|friends|professionals|experts|engineers|consultants|workers"
_EMPLOYMENT_PHRASES = "employs?|employing|counts|run by|we are"
_WORKFORCE = "team|crew|staff|workforce|head ?count"

_APPROXIMATION = "(?:(?:about|almost|around|just|more than|nearly|over|some) )?"
_NUMBER = r"(?<![\w.,$€£-])(?:[1-9][0-9]{0,2}(?:[,.' ][0-9]{3}){1,2}|[1-9][0-9]{0,6})(?![\w%]|[.,][0-9])"
_STATEMENT = (
    rf"(?i)\b(?:(?:{_WORKFORCE}) of {_APPROXIMATION}{_NUMBER}"
    rf"|(?:{_EMPLOYMENT_PHRASES}) {_APPROXIMATION}{_NUMBER}\+? (?:{_PEOPLE})\b"
    rf"|{_NUMBER}(?:\+? (?:full-time )?(?:{_STAFF})|-person (?:{_WORKFORCE})| people work)\b)"
)
# Inclusive upper bound of each size range except the last, which is unbounded.
_SIZE_RANGE_UPPER_BOUNDS = (1, 5, 20, 50, 100, 200, 500)


def extract_head_count_statement(text: Column) -> Column:
    """Return the first head count statement verbatim, or null. Customer counts are ignored."""
    return F.regexp_substr(text, F.lit(_STATEMENT))


def head_count(statement: Column) -> Column:
    """Parse the number from a statement returned by ``extract_head_count_statement``."""
    return F.regexp_replace(statement, "[^0-9]", "").cast("bigint")


def size_range(count: Column) -> Column:
    """Return the first company size range that contains the head count. Bounds are inclusive."""
    *bounded, largest = CHOICES["company_size"]
    ranges = [
        F.when(count <= upper, name)
        for name, upper in zip(bounded, _SIZE_RANGE_UPPER_BOUNDS, strict=True)
    ]
    return F.coalesce(*ranges, F.when(count.isNotNull(), largest))
