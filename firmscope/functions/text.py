"""String helpers for letter case and Unicode whitespace. Spark's ``trim`` handles only plain spaces."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (including non-breaking spaces) and the four ASCII separator control characters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, rf"^{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(rf"^{SPACE}*+\z")


def squeeze(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    # The pattern skips single plain spaces to avoid one redundant replacement per word.
    return F.trim(F.regexp_replace(text, f"{SPACE}(?:{SPACE}+|(?<! ))", " "))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal substrings."""
    return reduce(
        operator.or_,
        (text.contains(substring) for substring in substrings),
        F.lit(False),
    )


def snippet(text: Column, length: int) -> Column:
    """Return the first ``length`` code points, or an empty string if ``length`` is less than 1."""
    return F.substring(text, 1, max(length, 0))
