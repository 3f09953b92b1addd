"""Readers for the two job configuration tables: the vocabulary and the prompt profiles."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmscope.profiles import PROFILES, Profile
from firmscope.sources.tables import read_table


def allowed_values(vocabulary: DataFrame, field: str) -> DataFrame:
    """Return ``allowed_value`` and ``sort_no`` for each value the model may choose for a field."""
    return vocabulary.filter(F.col("field_name") == field).select(
        "allowed_value", "sort_no"
    )


def read_profile(spark: SparkSession, data_dir: str, name: str) -> Profile:
    """Read a stored profile by name, or return one without a prompt template if it is not found.

    A profile that shares a name with a built-in profile inherits its remaining settings.
    """
    stored = (
        read_table(spark, data_dir, "prompt_profiles")
        .filter(F.col("profile_name") == name)
        .first()
    )
    return (
        _as_profile(stored)
        if stored
        else replace(_get_builtin_profile(name), prompt_template=None)
    )


def iter_profile_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> Iterator[tuple[Profile, ...]]:
    """Iterate over all stored profiles in pages small enough to inline as literals in one query plan."""
    return batched(
        map(
            _as_profile,
            read_table(spark, data_dir, "prompt_profiles").toLocalIterator(),
        ),
        page_size,
    )


def _as_profile(stored: Row) -> Profile:
    name, snippet_len, template = stored
    return replace(
        _get_builtin_profile(name), snippet_len=snippet_len, prompt_template=template
    )


def _get_builtin_profile(name: str) -> Profile:
    return PROFILES.get(name, Profile(name, None))
