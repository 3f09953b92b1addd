"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With full texts it uses hundreds of megabytes of off-heap memory
    per executor. The setting is not restored, since results are evaluated lazily after an operator returns.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files as soon as the step is materialized."""
    previous_value = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, previous_value)


def unused_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    temp_column = unused_name()
    with_struct = df.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from a row's integer id and text hash, usable even with null or duplicate ids."""
    # Match the type read back from Parquet; otherwise a join would cast the key and reshuffle the texts.
    return F.struct(F.col(id_column), F.xxhash64(text_column)).cast(
        "struct<id: bigint, text_hash: bigint>"
    )


def select_one_row_per_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``keys``, dropping any duplicates."""
    key_column = unused_name()
    deduplicated = docs.withColumn(
        key_column, row_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return deduplicated.join(
        keys.select(F.col("row_key").alias(key_column)), key_column, "left_semi"
    ).drop(key_column)
