"""Incremental inputs, read as a file stream or replayed from a stored table."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.sources.tables import SCHEMAS, read_table, table_path

# The column that defines each table's arrival order.
ARRIVAL_COLUMNS = {
    "signups": "signed_up_at",
    "fetch_log": "logged_at",
    "reply_log": "logged_at",
}


def read_arrivals(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the Parquet files that arrive in the directory ``landing_dir/<table_name>.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark would otherwise skip a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(landing_dir, table_name)
    )


def split_by_arrival(
    rows: DataFrame, arrival_column: str, n_batches: int = 2
) -> list[DataFrame]:
    """Split rows into consecutive, roughly equal batches by a non-null numeric or timestamp column."""
    sort_key = F.col(arrival_column).cast("double")
    probabilities = [index / n_batches for index in range(1, n_batches)]
    quantiles = rows.select(sort_key.alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    bounds = [float("-inf"), *(quantiles or probabilities), float("inf")]
    return [
        rows.filter((sort_key > start) & (sort_key <= end))
        for start, end in pairwise(bounds)
    ]


def replay_arrivals(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    landing_dir: str,
    n_batches: int = 2,
) -> Iterator[int]:
    """Replay stored tables into ``landing_dir`` in arrival order, yielding after each batch.

    Page bodies, which make up most of the fetch log's size, are dropped because no stream reads them.
    """
    batches = {
        name: split_by_arrival(
            read_table(spark, data_dir, name), ARRIVAL_COLUMNS[name], n_batches
        )
        for name in table_names
    }
    for batch_index in range(n_batches):
        for name in table_names:
            batches[name][batch_index].drop("body").write.mode("append").parquet(
                table_path(landing_dir, name)
            )
        yield batch_index
