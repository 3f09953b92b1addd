"""Order-dependent operators over a whole table or over groups of any size.

The table is sorted into range partitions (``_slice``) of roughly equal size, whose boundaries can
split hot groups and ties. Each partition is processed independently, and any state it needs from
preceding partitions comes from a summary with one row per partition. That summary is bounded by
the number of shuffle partitions, so it can be processed in one task and broadcast.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmscope.sources.scratch import (
    checkpoint_partitions,
    materialize_with_metrics,
    scratch_path,
)

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def _sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and add their partition id, ``_slice``, and 0-based offset in it, ``_slice_row``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    # Range bounds are sampled, so checkpoint the partitions to keep them stable when reused.
    return checkpoint_partitions(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_slice_row": row_offset}
        )
    )


def _preceding_partitions_window() -> WindowSpec:
    return Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def add_row_index(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort by ``order_by`` and add a global 0-based row index as ``output_col``."""
    partitioned = _sort_into_partitions(df, order_by)
    rows_before = F.coalesce(
        F.sum("count").over(_preceding_partitions_window()), F.lit(0)
    )
    offsets = (
        partitioned.groupBy("_slice")
        .count()
        .select("_slice", rows_before.alias(output_col))
    )
    joined = partitioned.join(F.broadcast(offsets), "_slice")
    return joined.withColumn(output_col, F.col(output_col) + F.col("_slice_row")).drop(
        "_slice", "_slice_row"
    )


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[str], **aggregates: tuple[Callable, Column]
) -> DataFrame:
    """Sort by ``order_by`` and add running aggregates up to and including each row.

    Each aggregate is a pair of ``F.sum`` or ``F.max`` and its argument, which may use earlier aggregates.
    """
    partitioned = _sort_into_partitions(df, order_by)
    window = Window.partitionBy("_slice").orderBy("_slice_row")
    for name, (agg_func, value) in aggregates.items():
        totals = partitioned.groupBy("_slice").agg(agg_func(value).alias(name))
        prior_totals = totals.select(
            "_slice", agg_func(name).over(_preceding_partitions_window()).alias(name)
        )
        prior = F.col(name)
        local = agg_func(value).over(window)
        combined = (
            F.zeroifnull(prior) + F.zeroifnull(local)
            if agg_func is F.sum
            else F.greatest(prior, local)
        )
        partitioned = partitioned.join(F.broadcast(prior_totals), "_slice").withColumn(
            name, combined
        )
    return partitioned.drop("_slice", "_slice_row")


def iter_batches(
    df: DataFrame, batch_size: int, max_rows: int | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield materialized batches of ``batch_size`` rows in ``row_id`` order, with their row counts.

    The last batch may be smaller. ``max_rows``, if set, limits the total number of rows yielded.
    """
    if batch_size < 1:
        raise ValueError("a batch needs at least one row")
    df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    n_rows = metrics["n_rows"] if max_rows is None else min(metrics["n_rows"], max_rows)
    if n_rows == metrics["n_rows"] <= batch_size:
        if n_rows:
            yield df, n_rows
        return
    spark = df.sparkSession
    queue_path = scratch_path(spark, "queue")
    indexed = add_row_index(df, ["row_id"], "batch").filter(F.col("batch") < n_rows)
    batch_expr = F.call_function("div", F.col("batch"), F.lit(batch_size))
    indexed.withColumn("batch", batch_expr).write.partitionBy("batch").parquet(
        queue_path
    )
    for batch_id, start in enumerate(range(0, n_rows, batch_size)):
        yield spark.read.schema(df.schema).parquet(
            f"{queue_path}/batch={batch_id}"
        ), min(batch_size, n_rows - start)


def fill_forward(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Replace each null in ``value_col`` with the last preceding non-null value for the same key."""
    partitioned = _sort_into_partitions(df, [key, *order_by])
    non_null_offset = F.when(F.col(value_col).isNotNull(), F.col("_slice_row"))
    last_values = partitioned.groupBy("_slice").agg(
        F.max_by(F.struct(key, value_col), non_null_offset).alias("last")
    )
    prior_values = last_values.select(
        "_slice",
        F.last("last", ignorenulls=True)
        .over(_preceding_partitions_window())
        .alias("inherited"),
    )
    window = Window.partitionBy("_slice", key).orderBy("_slice_row")
    filled = F.coalesce(
        F.last(value_col, ignorenulls=True).over(window),
        F.when(F.col("inherited")[key] == F.col(key), F.col("inherited")[value_col]),
    )
    joined = partitioned.join(F.broadcast(prior_values), "_slice")
    return joined.withColumn(value_col, filled).select(*df.columns)


def number_consecutive_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Number the runs of equal non-null ``value_col`` values in ``output_col``, from 1 for each key."""
    partitioned = _sort_into_partitions(df, [key, *order_by])
    window = Window.partitionBy("_slice", key).orderBy("_slice_row")
    flagged = partitioned.withColumn(
        "changed", F.col(value_col) != F.lag(value_col).over(window)
    )
    with_change_counts = flagged.withColumn(
        "changes", F.count_if("changed").over(window)
    )

    # Only a partition's first key can continue from the preceding partitions.
    boundary_rows = with_change_counts.groupBy("_slice").agg(
        F.min_by(F.struct(key, value_col), "_slice_row").alias("head"),
        F.max_by(F.struct(key, value_col, "changes"), "_slice_row").alias("tail"),
    )
    tail = F.col("tail")
    summary_window = Window.orderBy("_slice")
    next_head = F.lead("head").over(summary_window)
    carryovers = boundary_rows.select(
        "_slice",
        F.lead("_slice").over(summary_window).alias("next_slice"),
        F.when(next_head[key] == tail[key], tail[key]).alias(key),
        (tail["changes"] + (next_head[value_col] != tail[value_col]).cast("int")).alias(
            "changes"
        ),
    ).filter(F.col(key).isNotNull())
    prior_changes = F.sum("changes").over(Window.partitionBy(key).orderBy("_slice"))
    offsets = carryovers.withColumn("earlier", prior_changes).select(
        F.col("next_slice").alias("_slice"), key, "earlier"
    )

    run_number = F.col("changes") + F.coalesce("earlier", F.lit(0)) + 1
    joined = with_change_counts.join(F.broadcast(offsets), ["_slice", key], "left")
    return joined.select(*df.columns, run_number.alias(output_col))
