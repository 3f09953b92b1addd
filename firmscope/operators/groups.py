"""Per-group operators that stay distributed when the data is skewed.

A window over a hot key, such as a large mail host, puts all of its rows in one task. These
operators compute the same results with aggregations, which combine rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, regardless of input size.

    Use when the downstream work is far greater than adaptive query execution would infer from size.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with their 1-based rank in ``place``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("place", rank)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys``, ``order_by`` and ``columns`` from the row that sorts last in each group."""
    last_row = F.max(F.struct(*order_by, *columns)).alias("last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "last.*")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Keys must not be null.

    Rows are salted by the column ``salt_by``, which should vary within a group. A group's result
    is replicated only for the salts it uses, so small groups cost nothing extra and a hot key is
    joined across ``NUM_SALT_BUCKETS`` buckets. ``df`` is read twice.
    """
    salted = _add_salt(df, salt_by)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join a table with one row per ``join_key``, salted as in ``with_group_aggregates``."""
    salted = _add_salt(df, salt_by)
    salts_by_key = salted.groupBy(join_key).agg(F.collect_set("_salt").alias("_salt"))
    replicated = lookup_df.join(salts_by_key, join_key).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def pivot_attempts(
    log: DataFrame, keys: Sequence[str], entry_id: str, max_attempts: int, entry: Column
) -> tuple[DataFrame, list[Column]]:
    """Pivot attempts 1 to ``max_attempts`` to one row per key; return the result and its attempt columns.

    Each column holds ``entry`` from the log row with the lowest ``entry_id`` for that attempt, or null.
    The result has a fixed size per key and is unaffected by redelivery and arrival order, so it can
    also serve as streaming state.
    """
    col_names = {
        attempt: f"attempt_{attempt}" for attempt in range(1, max_attempts + 1)
    }
    agg_exprs = [
        F.min_by("entry", F.when(F.col("attempt") == attempt, F.col(entry_id))).alias(
            name
        )
        for attempt, name in col_names.items()
    ]
    valid_attempts = log.filter(F.col("attempt").between(1, max_attempts))
    entries = valid_attempts.select(*keys, "attempt", entry_id, entry.alias("entry"))
    return entries.groupBy(*keys).agg(*agg_exprs), [
        F.col(name) for name in col_names.values()
    ]


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS)))
