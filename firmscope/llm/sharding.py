"""Partition a corpus into shards, minimizing the maximum shard size, using only DataFrame functions.

Rows form atomic groups, the groups are ordered by hash key, and each shard is a contiguous key range.
The minimum feasible capacity is found by binary search with a greedy feasibility check. The search
runs on a histogram of the groups, treating a bucket with multiple groups as splittable at any point.
This gives a lower bound on the capacity, so buckets that contain a shard boundary are refined and the
search is repeated until every boundary falls between groups and the capacity is exact. The histogram
size scales with the number of shards, not with the corpus size.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.frames import text_or_empty
from firmscope.operators.ordered import add_row_index
from firmscope.sources.scratch import materialize

_KEY_BITS, _SPLIT_BITS = 63, 9
# Bytes per record in addition to its text, for the id and the length.
RECORD_OVERHEAD = 16


class _KeyRange(NamedTuple):
    """A histogram bucket of groups whose keys differ only in the lowest ``free_bits`` bits."""

    lowest: int
    highest: int
    size: int
    n_rows: int
    free_bits: int


def record_size(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus the per-record overhead."""
    return F.octet_length(text_or_empty(text_column)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Rows with the same ``group_key``, including null, are placed consecutively in one shard, ordered by
    ``sort_key``. Duplicate rows get adjacent slots. A null or negative ``size`` counts as 0. An
    oversized group gets its own shard, and the other groups are balanced across the remaining shards.
    Shards are empty only if there are too few groups, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.shiftrightunsigned(F.xxhash64(group_key), 64 - _KEY_BITS).alias("key")
    groups = df.groupBy(key).agg(
        F.sum(F.greatest(size, F.lit(0))).alias("size"), F.count("*").alias("n_rows")
    )
    buckets, capacity = _find_min_capacity(materialize(groups), n_shards)
    boundaries = _balanced_boundaries(
        [min(bucket.size, capacity) for bucket in buckets], capacity, n_shards
    )
    row_offsets = [0, *accumulate(bucket.n_rows for bucket in buckets)]

    keyed = df.select(F.struct("*").alias("row"), key, sort_key.alias("order"))
    indexed = add_row_index(keyed, ["key", "order"], "place")
    shard_offsets = F.lit([row_offsets[boundary] for boundary in boundaries]).cast(
        "array<bigint>"
    )
    sharded = indexed.withColumn(
        "shard", _floor_index(shard_offsets, len(boundaries), F.col("place"))
    )
    slot = F.col("place") - F.get(shard_offsets, F.col("shard"))
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return sharded.select(output_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents to ``shard=N`` Parquet partitions of similar byte size, co-locating identical texts."""
    sharded = assign_shards(
        docs,
        n_shards,
        record_size(text_column),
        text_or_empty(text_column),
        F.col(id_column),
    )
    sharded.write.partitionBy("shard").parquet(path)


def _find_min_capacity(groups: DataFrame, n_shards: int) -> tuple[list[_KeyRange], int]:
    """Return the buckets, refined until none straddles a shard boundary, and the minimum feasible capacity."""
    buckets: list[_KeyRange] = []
    to_split = {_KeyRange(0, 2**_KEY_BITS - 1, 0, 0, _KEY_BITS)}
    while to_split:
        buckets = sorted(
            [
                *(bucket for bucket in buckets if bucket not in to_split),
                *_split_key_ranges(groups, to_split),
            ]
        )
        ends = list(accumulate(bucket.size for bucket in buckets))
        capacities = range(1, max(ends, default=0) + 2)
        capacity = capacities[
            bisect_left(
                capacities,
                True,
                key=lambda size: _fill_shards(buckets, ends, size, n_shards)
                is not None,
            )
        ]
        to_split = _fill_shards(buckets, ends, capacity, n_shards)
        if len(buckets) < n_shards:
            to_split |= {bucket for bucket in buckets if bucket.lowest < bucket.highest}
    return buckets, capacity


def _fill_shards(
    buckets: Sequence[_KeyRange], ends: Sequence[int], capacity: int, n_shards: int
) -> set[_KeyRange] | None:
    """Fill shards greedily and return the buckets that straddle a boundary, or None if the data does not fit."""
    total = ends[-1] if ends else 0
    offset, to_split = 0, set()
    for _ in range(n_shards):
        max_end = offset + capacity
        if max_end >= total:
            return to_split
        index = bisect_right(ends, max_end)
        bucket = buckets[index]
        bucket_start = ends[index] - bucket.size
        if bucket.lowest == bucket.highest:
            offset = bucket_start if bucket_start > offset else ends[index]
        else:
            offset = max_end
            if bucket_start < max_end:
                to_split.add(bucket)
    return to_split if offset >= total else None


def _split_key_ranges(groups: DataFrame, buckets: set[_KeyRange]) -> list[_KeyRange]:
    """Split each bucket into at most ``2 ** _SPLIT_BITS`` sub-buckets."""
    prefixes_by_bits = defaultdict(list)
    for bucket in buckets:
        prefixes_by_bits[bucket.free_bits].append(bucket.lowest >> bucket.free_bits)
    sub_bucket_exprs = [
        F.when(
            F.shiftright("key", bits).isin(prefixes),
            F.struct(
                F.lit(bits - _SPLIT_BITS).alias("bits"),
                F.shiftright("key", bits - _SPLIT_BITS).alias("prefix"),
            ),
        )
        for bits, prefixes in prefixes_by_bits.items()
    ]
    matched_groups = groups.withColumn("part", F.coalesce(*sub_bucket_exprs)).filter(
        F.col("part").isNotNull()
    )
    histogram = matched_groups.groupBy("part").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.sum("n_rows")
    )
    return [
        _KeyRange(*stats, sub_bucket.bits) for sub_bucket, *stats in histogram.collect()
    ]


def _balanced_boundaries(
    sizes: Sequence[int], capacity: int, n_shards: int
) -> list[int]:
    """Return each shard's first bucket index, choosing the most even boundaries that respect ``capacity``.

    Plain greedy filling would leave all spare capacity in the last shards.
    """
    starts = [0, *accumulate(sizes)]
    n_shards = min(n_shards, len(sizes))
    # A backward greedy pass finds the earliest bucket from which the remaining data fits in the last n shards.
    min_boundaries = [len(sizes)]
    for _ in range(n_shards):
        min_boundaries.append(
            bisect_left(starts, starts[min_boundaries[-1]] - capacity)
        )
    boundaries = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        offset = starts[boundaries[-1]]
        low = max(min_boundaries[n_remaining], boundaries[-1] + 1)
        high = min(
            bisect_right(starts, offset + capacity) - 1, len(sizes) - n_remaining
        )
        target_end = offset + (starts[-1] - offset) / (n_remaining + 1)
        ceil_index = bisect_left(starts, target_end, low, high)
        boundaries.append(
            min(
                max(ceil_index - 1, low),
                ceil_index,
                key=lambda i: abs(starts[i] - target_end),
            )
        )
    return boundaries


def _floor_index(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element less than or equal to ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )
