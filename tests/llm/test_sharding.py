"""Tests for minimax sharding against a reference feasibility check over all groups."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from firmscope.llm import jobs
from firmscope.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    uses_python_workers,
    make_text_df,
)
from tests.support import records, make_df, collect_tuples


def fits_in_shards(sizes, capacity, n_shards):
    shards_used, shard_size = 1, 0
    for size in sizes:
        shards_used, shard_size = (
            (shards_used, shard_size + size)
            if shard_size + size <= capacity
            else (shards_used + 1, size)
        )
    return shards_used <= n_shards and max(sizes) <= capacity


def get_shard_sizes(rows, group_col):
    """Return sorted shard sizes, asserting that shard IDs and slots are contiguous and no group spans shards."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[group_col], row["shard"]) for row in rows}) == len(
        {row[group_col] for row in rows}
    )
    return sorted(shard_sizes.values())


@pytest.mark.parametrize(
    "n_groups, n_shards, n_hot",
    [(40_000, 7, 0), (900, 40, 0), (3_000, 40, 1_500), (41, 40, 0), (5, 9, 0)],
)
def test_minimizes_max_shard_size(spark, n_groups, n_shards, n_hot):
    rng = random.Random(n_groups)
    rows = [(n, rng.choice([16, 100, 2_000])) for n in range(n_groups)] + [
        (None, 700)
    ] * n_hot
    input_df = make_df(spark, rows, "text bigint, size bigint").repartition(3)
    assignments = assign_shards(
        input_df, n_shards, F.col("size"), F.col("text"), F.col("size")
    )
    assert not uses_python_workers(assignments)
    assignments = records(assignments.orderBy("shard", "slot"))
    group_sizes = Counter()
    for row in assignments:
        group_sizes[row["text"]] += row["size"]
    shard_sizes = get_shard_sizes(assignments, "text")
    assert len(assignments) == len(rows) and len(shard_sizes) == min(n_shards, n_groups)
    assert not fits_in_shards(list(group_sizes.values()), shard_sizes[-1] - 1, n_shards)
    assert shard_sizes[-2] - shard_sizes[0] <= 4_000


def test_writes_edge_case_rows_to_shards(spark, tmp_path):
    docs = add_conflicting_columns(
        make_text_df(
            spark, [(1, "é"), (1, "é"), (None, ""), (2, None), (3, "x" * 1_000_000)]
        )
    )
    write_shards(docs, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(written_df.columns) == sorted(docs.columns)
    sized_df = written_df.withColumns(
        {"size": record_size(), "text": F.coalesce("text", F.lit(""))}
    )
    assert get_shard_sizes(records(sized_df), "text") == [32, 36, 1_000_016]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            assign_shards(
                documents(spark, []), 4, record_size(), F.col("text"), F.col("doc_id")
            )
        )
        == []
    )


def test_job_produces_forty_balanced_shards(spark, sample_dir):
    rows = records(jobs.shard_layout(spark, sample_dir))
    shard_sizes = get_shard_sizes(rows, "text_crc32")
    assert len(shard_sizes) == 40
    assert shard_sizes[-1] - shard_sizes[0] <= max(row["size"] for row in rows)
