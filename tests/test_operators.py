"""Test the distributed operators against plain Python references, using data spread over many partitions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from firmscope.operators.graph import connected_components, resolve_chains
from firmscope.operators.groups import with_group_aggregates
from firmscope.operators.id_sets import MAX_BROADCAST_WORDS, id_extent, filter_by_ids
from firmscope.operators.ordered import (
    fill_forward,
    iter_batches,
    add_row_index,
    number_consecutive_runs,
)
from firmscope.operators.spelling import generate_candidates, canonicalize_spellings
from tests.support import make_df, collect_tuples


def make_skewed_rows(values: list, weights: list[int]) -> list[tuple]:
    """Return sorted (key, id, value) rows with two hot keys that each span several partitions."""
    rng = random.Random(7)
    keys = rng.choices(["a", "hot", "m", "n", "warm", "z"], [1, 50, 1, 1, 30, 1], k=900)
    return sorted(
        (key, row_id, rng.choices(values, weights)[0])
        for row_id, key in enumerate(keys)
    )


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            curr_row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def test_group_aggregates_on_skewed_keys(large_plans):
    rows = make_skewed_rows(["x"], [1])
    df = make_df(large_plans, rows, "key string, id bigint, value string")
    group_sizes = Counter(key for key, *_ in rows)
    result_df = with_group_aggregates(df, ["key"], "id", size=F.count("*"))
    assert collect_tuples(result_df) == [(*row, group_sizes[row[0]]) for row in rows]


def test_row_index_follows_sort_order(large_plans):
    ids = random.Random(8).sample(range(-(10**12), 10**12), 700)
    indexed_df = add_row_index(
        make_df(large_plans, [(n,) for n in ids], "id bigint"), ["id"], "place"
    )
    assert [tuple(row) for row in indexed_df.collect()] == [
        (n, index) for index, n in enumerate(sorted(ids))
    ]


@pytest.mark.parametrize(
    ("n_rows", "batch_rows", "stop_after", "sizes"),
    [
        (10, 4, None, [4, 4, 2]),
        (10, 3, 5, [3, 2]),
        (5, 9, 2, [2]),
        (1, 9, 2, [1]),
        (0, 9, None, []),
        (3, 9, 0, []),
    ],
)
def test_iter_batches_respects_batch_size_and_row_limit(
    spark, n_rows, batch_rows, stop_after, sizes
):
    batches = list(
        iter_batches(spark.range(n_rows).toDF("row_id"), batch_rows, stop_after)
    )
    contents = [collect_tuples(batch_df) for batch_df, _ in batches]
    assert [size for _, size in batches] == [len(rows) for rows in contents] == sizes
    assert sum(contents, []) == [(n,) for n in range(sum(sizes))]


@pytest.mark.parametrize("null_weight", [1, 400])
def test_forward_fills_across_partitions(large_plans, null_weight):
    rows = make_skewed_rows([None, "x", "y"], [null_weight, 1, 1])
    last_non_null = {}
    expected = []
    for key, row_id, value in rows:
        last_non_null[key] = value or last_non_null.get(key)
        expected.append((key, row_id, last_non_null[key]))
    df = make_df(large_plans, rows[::-1], "key string, id bigint, value string")
    assert collect_tuples(fill_forward(df, "key", ["id"], "value")) == expected


@pytest.mark.parametrize("up_weight", [1, 300])
def test_numbers_consecutive_runs_across_partitions(large_plans, up_weight):
    rows = make_skewed_rows(["up", "down"], [up_weight, 1])
    expected = [
        (*row, run_number)
        for _, key_rows in itertools.groupby(rows, lambda row: row[0])
        for run_number, (_, run_rows) in enumerate(
            itertools.groupby(key_rows, lambda row: row[2]), 1
        )
        for row in run_rows
    ]
    df = make_df(large_plans, rows[::-1], "key string, id bigint, value string")
    assert (
        collect_tuples(number_consecutive_runs(df, "key", ["id"], "value", "number"))
        == expected
    )


@pytest.mark.parametrize(
    ("words", "join"), [(6, "BroadcastHash"), (MAX_BROADCAST_WORDS + 1, "ShuffledHash")]
)
def test_filter_by_ids_is_exact_with_and_without_broadcast(spark, capsys, words, join):
    target_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 64, 2**63 - 1]
    df = make_df(
        spark, [(n,) for n in [*range(-70, 70), 0, -(2**63), 2**63 - 1]], "id bigint"
    )
    extent = Row(lowest=min(target_ids), highest=max(target_ids), most_words=words)
    filtered_df = filter_by_ids(
        df, make_df(spark, [(n,) for n in target_ids], "id bigint"), "id", extent
    )
    assert collect_tuples(filtered_df) == [(n,) for n in sorted([*set(target_ids), 0])]
    filtered_df.explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize(
    ("ids", "extent"),
    [
        ([], (None, None, 0)),
        (range(-1, 129), (-1, 128, 4)),
        ([0, 10**18], (0, 10**18, 2)),
    ],
)
def test_id_extent_returns_bounds_and_max_bitmap_words(spark, ids, extent):
    df = make_df(spark, [(n,) for n in ids], "id bigint")
    assert df.agg(id_extent(F.col("id"))).first()[0] == extent


@pytest.mark.parametrize(("max_hops", "salted"), [(0, False), (4, True), (30, False)])
def test_resolve_chains_stops_exactly_at_max_hops(spark, monkeypatch, max_hops, salted):
    if salted:
        monkeypatch.setattr("firmscope.operators.graph.HARMLESS_ROWS", 0)
    edges = (
        [(n, n - 1) for n in range(1, 36)]
        + [(100, None)]
        + [(n, n - 1) for n in range(101, 136)]
    )
    edges += [(200, 200), (201, 202), (202, 201), (203, 201)]
    expected = [
        (
            (n, n - n % 100, n % 100)
            if n < 200 and n % 100 <= max_hops
            else (n, None, None)
        )
        for n, _ in edges
    ]
    edges_df = make_df(spark, edges, "source bigint, target bigint")
    assert collect_tuples(resolve_chains(edges_df, max_hops)) == expected


def test_connected_components_of_long_path_star_and_isolated_nodes(spark, monkeypatch):
    monkeypatch.setattr("firmscope.operators.graph.HARMLESS_ROWS", 0)
    nodes = random.Random(9).sample(range(1000), 1000)
    path = nodes[:400]
    star = nodes[400:997]
    isolated = nodes[997:]
    edges = [*itertools.pairwise(path), *[(leaf, star[0]) for leaf in star]]
    edges += [
        (isolated[0], None),
        (None, isolated[1]),
        (isolated[2], isolated[2]),
        (None, None),
    ]
    components = [path, star, *[[node] for node in isolated]]
    result_df = connected_components(make_df(spark, edges, "node bigint, peer bigint"))
    assert collect_tuples(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize(
    ("pattern_length", "few_candidates"), [(12, 8), (32, 8), (12, 1)]
)
def test_canonicalize_spellings_matches_brute_force(
    spark, monkeypatch, pattern_length, few_candidates
):
    monkeypatch.setattr("firmscope.operators.spelling.FEW_CANDIDATES", few_candidates)
    rng, counts = random.Random(10), {}
    for length in (1, 3, 11, 12, 13, 14, 33, 70):
        variants = ["".join(rng.choices("ab𝒳 ", k=length))]
        for _ in range(25):
            text = rng.choice(variants)
            pos = rng.randint(0, len(text))
            variants.append(
                text[:pos]
                + rng.choice(["", "a", "𝒳", "é"])
                + text[pos + rng.randrange(2) :]
            )
        counts |= {
            text: rng.choice([1, 1, 2, 3, rng.randint(4, 99)])
            for text in variants
            if text
        }
    expected = []
    for text, n_rows in sorted(counts.items()):
        similar_length_texts = [
            other for other in counts if abs(len(other) - len(text)) <= 2
        ]
        candidates = [
            (-counts[other], edit_distance(text, other), other)
            for other in similar_length_texts
        ]
        _, distance, canonical = min(
            candidate for candidate in candidates if candidate[1] <= 2
        )
        expected.append((text, n_rows, canonical, distance))
    df = make_df(spark, list(counts.items()), "text string, n_rows bigint")
    assert collect_tuples(canonicalize_spellings(df, pattern_length)) == expected


def test_candidate_count_scales_linearly_for_texts_with_common_prefix(spark):
    def count_candidates(n_texts: int) -> int:
        text = F.concat(
            F.lit("wholesale and retail trade of spare parts, branch "),
            F.substring(F.md5(F.hex("id")), 1, 5),
        )
        return generate_candidates(
            spark.range(n_texts).select(text.alias("text"), F.lit(2).alias("n_rows"))
        ).count()

    assert count_candidates(400) <= 2.2 * count_candidates(200)
