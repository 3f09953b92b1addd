"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from firmscope.llm import jaccard_join, jobs
from firmscope.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from firmscope.llm.shingles import shingle_sets
from firmscope.llm.tables import read_corpus_table
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    random_words,
    reference_components,
    make_text_df,
    split_words,
)
from tests.support import collect_tuples


def run_similarity_join(docs, config):
    return collect_tuples(
        find_similar_documents(docs, config).drop("component", "row_key")
    )


def brute_force_join(texts, config):
    shingles = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - config.n_words + 1, bool(words)))
        shingles.append(
            {" ".join(words[start : start + config.n_words]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingles), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= config.min_percent * (len(left) + len(right) - overlap)
    ]
    degrees = Counter(itertools.chain(*edges))
    components = reference_components(len(shingles), edges)
    return [
        (n, len(shingles[n]), components[n], degrees[n])[: 3 + config.count_links]
        for n in range(len(shingles))
    ]


def generate_near_duplicates(rng):
    """Generate clusters of near-duplicates, plus sliding windows over one long text that form similarity chains."""
    base_words = random_words(rng, 900)
    texts = [base_words[start : start + 100] for start in range(0, 800, 5)]
    for _ in range(6):
        cluster = [random_words(rng, rng.randint(20, 200))]
        for _ in range(25):
            cluster.append(
                replace_random_words(rng, rng.choice(cluster), rng.randint(0, 3))
            )
        texts += cluster
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(count_links=True),
        JaccardJoinConfig(3, 90, True, leaf_rows=4, task_load=10),
        JaccardJoinConfig(task_load=5),
    ],
)
def test_edge_counts_and_components_match_brute_force(large_plans, join):
    texts = generate_near_duplicates(random.Random(7))
    assert run_similarity_join(documents(large_plans, texts), join) == brute_force_join(
        texts, join
    )


def test_pivot_partitioning_of_large_regions_preserves_edges(spark, monkeypatch):
    """Sliding windows with a one-word stride put a long chain of similar documents in each initial region."""
    words = random_words(random.Random(8), 700)
    texts = [" ".join(words[start : start + 250]) for start in range(450)]
    calls = []
    original_try_pivots = jaccard_join._try_pivots
    monkeypatch.setattr(
        jaccard_join,
        "_try_pivots",
        lambda *args: calls.append(1) or original_try_pivots(*args),
    )
    config = JaccardJoinConfig(3, 96, True, n_pivots=4, leaf_rows=8, task_load=60)
    assert run_similarity_join(documents(spark, texts), config) == brute_force_join(
        texts, config
    )
    assert len(calls) > 1


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(19)
    words = random_words(rng, 150)
    texts = [
        " ".join(replace_random_words(rng, words, 1 if n < 6_000 else 12))
        for n in range(9_000)
    ]
    tiles = []
    original_in_tiles = jaccard_join.in_tiles
    monkeypatch.setattr(
        jaccard_join,
        "in_tiles",
        lambda *args, **kwargs: tiles.append(original_in_tiles(*args, **kwargs))
        or tiles[0],
    )
    actual = run_similarity_join(documents(spark, texts), JaccardJoinConfig(3, 90))
    assert [component for *_, component in actual] == [0] * 6_000 + list(
        range(6_000, 9_000)
    )
    assert tiles[0].count() < len(texts)


@pytest.mark.parametrize("seed", range(4))
def test_recursive_region_join_counts_each_edge_once(seed):
    texts = generate_near_duplicates(random.Random(seed))
    config = JaccardJoinConfig(3, 85, True, n_pivots=4, leaf_rows=4)
    region_table = pa.table(
        {
            "region": [0] * len(texts),
            "node": range(len(texts)),
            "copies": [1] * len(texts),
            "marks": pa.array([[]] * len(texts), pa.list_(pa.int64())),
            "shingles": list(shingle_sets(pa.array(texts), 3)),
        }
    )
    leaf_tables = list(jaccard_join._join_region(region_table, config))
    rows = pa.concat_tables(leaf_tables).to_pylist()
    degrees = sum((Counter({row["node"]: row["n_links"]}) for row in rows), Counter())
    components = reference_components(
        len(texts), [(row["node"], row["peer"]) for row in rows]
    )
    assert len(leaf_tables) > config.n_pivots
    assert [(components[n], degrees[n]) for n in range(len(texts))] == [
        row[2:] for row in brute_force_join(texts, config)
    ]


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_doc_words = random_words(random.Random(9), 120_000)
    texts = [
        *("a b c d e f g h i j k l", "A\tB\nC  d e f g h i j K ", "a b c d e f g h i"),
        *("one two", " ONE two", "one", "É", "é", "one\xa0two", "", " \r", None, None),
        *(" ".join(long_doc_words), " ".join(long_doc_words[5:])),
    ]
    config = JaccardJoinConfig(3, 90, count_links=True)
    assert run_similarity_join(
        add_conflicting_columns(documents(spark, texts)), config
    ) == brute_force_join(texts, config)
    assert collect_tuples(find_similar_documents(documents(spark, []))) == []


def test_keeps_one_row_per_group(spark):
    rows = [
        (5, "x y"),
        (5, "x y"),
        (None, "X y"),
        (7, "x Y"),
        (5, "other"),
        (None, "alone"),
        (1, ""),
        (2, None),
    ]
    docs = add_conflicting_columns(make_text_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (1, ""),
        (2, None),
        (5, "other"),
        (5, "x y"),
    ]


def test_job_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert collect_tuples(jobs.near_copy_groups(spark, sample_dir)) == brute_force_join(
        texts, JaccardJoinConfig(3, 90)
    )
