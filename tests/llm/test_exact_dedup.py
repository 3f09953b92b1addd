"""Tests for exact deduplication and minimal perfect hashing."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from firmscope.llm import exact_dedup
from firmscope.llm.exact_dedup import (
    History,
    PerfectHash,
    drop_exact_duplicates,
    drop_seen,
    find_exact_duplicates,
)
from firmscope.llm.tables import read_corpus_table
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    make_text_df,
    split_words,
)
from tests.support import collect_tuples


@pytest.mark.parametrize("n", [0, 1, 2, 33, 20_000])
def test_hash_is_minimal_and_perfect(n):
    digests = np.random.default_rng(n).integers(2**64, size=(n, 4), dtype=np.uint64)
    digests[:, :3] = 7
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(n))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 4 * n + 256


@pytest.mark.parametrize("n_batches", [1, 3])
def test_duplicate_groups_match_python_reference(large_plans, n_batches):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices("ab😀 \t\n\v\f\r\xa0", k=rng.randint(0, 7)))
        for _ in range(2000)
    ]
    texts += ["hot"] * 1000 + [
        None,
        "x" * 2_000_000,
        "x" * 2_000_000 + " ",
        "x" * 2_000_000 + "y",
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized.encode()).digest(),
        )
        for normalized, group in groups.items()
        for _, doc_id in group
    )
    assert (
        collect_tuples(
            find_exact_duplicates(documents(large_plans, texts), n_batches).drop(
                "row_key"
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    docs = add_conflicting_columns(
        make_text_df(
            spark,
            [
                (3, "a"),
                (3, "a"),
                (None, "a"),
                (3, "b"),
                (None, "c"),
                (4, None),
                (5, ""),
            ],
        )
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (3, "a"),
        (3, "b"),
        (4, None),
    ]
    assert collect_tuples(drop_exact_duplicates(documents(spark, []))) == []


def test_texts_are_shuffled_once(large_plans, sample_dir, capsys):
    deduped_df = drop_exact_duplicates(
        read_corpus_table(large_plans, sample_dir, "documents")
    )
    deduped_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(_") == 2 and "hashpartitioning(cast" not in plan


def test_saved_history_deduplicates_later_batches_and_reshards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "SHARD_TEXTS", 40)
    first_batch_df, history = drop_seen(
        documents(spark, map(str, range(300))), History.empty(spark)
    )
    assert first_batch_df.count() == 300
    history.save(str(tmp_path))
    second_batch_df = make_text_df(
        spark, [(n, f" {n}") for n in range(200, 700)] + [(1000, " 699 ")]
    )
    unseen_df, updated_history = drop_seen(
        second_batch_df, History.load(spark, str(tmp_path))
    )
    assert collect_tuples(unseen_df, "doc_id") == [
        (n,) for n in [*range(300, 699), 1000]
    ]
    assert (
        updated_history.n_texts == 700 and updated_history.n_shards > history.n_shards
    )
    assert collect_tuples(
        drop_seen(documents(spark, map(str, range(701))), updated_history)[0]
    ) == [(700, "700")]
