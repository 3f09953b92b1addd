"""Tests for source mixing against a reference that sorts each source by its random sampling key."""

import random
from collections import Counter, defaultdict

import pytest

from firmscope.llm import jobs, mixing
from firmscope.llm.mixing import Mixer, round_robin_weights
from tests.llm.support import add_conflicting_columns, uses_python_workers, split_words
from tests.support import records, make_df, collect_tuples


def make_corpus_df(spark, rows):
    return make_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def reference_targets(source_sizes, budget):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = (
            budget * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 3 * source_sizes[source]
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * size_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_near_targets(report, budget=1.0):
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, budget).items():
        rows = rows_by_source[source]
        assert [(row["source_size"], row["target"]) for row in rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(rows)
        assert all(0 <= row["copies"] <= 3 for row in rows)
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


@pytest.mark.parametrize("broadcast_bytes", [0, mixing.MAX_BROADCAST_BYTES])
def test_nested_budgets_select_lowest_sampling_keys(
    large_plans, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(11)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "\uffff", "", None],
        [90, 30, 20, 1, 9, 5, 3, 12],
        k=20_000,
    )
    rows = [(n, "w\t" * rng.randint(0, 30), source) for n, source in enumerate(sources)]
    mixer = Mixer(make_corpus_df(large_plans, rows))
    report = mixer.report(
        mixer.plan(round_robin_weights(mixer.sources, [1, 2, 3]), budgets=[0.3, 1.0])
    )
    assert not uses_python_workers(report)
    report = records(
        report.join(mixer.sizes.select("doc_id", "draw"), "doc_id").orderBy(
            "source", "draw"
        )
    )
    small_mix, large_mix = (
        [row for row in report if row["budget"] == budget] for budget in (0.3, 1.0)
    )
    assert all(
        row["size"] == len(split_words(rows[row["doc_id"]][1])) for row in large_mix
    )
    assert_near_targets(small_mix, 0.3)
    assert_near_targets(large_mix)
    assert all(
        small["copies"] <= large["copies"]
        for small, large in zip(small_mix, large_mix, strict=True)
    )
    assert all(
        0 <= row["copies"] - next_row["copies"] <= 1
        for row, next_row in zip(large_mix, large_mix[1:])
        if row["source"] == next_row["source"]
    )


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "wordless"),
        (3, "", "x"),
        (4, "w " * 300_000, "y"),
    ]
    docs = add_conflicting_columns(make_corpus_df(spark, rows))
    mixer, plan = jobs.standard_mix(docs)
    mixed_df = mixer.apply(plan)
    assert mixed_df.columns == docs.columns
    assert Counter(doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id")) == {
        1: 6,
        None: 3,
        3: 3,
        4: 1,
    }
    assert_near_targets(records(mixer.report(plan)))


def test_empty_corpus_returns_empty_mix(spark):
    mixer, plan = jobs.standard_mix(make_corpus_df(spark, []))
    assert collect_tuples(mixer.apply(plan)) == collect_tuples(mixer.report(plan)) == []


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    report = records(jobs.source_mix(spark, sample_dir))
    assert_near_targets(report)
    assert all(row["taken"] == row["size"] * row["copies"] for row in report)
