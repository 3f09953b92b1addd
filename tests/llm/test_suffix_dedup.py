"""Tests for suffix-index substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from firmscope.llm import jobs, suffix_dedup
from firmscope.llm.suffix_dedup import SuffixIndex, remove_repeated_passages
from firmscope.llm.tables import read_corpus_table
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    random_words,
    make_text_df,
)
from tests.support import records, collect_tuples


def brute_force_dedup(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + min_length]
        for _, data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = Counter()
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, is_masked in zip(data, mask) if not is_masked),
        ] += 1
    return results


def collect_results(result_df):
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple((span["start"], span["stop"]) for span in row["spans"]),
            row["kept"],
        )
        for row in records(result_df)
    )


def test_handles_edge_case_rows_and_boundaries(spark):
    rng = random.Random(4)

    def random_text(n):
        return "".join(rng.choices("abcdefgh \0", k=n))

    at_threshold = random_text(200)
    below_threshold = random_text(199)
    split_text = random_text(300)
    repeated = random_text(250)
    long_text = random_text(150_000)
    base_words = random_words(rng, 400)
    texts = [
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            at_threshold,
            f"5{below_threshold}6",
            f"7{below_threshold}8",
        ),
        *(split_text[:150], split_text[150:], split_text, f"{repeated}9{repeated}"),
        *("a" * 200, "b" * 201, "xyz" * 2_000, "\0" * 300, "", None),
        *(long_text, long_text[65_400:65_700] + random_text(50) + long_text[-200:]),
        *(" ".join(replace_random_words(rng, base_words, 12)) for _ in range(30)),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(400)),
        (None, None),
        *[(7, random_text(220))] * 2,
    ]
    assert collect_results(
        remove_repeated_passages(
            add_conflicting_columns(make_text_df(spark, rows)), n_batches=3
        )
    ) == brute_force_dedup(rows, 200)


def test_index_levels_are_compacted_and_persist_across_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 600)
    rng = random.Random(5)
    phrases = ["".join(rng.choices("ab", k=rng.randint(5, 45))) for _ in range(60)]
    rows = [(n, "".join(rng.choices(phrases, k=rng.randint(0, 6)))) for n in range(100)]
    for batch_id, expected_levels in enumerate([[0], [1], [2, 1], [3], [4, 3]]):
        index = SuffixIndex(spark, str(tmp_path), min_length=40)
        index.add(make_text_df(spark, rows[20 * batch_id : 20 * batch_id + 20]))
        assert index.levels() == expected_levels
        if batch_id in (2, 4):
            assert collect_results(index.without_repeats()) == brute_force_dedup(
                rows[: 20 * batch_id + 20], 40
            )
    with pytest.raises(ValueError, match="another passage length"):
        SuffixIndex(spark, str(tmp_path), min_length=50)


def test_skewed_prefixes_fall_back_to_exact_matching(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = random.Random(6)
    passage = " ".join(random_words(rng, 9))[:45]
    rows = [
        (n, "".join([*rng.choices("ab", k=20), passage, *rng.choices("ab", k=20)]))
        for n in range(200)
    ]
    index = SuffixIndex(session, str(tmp_path), min_length=60)
    index.add(make_text_df(session, []))
    index.add(make_text_df(session, rows))
    assert collect_results(index.without_repeats(group_rows=5)) == brute_force_dedup(
        rows, 60
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(remove_repeated_passages(documents(spark, []), n_batches=1))
        == []
    )


def test_job_hashes_deduplicated_text(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_tuples(jobs.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_dedup(rows, 200)
    ]
