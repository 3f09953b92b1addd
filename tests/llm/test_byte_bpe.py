"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from firmscope.llm import jobs
from firmscope.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from firmscope.llm.rank_queue import RankQueue
from firmscope.llm.tables import read_corpus_table
from tests.llm.support import add_conflicting_columns, documents, make_text_df
from tests.support import records, collect_tuples


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_text().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(spark, jobs.RANK_FILE)


@pytest.mark.parametrize("n_ranks", [2, 64, 65, 4_097, 300_000])
def test_rank_queue_yields_lowest_rank_first(n_ranks):
    rng = np.random.default_rng(n_ranks)
    queue = RankQueue(n_ranks)
    buckets = {n_ranks - 1: [0]}
    remaining_pushes = 1_000
    queue.push(np.array([n_ranks - 1, n_ranks]), np.array([0, 1]))
    for rank, positions in queue.drain():
        assert (rank, sorted(positions)) == (min(buckets), sorted(buckets.pop(rank)))
        if remaining_pushes := max(remaining_pushes - 1, 0):
            ranks, positions = rng.integers(n_ranks, size=(2, 3))
            queue.push(ranks, positions)
            for pushed_rank, position in zip(ranks, positions):
                buckets.setdefault(pushed_rank, []).append(position)
    assert buckets == {}


@pytest.mark.parametrize("seed", [13, 14, 15])
def test_merges_match_tiktoken_with_shuffled_ranks(spark, seed):
    rng = random.Random(seed)
    tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(80)
    }
    ranked_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(tokens), len(tokens)
    )
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(2_000)]
    encoded = collect_tuples(
        encode_texts(documents(spark, texts), Vocabulary.of(spark, ranks)),
        "doc_id",
        "ids",
    )
    assert encoded == list(enumerate(map(make_tiktoken_encoder(ranks), texts)))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(14)
    fragments = [
        *" \n\t\x1c\x85\xa0\u2028\0'sé²٣中😀\u0301.",
        "  ",
        "'ll",
        "'S",
        "the",
        "123",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1_500)
    ]
    texts += [
        None,
        "a" * 20_001,
        " " * 5_000,
        "".join(rng.choices("etaoin中", k=20_000)),
    ]
    docs = add_conflicting_columns(
        make_text_df(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    )
    rows = records(decode_ids(encode_texts(docs, vocabulary), vocabulary))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (row["ids"], row["decoded"].decode()) == (
            expected_ids(row["text"] or ""),
            row["text"] or "",
        )


def test_pre_tokenization_matches_tiktoken_for_all_letters_numbers_and_whitespace(
    spark, vocabulary, expected_ids
):
    chars = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The contraction remains a single pre-token only after a letter, number or whitespace.
    texts = [
        "'s".join(chars[start : start + 500]) + "'s"
        for start in range(0, len(chars), 500)
    ]
    encoded = collect_tuples(
        encode_texts(documents(spark, texts), vocabulary), "doc_id", "ids"
    )
    assert len(encoded) == len(texts)
    assert [
        doc_id for doc_id, ids in encoded if ids != expected_ids(texts[doc_id])
    ] == []


def test_one_megabyte_pre_token_round_trips(spark, vocabulary):
    text = "".join(random.Random(15).choices("etaoinshr", k=1_000_000))
    [row] = records(encode_texts(documents(spark, [text]), vocabulary, round_trip=True))
    assert row["decoded"] == text.encode() and len(row["ids"]) < 600_000


def test_empty_input_unknown_ids_and_incomplete_vocabulary(
    spark, vocabulary, expected_ids
):
    assert collect_tuples(encode_texts(documents(spark, []), vocabulary)) == []
    assert collect_tuples(
        encode_texts(documents(spark, [""]), vocabulary, round_trip=True)
    ) == [(0, "", [], b"")]
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([-1, None, 10**9, *expected_ids("a")],)], "ids array<int>"
    )
    assert collect_tuples(decode_ids(ids_df, vocabulary), "decoded") == [
        (b"",),
        (b"",),
        ("���a".encode(),),
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of(spark, {b"a": 0})


def test_job_hashes_token_ids_and_decoded_bytes(spark, sample_dir, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_tuples(jobs.token_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
