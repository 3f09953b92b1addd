"""Byte-level BPE encoding and decoding. Token ids match tiktoken's for the same ranks.

Each task pre-tokenizes several megabytes at a time and merges each distinct pre-token once; see ``rank_queue``.
"""

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    slices_by_bytes,
)
from firmscope.llm.frames import limit_arrow_batches, text_or_empty, with_fields
from firmscope.llm.rank_queue import BpeMerger, build_merge_table

# Splits text into pre-tokens: contractions, words, numbers, runs of symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16.0, the version that tiktoken supports.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_CHAR_PATTERN = (
    "["
    + regex.sub(
        r"\s*([0-9A-F]+)", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    + "]"
)
_NONCHARACTER = "\uffff"

# Larger batches repeat more pre-tokens, which makes merging cheaper. Results are returned in smaller batches.
_BYTES_MERGED_AT_ONCE = 10 << 20
_BYTES_RETURNED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast tokens and merge ranks, and the pre-tokenization pattern."""

    shared: Broadcast
    pattern: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Build a vocabulary that uses each token's rank as its id."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return cls(
            spark.sparkContext.broadcast((tokens, build_merge_table(ranks))), pattern
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        file_name: str,
        directory: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file from any directory that Spark can read, by default ``TOKENIZER_DIR``."""
        file_df = spark.read.text(
            f"{directory or os.environ['TOKENIZER_DIR']}/{file_name}", wholetext=True
        )
        entries = map(str.split, file_df.first().value.strip().splitlines())
        return cls.of(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )


class _Codec:
    """Per-task encoder and decoder for a broadcast vocabulary."""

    def __init__(self, broadcast_vocab: Broadcast, pattern: str):
        tokens, merges = broadcast_vocab.value
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array([*tokens, None], pa.large_binary())
        byte_ids = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)], pa.large_binary()),
            self.tokens,
        )
        self.merger = BpeMerger(byte_ids.to_numpy(), merges, len(tokens))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        pre_tokens, indices, offsets = self._pre_tokens(texts)
        merged = list_array(*self.merger.merge(*flatten_bytes(pre_tokens)))
        # A pre-token found in the vocabulary is encoded as one token, even if no merges produce it.
        vocab_ids = pc.index_in(pre_tokens, self.tokens)
        encoded = pc.if_else(
            vocab_ids.is_valid(),
            list_array(vocab_ids, np.arange(len(vocab_ids) + 1)),
            merged,
        )
        for chunk in slices_by_bytes(texts, _BYTES_RETURNED_AT_ONCE):
            chunk_offsets = np.array(offsets[chunk.start : chunk.stop + 1])
            ids, id_offsets = flatten_lists(
                encoded.take(indices[chunk_offsets[0] : chunk_offsets[-1]])
            )
            yield list_array(ids, id_offsets[chunk_offsets - chunk_offsets[0]])

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        unknown_id = len(self.tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = flatten_bytes(tokens.fill_null("\ufffd".encode()))
        return binary_array(
            data,
            token_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Dictionary-encode the pre-tokens, returning the distinct values, their indices and per-text offsets."""
        index_by_pre_token = defaultdict(count().__next__)
        indices = array("i")
        offsets = [0]
        for text, has_newer_chars in zip(
            texts, pc.match_substring_regex(texts, _NEWER_CHAR_PATTERN).to_pylist()
        ):
            split = self._split_newer if has_newer_chars else self.pattern.findall
            indices.extend(map(index_by_pre_token.__getitem__, split(text.as_py())))
            offsets.append(len(indices))
        return (
            pa.array(list(index_by_pre_token), pa.large_binary()),
            np.frombuffer(indices, np.int32),
            offsets,
        )

    def _split_newer(self, text: str) -> list[str]:
        """Pre-tokenize a text containing characters that tiktoken treats as unassigned."""
        masked = regex.sub(_NEWER_CHAR_PATTERN, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's full text, without special tokens.

    With ``round_trip``, the ids are also decoded into a binary ``decoded`` column in the same pass.
    Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Merges of equal rank
    are applied leftmost first. Duplicate rows get identical ids, and empty input gives an empty result.
    """
    broadcast_vocab = vocabulary.shared
    pattern = vocabulary.pattern

    @F.arrow_udf("ids array<int>, decoded binary" if round_trip else "ids array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_vocab, pattern)
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in slices_by_bytes(batch, _BYTES_MERGED_AT_ONCE)
        ):
            for ids in codec.encode(texts):
                decoded = {"decoded": codec.decode(ids)} if round_trip else {}
                yield pa.record_batch({"ids": ids} | decoded).to_struct_array()
            pa.default_memory_pool().release_unused()

    limit_arrow_batches(docs.sparkSession)
    # Mark the UDF nondeterministic so that a filter on the result cannot make the optimizer evaluate it twice.
    return with_fields(
        docs, encode.asNondeterministic()(F.make_valid_utf8(text_or_empty(text_column)))
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column.

    A null or empty list decodes to empty bytes. A null or unknown id decodes to the bytes of U+FFFD.
    """
    broadcast_vocab = vocabulary.shared
    pattern = vocabulary.pattern

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(broadcast_vocab, pattern).decode, batches)

    limit_arrow_batches(df.sparkSession)
    return df.withColumn("decoded", decode(ids_column))
