"""Word shingling and approximate document frequencies for shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    mix_hashes,
    slices_by_bytes,
)
from firmscope.sources.scratch import materialize

# Number of one-byte slots in the shingle frequency lookup table.
_N_SLOTS = 1 << 24
_MAX_FILLED_SLOTS = 1 << 21
_BYTES_PER_CHUNK = 2 << 20
_SHINGLES_PER_CHUNK = 4 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as 64-bit codes in ascending order.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words produces one shingle, and a text with no words produces none. The low 58 bits of a code are
    a hash; the high six bits sort longer shingles first, since long words tend to be rare.
    """
    for chunk in slices_by_bytes(texts, _BYTES_PER_CHUNK):
        tokenized = pc.ascii_split_whitespace(
            pc.ascii_lower(texts[chunk].fill_null(""))
        )
        words = tokenized.flatten().cast(pa.binary()).dictionary_encode()
        lengths = pc.binary_length(words.dictionary).to_numpy()[words.indices]
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices
        ][lengths > 0]
        offsets = lengths_to_offsets(lengths > 0)[
            lengths_to_offsets(tokenized.value_lengths().to_numpy())
        ].tolist()
        lengths = lengths[lengths > 0]
        codes = _encode_shingles(hashes, lengths, shingle_size)
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start >= shingle_size:
                doc_codes = np.sort(codes[start : stop - shingle_size + 1])
                yield doc_codes[np.append(True, doc_codes[1:] != doc_codes[:-1])]
            else:
                yield _encode_shingles(
                    hashes[start:stop], lengths[start:stop], max(stop - start, 1)
                )


def _encode_shingles(
    hashes: np.ndarray, lengths: np.ndarray, shingle_size: int
) -> np.ndarray:
    n_shingles = max(len(hashes) - shingle_size + 1, 0)
    shingle_hashes = np.zeros(n_shingles, np.uint64)
    n_bytes = np.zeros(n_shingles, np.int64)
    for offset in range(shingle_size):
        shingle_hashes = mix_hashes(
            shingle_hashes + hashes[offset : offset + n_shingles]
        )
        n_bytes += lengths[offset : offset + n_shingles]
    return (31 - np.minimum(n_bytes, 63)) << 58 | (shingle_hashes >> np.uint64(6)).view(
        np.int64
    )


def build_frequency_table(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Build a lookup table of approximate log2 document frequencies for the most common shingles.

    Each task reports the shingles that occur at least three times in a chunk of a few million. The
    table is only used to rank shingles by rarity, so it affects join cost but never the result.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"], shingle_size):
                buffer.append(shingles)
                buffer_size += len(shingles) + 1
                if buffer_size >= _SHINGLES_PER_CHUNK:
                    yield _count_frequent_shingles(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield _count_frequent_shingles(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "code bigint, n bigint"
    )
    levels = partial_counts.groupBy("code").agg(
        F.floor(F.log2(F.sum("n"))).cast("tinyint").alias("level")
    )
    levels = materialize(
        levels.select(
            F.pmod("code", F.lit(_N_SLOTS)).cast("int").alias("slot"), "level"
        )
    )
    remaining_slots = _MAX_FILLED_SLOTS
    selected_levels = []
    for level, n_shingles in sorted(
        levels.groupBy("level").count().collect(), reverse=True
    ):
        remaining_slots -= n_shingles
        selected_levels += [level] * (remaining_slots >= 0)
    entries = levels.filter(F.col("level").isin(selected_levels)).toArrow()
    table = np.zeros(_N_SLOTS, np.int8)
    np.maximum.at(table, entries["slot"].to_numpy(), entries["level"].to_numpy())
    return table


def _count_frequent_shingles(doc_shingles: list[np.ndarray]) -> pa.RecordBatch:
    codes = np.concatenate(doc_shingles)
    codes.sort()
    frequent_codes = codes[2:][codes[2:] == codes[:-2]]
    offsets = run_offsets(frequent_codes)
    return pa.record_batch(
        {"code": frequent_codes[offsets[:-1]], "n": np.diff(offsets) + 2}
    )


def rarest_shingles(
    shingles: np.ndarray, frequency_table: np.ndarray, limit: int
) -> np.ndarray:
    """Return up to ``limit`` shingles, rarest first, in a global order that is consistent across sets."""
    return shingles[
        np.argsort(frequency_table[shingles & (_N_SLOTS - 1)], kind="stable")[:limit]
    ]
