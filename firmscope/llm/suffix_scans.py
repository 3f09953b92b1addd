"""Executor-side functions for the suffix index: pack texts, select and sort suffixes, and compare windows.

A *window* is any ``min_length`` consecutive bytes of a document, and a *prefix* (the ``head`` column)
is the first ``PREFIX_BYTES`` bytes of a suffix. A window's *anchor* is its minimizer: the prefix within
it that ranks first in a fixed pseudo-random order. Identical windows have their anchors at the same
offset, so only suffixes that start at anchors are indexed, about one in ninety. An anchor's *context*
is the span of text covered by the windows that share that anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from firmscope.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    run_offsets,
    mix_hashes,
    slices_by_bytes,
)

PREFIX_BYTES = 24
SLOT_BITS = 22

BLOCKS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, packed binary"
# ``start`` is the context's offset within its block; ``lead`` is the prefix's offset within the context.
SUFFIXES_SCHEMA = "head binary, block bigint, start int, lead int, length int"
# Each row is either a confirmed duplicate span ending at ``stop`` or a context awaiting comparison. A
# context with a null block is reference-only: its own windows are already known to be duplicates.
MATCHES_SCHEMA = "block bigint, start int, stop int, lead int, context binary"
DEDUPED_TEXTS_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"

_MATCHES_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "lead": pa.int32(),
        "context": pa.binary(),
    }
)
_WINDOWS_AT_ONCE = 1 << 16
_SUFFIXES_AT_ONCE = 1 << 18


def pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate whole documents into compressed blocks, which halves storage and join I/O."""
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], block_bytes):
            data, offsets = flatten_bytes(batch["text"][chunk])
            list_offsets = [0, len(offsets) - 1]
            yield pa.record_batch(
                {
                    "doc_ids": list_array(batch["doc_id"][chunk], list_offsets),
                    "lengths": list_array(np.diff(offsets), list_offsets),
                    "packed": [pa.Codec("zstd", 3).compress(data, asbytes=True)],
                }
            )


def _unpack_block(
    blocks: pa.Table | pa.RecordBatch, row: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(blocks["lengths"][row].values.to_numpy())
    data = pa.decompress(blocks["packed"][row].as_buffer(), int(offsets[-1]), "zstd")
    return np.frombuffer(data, np.uint8), offsets


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    words = mix_hashes(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    return mix_hashes(mix_hashes(words[:-16] * np.uint64(3) + words[8:-8]) + words[16:])


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (1 << SLOT_BITS) - 1


def frequent_slots(sample: bytes) -> np.ndarray:
    """Return the hash slots of prefixes that occur at least four times in a text sample."""
    hashes = np.sort(
        _prefix_hashes(np.frombuffer(sample.ljust(PREFIX_BYTES), np.uint8))
    )
    return np.unique(_hash_slots(hashes[3:][hashes[3:] == hashes[:-3]]))


def build_suffix_arrays(
    batches: Iterator[pa.RecordBatch], min_length: int, is_frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield sparse suffix arrays for each block: the suffixes that start at anchors, sorted by prefix."""
    for batch in batches:
        for row in range(len(batch)):
            data, offsets = _unpack_block(batch, row)
            if len(data) < min_length:
                continue
            anchors = _select_anchors(data, min_length, is_frequent)
            for doc_end in offsets[1:].tolist():
                anchors[max(doc_end - min_length + 1, 0) : doc_end] = -1
            runs = run_offsets(anchors)
            is_valid = anchors[runs[:-1]] >= 0
            contexts = np.stack(
                [runs[:-1][is_valid], np.diff(runs)[is_valid] + min_length - 1]
            ).astype(np.int32)
            # In periodic text nearly every position is an anchor, so split large outputs into several arrays.
            for chunk_start in range(0, contexts.shape[1], _SUFFIXES_AT_ONCE):
                starts, lengths = contexts[
                    :, chunk_start : chunk_start + _SUFFIXES_AT_ONCE
                ]
                prefixes = sliding_window_view(data, PREFIX_BYTES)[anchors[starts]]
                yield pa.record_batch(
                    {
                        "head": binary_array(
                            prefixes.ravel(),
                            np.arange(len(prefixes) + 1) * PREFIX_BYTES,
                        ),
                        "block": pa.repeat(batch["block"][row], len(prefixes)),
                        "start": starts,
                        "lead": anchors[starts] - starts,
                        "length": lengths,
                    }
                ).sort_by("head")


def _select_anchors(
    data: np.ndarray, min_length: int, is_frequent: np.ndarray
) -> np.ndarray:
    """Return each window's anchor position. Frequent prefixes rank last, and ties go to the leftmost position."""
    anchors = np.empty(len(data) - min_length + 1, np.int32)
    n_prefixes = min_length - PREFIX_BYTES + 1
    for chunk_start in range(0, len(anchors), _WINDOWS_AT_ONCE):
        hashes = _prefix_hashes(
            data[chunk_start : chunk_start + _WINDOWS_AT_ONCE + min_length - 1]
        )
        ranks = (hashes >> np.uint64(34)).view(np.int64) | is_frequent[
            _hash_slots(hashes)
        ].astype(np.int64) << 30
        rolling_min = ranks << 32 | np.arange(chunk_start, chunk_start + len(hashes))
        width = 1
        while width < n_prefixes:
            step = min(width, n_prefixes - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchors[chunk_start : chunk_start + _WINDOWS_AT_ONCE] = rolling_min & 0xFFFFFFFF
    return anchors


def merge_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag sorted suffixes as ``matched`` when adjacent rows share a prefix and at least one has ``is_new`` set.

    The first and last prefix of a batch may continue in another batch or task, so they are always
    flagged. This allows the sort to split a skewed prefix across partitions.
    """
    for batch in batches:
        runs = run_offsets(_prefixes(batch))
        n_new = np.diff(
            lengths_to_offsets(batch["is_new"].to_numpy(zero_copy_only=False))[runs]
        )
        matched = (np.diff(runs) > 1) & (n_new > 0)
        matched[[0, -1]] = True
        yield batch.append_column(
            "matched", pa.array(np.repeat(matched, np.diff(runs)))
        )


def _prefixes(rows: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(rows["head"])[0].view(f"S{PREFIX_BYTES}")


def read_contexts(suffixes: pa.Table, block: pa.Table) -> pa.Table:
    """Return the distinct contexts of one block's matched suffixes as ``MATCHES_SCHEMA`` rows.

    A context that occurs more than once in the block is emitted directly as duplicate spans, plus
    one reference-only row for comparison with other contexts.
    """
    if not len(suffixes):
        return _MATCHES_ARROW_SCHEMA.empty_table()
    text = _unpack_block(block)[0].tobytes()
    block_id = block["block"][0].as_py()
    context_starts: dict[tuple[int, bytes], set[int]] = {}
    for start, lead, length in zip(
        *(suffixes[name].to_numpy().tolist() for name in ("start", "lead", "length"))
    ):
        context_starts.setdefault((lead, text[start : start + length]), set()).add(
            start
        )
    contexts = _build_match_batch(
        block=[
            block_id if len(starts) == 1 else None for starts in context_starts.values()
        ],
        start=[
            min(starts) if len(starts) == 1 else 0 for starts in context_starts.values()
        ],
        lead=[lead for lead, _ in context_starts],
        context=[context for _, context in context_starts],
    )
    duplicates = [
        (start, len(key[1]))
        for key, starts in context_starts.items()
        if len(starts) > 1
        for start in starts
    ]
    starts, lengths = np.array(duplicates, np.int32).reshape(-1, 2).T
    return pa.Table.from_batches(
        [
            contexts,
            _build_match_batch(
                block=[block_id] * len(starts), start=starts, stop=starts + lengths
            ),
        ]
    )


def _build_match_batch(**columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type)
        for field in _MATCHES_ARROW_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _MATCHES_ARROW_SCHEMA)


def compare_contexts(
    batches: Iterator[pa.RecordBatch], min_length: int, group_rows: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in contexts sorted by prefix, deferring prefix groups that exceed ``group_rows``."""
    buffer: list[pa.RecordBatch] = []
    deferred_prefix = None
    for batch in batches:
        yield batch.filter(batch["context"].is_null()).drop_columns(["head"]).cast(
            _MATCHES_ARROW_SCHEMA
        )
        rows = pa.concat_batches([*buffer, batch.filter(batch["context"].is_valid())])
        if not len(rows):
            continue
        prefixes = _prefixes(rows)
        n_deferred = np.count_nonzero(prefixes == deferred_prefix)
        last_group_start = max(run_offsets(prefixes)[-2], n_deferred)
        yield _defer_contexts(rows[:n_deferred])
        yield _find_repeated_spans(rows[n_deferred:last_group_start], min_length)
        buffer = [rows[last_group_start:]]
        if len(rows) - last_group_start > group_rows:
            deferred_prefix = prefixes[-1]
            yield _defer_contexts(buffer.pop())
    yield from (_find_repeated_spans(rows, min_length) for rows in buffer)


def _defer_contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
    return _build_match_batch(
        **{name: rows[name] for name in ("block", "start", "lead", "context")}
    )


def _find_repeated_spans(rows: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return, for each context, the span covered by its windows that also occur in another context.

    Contexts are sorted twice: by the bytes from the anchor onward, and by the reversed bytes before
    it. Two windows that start ``lead`` bytes before their anchors are equal if and only if they share
    ``lead`` bytes in the backward order and their remaining bytes in the forward order. Bytes outside
    a context are never part of its windows.
    """
    if not len(rows):
        return _build_match_batch(block=[])
    data, offsets = flatten_bytes(rows["context"])
    max_leads = rows["lead"].to_numpy()
    lead_limit = min_length - PREFIX_BYTES
    min_leads = max_leads - (np.diff(offsets) - min_length)
    windows = sliding_window_view(np.pad(data, min_length), min_length)
    forward = _SortedStrings(windows[offsets[:-1] + max_leads + min_length])
    backward = _SortedStrings(windows[offsets[:-1] + max_leads, ::-1])

    max_match_leads, min_match_leads = np.full((2, len(rows)), -1)
    for lead in range(lead_limit + 1):
        candidates = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        window_keys = backward.classes(lead, candidates) * len(rows) + forward.classes(
            min_length - lead, candidates
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[inverse] > 1]
        min_match_leads[duplicates[max_match_leads[duplicates] < 0]] = lead
        max_match_leads[duplicates] = lead
    anchors = rows["start"].to_numpy() + max_leads
    spans = _build_match_batch(
        block=rows["block"],
        start=anchors - max_match_leads,
        stop=anchors - min_match_leads + min_length,
    )
    return spans.filter(
        pc.and_(pa.array(max_match_leads >= 0), rows["block"].is_valid())
    )


class _SortedStrings:
    """Sort ranks and the longest common prefix (LCP) array for the rows of a byte matrix."""

    def __init__(self, matrix: np.ndarray):
        matrix = np.ascontiguousarray(matrix)
        order = np.argsort(matrix.view(f"S{matrix.shape[1]}")[:, 0], kind="stable")
        mismatches = np.diff(matrix[order], axis=0) != 0
        self.common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), matrix.shape[1]
        )
        self.ranks = np.argsort(order)

    def classes(self, prefix_length: int, row_indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for the given rows, grouped by their first ``prefix_length`` bytes."""
        return lengths_to_offsets(self.common < prefix_length)[self.ranks[row_indices]]


def cut_block(stretches: pa.Table, block: pa.Table) -> pa.Table:
    """Return each document in a block with its maximal duplicate spans and the bytes outside those spans."""
    data, offsets = _unpack_block(block)
    starts, stops = (
        np.sort(stretches[name].to_numpy().astype(np.int64))
        for name in ("start", "stop")
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts, stops, doc_indices = (
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
        doc_indices[is_new_span],
    )

    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], stops - offsets[doc_indices]], ["start", "stop"]
    )
    deduped_bytes = np.concatenate(
        [data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])]
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_bytes": np.diff(offsets),
            "spans": list_array(spans, span_offsets),
            "kept": binary_array(
                deduped_bytes,
                offsets - lengths_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )
