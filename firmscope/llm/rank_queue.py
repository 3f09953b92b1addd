"""Apply BPE merges to a batch of pre-tokens using a hierarchical-bitmap priority queue.

The bytes of all pre-tokens are stored as linked lists in one array. Candidate merges are bucketed
by rank, find-first-set on the bitmap locates the lowest non-empty bucket, and stale positions, whose
neighbors have since changed, are skipped when their bucket is popped. Each bucket is merged in one
vectorized step. A pre-token of n bytes therefore takes about O(n log n), versus O(n^2) when scanning
for the best pair, which matters for encoded blobs and for writing systems without spaces.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from firmscope.llm.arrays import lengths_to_offsets, run_offsets


class RankQueue:
    """A bucket queue of positions, popped lowest rank first.

    Each bit in the first bitmap level marks a non-empty bucket. Each bit in a higher level indicates
    that at least one of the 64 bits below it is set.
    """

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while n_ranks > 1:
            n_ranks = (n_ranks + 63) >> 6
            self.levels.append([0] * n_ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping the sentinel rank ``n_ranks``."""
        order = np.flatnonzero(ranks < self.n_ranks)
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.buckets:
                self._open_bucket(rank)
            self.buckets[rank].append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop whole buckets until the queue is empty, including any pushed during iteration."""
        while self.levels[-1][0]:
            rank = 0
            for level in reversed(self.levels):
                word = level[rank]
                rank = (rank << 6) + (word & -word).bit_length() - 1
            index = rank
            for level in self.levels:
                index >>= 6
                level[index] &= level[index] - 1
                if level[index]:
                    break
            yield rank, np.concatenate(self.buckets.pop(rank))

    def _open_bucket(self, rank: int) -> None:
        self.buckets[rank] = []
        for level in self.levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return sorted (left id, right id, rank) rows for every token pair whose concatenation is a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(sorted(merges), np.int64).reshape(-1, 3)


class BpeMerger:
    """Merges bytes into tokens, lowest rank first, breaking ties by leftmost position."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray, n_ranks: int):
        # n_ranks is the sentinel for both "no token" and "no rank".
        self.byte_ids = byte_ids.astype(np.int32)
        self.none = n_ranks
        self.pairs = np.append(
            merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).max
        )
        self.ranks = np.append(merges[:, 2], n_ranks).astype(np.int32)
        self.byte_pair_ranks = self._rank_of(byte_ids[:, None], byte_ids)

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their offsets, given the bytes and offsets of non-empty pre-tokens."""
        # Both ends of every linked list point to a sentinel position that holds no token.
        sentinel = len(data)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        tokens = np.append(self.byte_ids[data], np.int32(self.none))
        next_pos, prev_pos = positions + 1, positions - 1
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = sentinel
        pending_ranks = np.full_like(tokens, self.none)
        pending_ranks[:-2] = self.byte_pair_ranks[data[:-1], data[1:]]
        pending_ranks[offsets[1:] - 1] = self.none

        queue = RankQueue(self.none)
        queue.push(pending_ranks, positions)
        for rank, bucket in queue.drain():
            candidates = np.sort(bucket[pending_ranks[bucket] == rank])
            if not len(candidates):
                continue
            starts = _select_non_overlapping(candidates, next_pos[candidates])
            right_pos = next_pos[starts]
            before = prev_pos[starts]
            after = next_pos[right_pos]
            left_tokens = tokens[before]
            adjacent_merges = np.flatnonzero(before[1:] == right_pos[:-1]) + 1
            before[adjacent_merges], left_tokens[adjacent_merges] = (
                starts[adjacent_merges - 1],
                rank,
            )
            new_ranks = self._rank_of(left_tokens, rank), self._rank_of(
                rank, tokens[after]
            )
            batch = np.stack([starts, right_pos, before, after, *new_ranks])
            if batch[-2:].min() < rank:
                # A newly created lower-rank pair must merge first, so defer later merges in that pre-token.
                preempting = starts[batch[-2:].min(axis=0) < rank]
                deferred = candidates[_has_predecessor(candidates, preempting, offsets)]
                queue.push(np.full(len(deferred), rank), deferred)
                batch = batch[:, ~_has_predecessor(starts, preempting, offsets)]

            starts, right_pos, before, after, left_ranks, right_ranks = batch
            tokens[starts], next_pos[starts], prev_pos[after] = rank, after, starts
            tokens[right_pos] = pending_ranks[right_pos] = self.none
            pending_ranks[starts] = right_ranks
            pending_ranks[before] = left_ranks
            queue.push(batch[-2:].ravel(), np.concatenate([before, starts]))
        has_token = tokens != self.none
        return tokens[has_token], lengths_to_offsets(has_token)[offsets]

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], self.none)


def _select_non_overlapping(starts: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
    """Keep every other merge in each overlapping run (e.g. ``aaaa``), starting with the first."""
    overlaps = starts[1:] == right_pos[:-1]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    return starts[
        (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps))) % 2 == 0
    ]


def _has_predecessor(
    positions: np.ndarray, others: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Check whether each position is preceded in its pre-token by one of ``others``, which must be sorted."""
    pretoken_starts = offsets[offsets.searchsorted(positions, "right") - 1]
    return others.searchsorted(positions) > others.searchsorted(pretoken_starts)
