"""Vectorized byte-pair encoding (BPE) of batches of text pieces.

Pieces of similar length are bucketed into a padded matrix of token ids, one piece per row. Each iteration merges
the leftmost lowest-rank pair in every row, compacts the row, and removes rows with no remaining merges.
A token's id is its merge rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np

from ratinglake.llm.ragged import index_ranges, lengths_to_offsets

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max

# The cost per row is quadratic in its width, so the rare longer pieces use an equivalent heap-based merge.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024)

_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_EMPTY_SLOT = -1


class PairTable:
    """A linear-probing hash table that maps a token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        bits = (4 * len(merges) + 1).bit_length()
        self._shift = 64 - bits
        self._mask = (1 << bits) - 1
        self._keys = np.full(1 << bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << bits, NO_TOKEN, np.int32)
        for key, rank in merges.items():
            slot = self._slot(key)
            self._keys[slot], self._ranks[slot] = key, rank

    def rank(self, left: int, right: int) -> int:
        return self._ranks.item(self._slot(left << 32 | right))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``rank`` for arrays of any shape."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = (
            keys.view(np.uint64) * np.uint64(_FIBONACCI_HASH_MULTIPLIER)
            >> np.uint64(self._shift)
        ).view(np.int64)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & self._mask
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != _EMPTY_SLOT)
            ]
        return self._ranks[slots].reshape(left.shape)

    def _slot(self, key: int) -> int:
        slot = key * _FIBONACCI_HASH_MULTIPLIER >> self._shift & self._mask
        while self._keys.item(slot) not in (key, _EMPTY_SLOT):
            slot = (slot + 1) & self._mask
        return slot


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, pairs: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pieces, given as bytes and offsets, and return the token ids and per-piece token offsets."""
    ids = pairs.byte_ids[data]
    starts, lengths = offsets[:-1], np.diff(offsets)
    counts = lengths.copy()
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    # A piece never has more tokens than bytes, so its byte ids can be overwritten in place.
    for bucket, width in enumerate(BUCKET_WIDTHS):
        pieces = np.flatnonzero(buckets == bucket)
        matrix = np.full((len(pieces), width + 1), NO_TOKEN, np.int32)
        matrix[np.arange(width + 1) < lengths[pieces, None]] = ids[
            index_ranges(starts[pieces], lengths[pieces])
        ]
        for finished, tokens in _merge_rows(pieces, matrix, pairs):
            is_token = tokens != NO_TOKEN
            counts[finished] = is_token.sum(axis=1)
            ids[index_ranges(starts[finished], counts[finished])] = tokens[is_token]
    for piece in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        tokens = _merge_by_heap(ids[offsets[piece] : offsets[piece + 1]], pairs)
        counts[piece] = len(tokens)
        ids[starts[piece] : starts[piece] + len(tokens)] = tokens
    return ids[index_ranges(starts, counts)], lengths_to_offsets(counts)


def _merge_rows(
    pieces: np.ndarray, tokens: np.ndarray, pairs: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and token rows of pieces as they finish merging. Every row must end in padding."""
    ranks = pairs.ranks(tokens[:, :-1], tokens[:, 1:])
    while len(pieces):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pieces)), pos]
        can_merge = merged != NO_TOKEN
        if not can_merge.all():
            yield pieces[~can_merge], tokens[~can_merge]
            pieces, tokens, ranks, pos, merged = (
                values[can_merge] for values in (pieces, tokens, ranks, pos, merged)
            )
        tokens, ranks = _drop_column_per_row(tokens, pos), _drop_column_per_row(
            ranks, pos
        )
        rows = np.arange(len(pieces))
        rows_with_prev = np.flatnonzero(pos)
        tokens[rows, pos] = merged
        ranks[rows, pos] = pairs.ranks(merged, tokens[rows, pos + 1])
        ranks[rows_with_prev, pos[rows_with_prev] - 1] = pairs.ranks(
            tokens[rows_with_prev, pos[rows_with_prev] - 1], merged[rows_with_prev]
        )


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )


def _merge_by_heap(ids: np.ndarray, pairs: PairTable) -> list[int]:
    """Merge one piece as a linked list with sentinel ends. Heap entries are packed as ``rank << 32 | position``."""
    padded = np.pad(ids, 1, constant_values=NO_TOKEN)
    tokens = padded.tolist()
    ranks = pairs.ranks(padded[:-1], padded[1:]).tolist()
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap = sorted(
        rank << 32 | pos for pos, rank in enumerate(ranks) if rank != NO_TOKEN
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        tokens[pos], tokens[right], ranks[right] = rank, NO_TOKEN, NO_TOKEN
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            ranks[left] = pairs.rank(tokens[left], tokens[next_pos[left]])
            if ranks[left] != NO_TOKEN:
                heapq.heappush(heap, ranks[left] << 32 | left)
    return [token for token in tokens if token != NO_TOKEN]
