"""Word shingling and SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element draws an exponentially distributed value for every register. A register stores the minimum over
the set, quantized to a level on a geometric scale. The probability that two sets match in a register approximates
their Jaccard similarity, and the sketch of a union is the register-wise maximum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash

from ratinglake.llm.documents import WHITE_SPACE
from ratinglake.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    split_words,
    texts_to_bytes,
)

# The paper's parameters for 2-byte registers, which support sets of up to 10^18 elements.
REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SIMILARITY_GRID = np.linspace(0, 1, 51)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    data, offsets = texts_to_bytes(texts)
    words = split_words(_LOWER_CASE[data], offsets, _IS_WORD_BYTE[data])
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + width * offsets_to_parent_indices(words.offsets)
    ] = hashes[words.codes]
    shingles = padded[:-width]
    for step in range(1, width):
        shingles = _splitmix64(shingles) + padded[step : step - width]
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return [
        sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def sketch_sets(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set yields all zeros.

    Each element's values are drawn in ascending order, as exponentially spaced points assigned to random registers.
    Sampling stops once a point exceeds all register minima of the set, so a large set costs one draw per element.
    """
    elements = np.concatenate(sets)
    set_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(members) for members in sets])
    )
    minima = np.full((len(sets), n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        bits = _splitmix64(elements + draws[:, None] * _GOLDEN_GAMMA)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (RATE * n_registers)
        registers = (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * n_registers + registers).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_drawn += len(draws)
    levels = np.floor(1 - np.log(minima) / math.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of their union."""
    return sketches.max(axis=0)


class JointEstimate:
    """Maximum-likelihood estimate of the Jaccard similarity between one non-empty set and each of several others.

    The likelihood uses the counts of greater, smaller and equal registers, together with the set cardinalities.
    When the cardinalities differ, this is more accurate than the fraction of equal registers.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        n_greater = np.count_nonzero(registers > other_registers, axis=1)
        n_smaller = np.count_nonzero(registers < other_registers, axis=1)
        self._counts = n_greater, n_smaller, len(registers) - n_greater - n_smaller
        self._share = size / (size + other_sizes)
        self._most = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        log_likelihoods = self._log_likelihood(_SIMILARITY_GRID[:, None] * self._most)
        self._peak = log_likelihoods.max(axis=0)
        self.similarity = _SIMILARITY_GRID[log_likelihoods.argmax(axis=0)] * self._most

    def may_reach(self, threshold: float, alpha: float) -> np.ndarray:
        """Run a likelihood-ratio test for similarity >= ``threshold``, with a false negative rate below ``alpha``."""
        is_plausible = self._log_likelihood(
            np.minimum(threshold, self._most)
        ) >= self._peak + math.log(alpha)
        return (self._most >= threshold) & (
            (self.similarity >= threshold) | is_plausible
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        rel_size = self._share
        other_rel_size = 1 - self._share
        p_greater, p_smaller = (
            -np.log1p(-diff_fraction * (BASE - 1) / BASE) / math.log(BASE)
            for diff_fraction in (
                rel_size - other_rel_size * similarity,
                other_rel_size - rel_size * similarity,
            )
        )
        probs = p_greater, p_smaller, 1 - p_greater - p_smaller
        return sum(
            count * np.log(np.maximum(prob, 1e-300))
            for count, prob in zip(self._counts, probs)
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
