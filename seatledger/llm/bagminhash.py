"""Compute word shingle bags (multisets) and their BagMinHash signatures for a batch of texts.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Two signatures
match in a given slot with probability equal to the weighted Jaccard similarity of their bags: the
sum of the element-wise minimum counts divided by the sum of the maximum counts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    ragged_row_indices,
    row_sums,
    run_lengths,
    to_utf8_bytes,
)

# Sort keys store the shingle hash in this many low bits and the text's row index in the high bits.
_HASH_BITS = 52


class ShingleBags(NamedTuple):
    """A ragged array of distinct shingle hashes and their occurrence counts."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand to one value per occurrence, so set intersection equals multiset intersection."""
        hashes = (
            self.elements.repeat(self.weights)
            + concat_ranges(0, self.weights).view("u8") * GOLDEN_GAMMA
        )
        return hashes.view(np.int64), lengths_to_offsets(self.weights)[self.bounds]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of word hashes. Each word is hashed in full, in 8-byte blocks."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    is_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word[1:], is_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word & is_boundary[:-1])
    lengths = np.flatnonzero(is_word & is_boundary[1:]) + 1 - starts
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view("u8")
        return mix64(
            (blocks[positions] << excess_bits)
            + remaining_bytes.view("u8") * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = long_words.repeat(tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
    )
    hashes[long_words] += row_sums(tail_hashes, lengths_to_offsets(tail_counts))
    return hashes, np.searchsorted(starts, offsets)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Build bags of ``shingle_size``-word shingles for a batch of at most 4,096 texts.

    A non-empty text with fewer words yields a single shingle. Words are split on ASCII whitespace
    and ASCII case is ignored.
    """
    hashes, offsets = _hash_words(texts)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    rolling_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - shingle_size]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    keys = mix64(
        rolling_hashes.take(concat_ranges(padded_offsets[:-1], counts))
    ) >> np.uint64(64 - _HASH_BITS)
    text_keys = np.arange(len(counts), dtype=np.uint64) << np.uint64(_HASH_BITS)
    keys |= text_keys.repeat(counts)
    keys.sort()
    keys, weights = run_lengths(keys)
    offsets = np.append(np.searchsorted(keys, text_keys), len(keys))
    return ShingleBags(keys & np.uint64((1 << _HASH_BITS) - 1), weights, offsets)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a signature of length ``num_slots`` for each bag. Empty bags get all zeros.

    Weights are discretised into levels 1, 2, 3 and so on. Each (element, level) pair generates
    points from a unit-rate Poisson process and assigns each to a random slot. A slot keeps the
    earliest point whose level does not exceed the element's weight in the bag. Levels form a binary
    hierarchy: the node covering [2^d, 2^(d+1)) runs one process of rate 2^d and uses d random bits
    to assign each point to a level, so the number of processes is logarithmic in the weight.
    A process stops once it passes the latest point retained by its bag, which takes only one point
    for most elements of a long text.
    """
    bit_lengths = np.frexp(bags.weights)[1]
    element_idx = ragged_row_indices(bit_lengths)
    depths = concat_ranges(0, bit_lengths)
    bag_idx = ragged_row_indices(np.diff(bags.bounds)).take(element_idx)
    seeds = mix64(
        bags.elements.take(element_idx) | depths.view("u8") << np.uint64(_HASH_BITS)
    )
    num_levels = 1 << depths
    covered_levels = bags.weights.take(element_idx) - num_levels + 1
    last_times = np.zeros(len(seeds))

    min_times = np.full((len(bags.bounds) - 1) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    num_draws = 0
    while len(seeds):
        draw_idx = np.arange(num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64)
        points = mix64(seeds + (draw_idx * GOLDEN_GAMMA)[:, None])
        interarrivals = (
            np.log(((points >> np.uint64(24)).view("i8") + 0.5) / 2.0**40) / -num_levels
        )
        interarrivals[0] += last_times
        times = interarrivals.cumsum(axis=0) if len(draw_idx) > 1 else interarrivals
        last_times = times[-1].copy()

        partial_idx = np.flatnonzero(covered_levels < num_levels)
        level = mix64(points[:, partial_idx]).view("i8") & (num_levels[partial_idx] - 1)
        times[:, partial_idx] = np.where(
            level < covered_levels[partial_idx], times[:, partial_idx], np.inf
        )

        slots = (
            bag_idx * num_slots + ((points.view("i8") & 0xFFFFFF) * num_slots >> 24)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_idx = np.flatnonzero(min_times.take(slots) == times.ravel())
        signatures[slots.take(min_idx)] = points.take(min_idx)

        active_idx = np.flatnonzero(
            last_times < min_times.reshape(-1, num_slots).max(axis=1).take(bag_idx)
        )
        seeds, bag_idx, num_levels, covered_levels, last_times = (
            array.take(active_idx)
            for array in (seeds, bag_idx, num_levels, covered_levels, last_times)
        )
        num_draws += len(draw_idx)
    return signatures.reshape(-1, num_slots)
