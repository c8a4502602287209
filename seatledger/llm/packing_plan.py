"""Build packing patterns, which specify the lengths that share a sequence, from a length histogram.

This follows the histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Time and memory depend on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_FREE_SPACE_KEY = attrgetter("free")


class PackingPattern(NamedTuple):
    """A layout for ``repeats`` sequences: chunk counts by length (``pieces``) and ``free`` space."""

    pieces: Counter
    repeats: int
    free: int


def enumerate_full_patterns(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of ``total`` into ``depth`` non-increasing parts in ``[0, max_part]``."""
    if depth == 1:
        yield (total,)
        return
    for part in range(min(total, max_part), -(-total // depth) - 1, -1):
        for rest in enumerate_full_patterns(total - part, depth - 1, part):
            yield (part, *rest)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the pattern repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are bins, so
    little is lost by rounding. Bin zero represents an empty slot and is ignored.
    """
    selected, repeats = np.zeros(0, int), np.zeros(0)
    design = np.zeros((0, len(histogram)))
    gram = np.zeros((0, 0))
    for _ in range(4 * len(histogram)):
        gains = (histogram - repeats @ design).take(patterns.T).sum(axis=0)
        best = gains.argmax()
        if gains[best] <= 1e-6 * histogram.max() or best in selected:
            break
        row = np.bincount(patterns[best], patterns[best] > 0, len(histogram))
        design = np.vstack([design, row])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = design @ row
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        while ((solution := np.linalg.solve(gram, design @ histogram)) < 0).any():
            is_negative = solution < 0
            step = (repeats[is_negative] / (repeats - solution)[is_negative]).min()
            repeats += step * (solution - repeats)
            keep_mask = ~is_negative | (repeats > 1e-9 * histogram.max())
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            design = design[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        repeats = solution
    return np.bincount(selected, repeats, len(patterns))


def _fill_fitted_patterns(
    remaining: Counter, capacity: int, depth: int, num_bins: int
) -> Iterator[PackingPattern]:
    """Round the fitted repeats down and fill the patterns, consuming chunks from ``remaining``."""
    lengths_by_bin = [[] for _ in range(num_bins + 1)]
    for length in sorted(remaining, reverse=True):
        lengths_by_bin[-(-length * num_bins // capacity)].append(length)
    histogram = np.array(
        [sum(remaining[length] for length in group) for group in lengths_by_bin], float
    )
    patterns = np.array(list(enumerate_full_patterns(num_bins, depth, num_bins)))
    fitted_repeats = fit_repeats(patterns, histogram)

    def select_chunks(pattern: np.ndarray) -> Counter | None:
        selected = Counter()
        for bin_index in pattern[pattern > 0]:
            length = next(
                (n for n in lengths_by_bin[bin_index] if remaining[n] > selected[n]),
                None,
            )
            if length is None:
                return None
            selected[length] += 1
        return selected

    for index in np.flatnonzero(fitted_repeats):
        pending_repeats = int(fitted_repeats[index] + 1e-6)
        while pending_repeats and (chunks := select_chunks(patterns[index])):
            repeats = min(
                pending_repeats,
                *(remaining[length] // count for length, count in chunks.items()),
            )
            remaining.subtract(
                {length: count * repeats for length, count in chunks.items()}
            )
            pending_repeats -= repeats
            yield PackingPattern(chunks, repeats, capacity - sum(chunks.elements()))


def _pack_best_fit(
    patterns: list[PackingPattern], remaining: Counter, capacity: int
) -> list[PackingPattern]:
    """Pack the remaining chunks by best-fit decreasing, placing equal lengths in bulk."""
    patterns = sorted(patterns, key=_FREE_SPACE_KEY)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(patterns, length, key=_FREE_SPACE_KEY)
            fits_existing = index < len(patterns)
            chunks, available, free = (
                patterns.pop(index) if fits_existing else (Counter(), count, capacity)
            )
            per_sequence = min(free // length, count)
            repeats = min(available, count // per_sequence)
            extended = PackingPattern(
                chunks + Counter({length: per_sequence}),
                repeats,
                free - per_sequence * length,
            )
            insort(patterns, extended, key=_FREE_SPACE_KEY)
            if fits_existing and repeats < available:
                insort(
                    patterns,
                    PackingPattern(chunks, available - repeats, free),
                    key=_FREE_SPACE_KEY,
                )
            count -= per_sequence * repeats
    return patterns


def plan_packing(
    histogram: Mapping[int, int], capacity: int, depth: int = 3, num_bins: int = 256
) -> list[PackingPattern]:
    """Return patterns that cover exactly the chunks in ``histogram``, which maps length to count.

    Lengths are rounded up into ``num_bins`` bins spanning the capacity. All combinations of up to
    ``depth`` bins that fill a sequence are fitted to the histogram, and their repeats are rounded
    down. The remaining chunks are packed by best fit, at their exact lengths with no depth limit.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must be 1 to {capacity} tokens long")
    remaining = Counter(histogram)
    num_full = remaining.pop(capacity, 0)
    patterns = [PackingPattern(Counter({capacity: 1}), num_full, 0)] if num_full else []
    patterns += _fill_fitted_patterns(
        remaining, capacity, depth, min(num_bins, capacity)
    )
    return _pack_best_fit(patterns, remaining, capacity)
