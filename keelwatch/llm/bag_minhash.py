"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability equals the weighted Jaccard similarity.

Each unit of an element's weight has a unit-rate Poisson process whose points are assigned to random slots, and each
slot keeps its earliest point. Weights here are counts, so they need no discretisation. Rather than being iterated
individually, units are grouped into a hierarchy of intervals (0, 1], (1, 2], (2, 4] and so on. Each interval is a
single process with rate equal to its width. A point is mapped to one unit of its interval and accepted if that unit
is within the element's weight. A process terminates once its time exceeds that of every slot in its bag, which for
a long text is nearly always after one point.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    WHITESPACE,
    Words,
    sizes_to_offsets,
    build_normalization_table,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
)

NORMALIZATION_TABLE = build_normalization_table(WHITESPACE)
LOW_32_MASK = np.uint64(0xFFFFFFFF)
HALF_WIDTH_BITS = np.uint64(32)


@dataclass(frozen=True)
class Bags:
    """Multisets for a batch of texts: distinct `elements`, each with its weight and its bag index in `owners`."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build shingle bags from whitespace-delimited, ASCII-lowercased words. A too-short text is a single shingle."""
        words = Words.of(texts, NORMALIZATION_TABLE)
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        offsets = sizes_to_offsets(sizes)
        bag_indices = sizes_to_parent_indices(sizes)
        shingles = np.empty(offsets[-1], np.uint64)
        shingles[(words.counts >= shingle_size)[bag_indices]] = words.shingles(
            shingle_size
        )[1]
        for word_count in range(shingle_size):
            short_text_indices = np.flatnonzero(words.counts == word_count)
            shingles[offsets[short_text_indices]] = words.hash_at(
                words.bounds[short_text_indices], word_count
            )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        starts, weights = find_runs(shingles, bag_indices)
        return cls(shingles[starts], weights, bag_indices[starts], sizes)

    def units(self) -> np.ndarray:
        """Return one hash per unit of weight, in bag order. The hashes two bags share are their multiset intersection."""
        occurrences = concat_ranges(np.zeros_like(self.weights), self.weights).view(
            np.uint64
        )
        return np.repeat(self.elements, self.weights) + occurrences * GOLDEN_GAMMA

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature per bag: a row of 32-bit values, each identifying the earliest point in its slot."""
        level_counts = np.frexp(self.weights - 1)[1] + 1
        element_indices = sizes_to_parent_indices(level_counts)
        levels = concat_ranges(np.zeros_like(level_counts), level_counts)
        lower_bounds = (1 << levels) >> 1
        seeds = mix64(
            self.elements[element_indices] + levels.view(np.uint64) * GOLDEN_GAMMA
        )
        widths, remaining_weights = (1 << levels) - lower_bounds, self.weights[
            element_indices
        ] - lower_bounds
        bag_indices, last_times = self.owners[element_indices], np.zeros(
            len(element_indices)
        )

        # A point's time is packed into the high 32 bits, so the smallest integer is the earliest point.
        min_points = np.full((len(self.sizes), num_slots), np.iinfo(np.uint64).max)
        num_draws = 0
        while len(seeds):
            draw_indices = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
            )[:, None]
            time_bits = mix64(seeds + draw_indices * GOLDEN_GAMMA)
            assignment_bits = mix64(time_bits)
            times = (
                last_times
                - np.cumsum(
                    np.log(((time_bits >> np.uint64(12)) + 0.5) / 2.0**52), axis=0
                )
                / widths
            )
            points = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64)
                << HALF_WIDTH_BITS
                | time_bits & LOW_32_MASK
            )
            is_accepted = (
                assignment_bits.view(np.int64) & (widths - 1) < remaining_weights
            )
            slot_indices = bag_indices * num_slots + (
                (assignment_bits >> HALF_WIDTH_BITS) * np.uint64(num_slots)
                >> HALF_WIDTH_BITS
            ).view(np.int64)
            np.minimum.at(
                min_points.reshape(-1), slot_indices[is_accepted], points[is_accepted]
            )

            active_indices = np.flatnonzero(
                points[-1] <= (min_points.max(axis=1) | LOW_32_MASK)[bag_indices]
            )
            seeds, widths, remaining_weights, bag_indices, last_times = (
                array[active_indices]
                for array in (seeds, widths, remaining_weights, bag_indices, times[-1])
            )
            num_draws += len(draw_indices)
        return min_points & LOW_32_MASK


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a bucket key. Different bands share a key only by hash collision."""
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
    )
    for slot_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + slot_values)
    return keys.view(np.int64)
