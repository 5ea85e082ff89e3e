"""Parity sketches of sets, and the bounds that make a Jaccard join on them exact.

Each element flips one bit of a sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches", 2014). Shared elements cancel, so the Hamming distance of two
sketches is at most the size of the sets' symmetric difference. That size is small for similar sets,
and by the pigeonhole principle their sketches differ in at most that many 64-bit blocks.

Sets are sorted arrays of unsigned 64-bit hashes. Size band ``b`` covers sizes up to ``2 ** b``
and determines the sketch length. A pair is matched in the band of its larger set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from kithwork.llm.hashing import mix64, run_starts

# Mask for the low bits of a block key, which encode its size band.
BAND_BITS = 63


@dataclass(frozen=True)
class ParitySketcher:
    """Builds sketches for finding sets with a Jaccard similarity of at least ``percent`` / 100."""

    percent: int

    def max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given their total size."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def tolerances(self, size: int) -> dict[int, int]:
        """Map each band in which a set could have a match to the number of blocks that may differ."""
        max_match_size = size * 100 // self.percent
        bands = range(_size_band(size), _size_band(max_match_size) + 1) if size else ()
        return {
            band: self.max_difference(size + min(max_match_size, 2**band))
            for band in bands
        }

    def block_keys(self, elements: np.ndarray) -> np.ndarray:
        """Return a join key for each non-empty block in each of the set's bands.

        The key also includes the XOR of the block's full hashes, since a few bits out of 64 would
        often collide. Similar sets share at least one key, and each has at most its tolerance of
        keys missing from the other. To guarantee a shared key, a set whose non-empty block count
        is within its tolerance gets an extra sentinel key representing the empty blocks.
        """
        keys = [np.zeros(0, np.int64)]
        for band, tolerance in self.tolerances(len(elements)).items():
            _, starts, parity_bits = self._filled_blocks(elements, band)
            block_hashes = (
                mix64(parity_bits) ^ np.bitwise_xor.reduceat(elements, starts)
            ).view(np.int64)
            keys.append(block_hashes & ~BAND_BITS | band)
            if len(block_hashes) <= tolerance:
                keys.append(np.array([band]))
        return np.concatenate(keys)

    def links(
        self,
        sets: Sequence[np.ndarray],
        left_indices: np.ndarray,
        right_indices: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the left index, right index and Jaccard similarity of each pair of similar sets.

        Only pairs within the Hamming bound are intersected. If ``spanning`` is true, pairs already
        connected by earlier links are skipped.
        """
        sizes = np.array([len(elements) for elements in sets])
        sketches = self.sketches(sets, _size_band(int(sizes.max())))
        component_ids = np.arange(len(sets))
        for i in left_indices:
            candidates = right_indices[component_ids[right_indices] != component_ids[i]]
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[
                distances <= self.max_difference(sizes[candidates] + sizes[i])
            ]:
                if component_ids[j] == component_ids[i]:
                    continue
                intersection_size = len(
                    np.intersect1d(sets[i], sets[j], assume_unique=True)
                )
                union_size = sizes[i] + sizes[j] - intersection_size
                if 100 * intersection_size >= self.percent * union_size:
                    yield i, j, intersection_size / union_size
                    if spanning:
                        component_ids[component_ids == component_ids[j]] = (
                            component_ids[i]
                        )

    def sketches(self, sets: Sequence[np.ndarray], band: int) -> np.ndarray:
        """Build a sketch matrix with one row per set and one column per block."""
        matrix = np.zeros((len(sets), self._n_blocks(band)), np.uint64)
        for sketch, elements in zip(matrix, sets):
            block_indices, _, parity_bits = self._filled_blocks(elements, band)
            sketch[block_indices] = parity_bits
        return matrix

    def _n_blocks(self, band: int) -> int:
        """Return a block count above the pigeonhole bound, so the join can skip frequent blocks."""
        return self.max_difference(2 * 2**band) * 5 // 4 + 16

    def _filled_blocks(self, elements: np.ndarray, band: int) -> tuple[np.ndarray, ...]:
        """Return the index, start offset in ``elements`` and parity bits of each non-empty block."""
        block_indices = (elements >> 32) * self._n_blocks(band) >> 32
        starts = run_starts(block_indices)
        parity_bits = np.bitwise_xor.reduceat(np.uint64(1) << (elements & 63), starts)
        return block_indices[starts], starts, parity_bits


def _size_band(size: int) -> int:
    return (size - 1).bit_length()
