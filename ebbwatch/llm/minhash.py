"""Shingle sets and MinHash signatures, using one-permutation hashing with optimal densification.

See Li, Owen and Zhang (2012) for one-permutation hashing and Shrivastava (2017) for densification.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.words import Words, hash_grams, hash_ngrams


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, ASCII-lowercased.

    A text shorter than `width` yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padding = width - 1
    padded_hashes = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.codes)) + padding * words.rows()] = words.hashes()
    shingles = hash_grams(padded_hashes, width)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    sizes = np.maximum(words.counts - padding, words.counts > 0)
    return [
        _sorted_distinct(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


class OnePermutationHasher:
    """Splits the hash range into bins and keeps the minimum shingle hash in each.

    Each empty bin copies the first non-empty bin in its own random probe order, so two sets collide
    in any bin with a probability equal to their Jaccard similarity.
    """

    def __init__(self, n_bins: int):
        self._floors = np.array(
            [(bin_index << 64) // n_bins for bin_index in range(n_bins)], np.uint64
        )
        target_bins, source_bins = np.divmod(
            np.arange(n_bins**2, dtype=np.uint64), np.uint64(n_bins)
        )
        pair_hashes = hash_ngrams(source_bins[:, None], target_bins).reshape(
            n_bins, n_bins
        )
        self._turn = pair_hashes.argsort(axis=1).astype(np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, one value per bin. `shingles` must be sorted and non-empty."""
        min_indices = np.searchsorted(shingles, self._floors)
        is_filled = np.diff(min_indices, append=len(shingles)) > 0
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        min_indices[empty] = min_indices[
            filled[self._turn[empty][:, filled].argmin(axis=1)]
        ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray, n_bands: int) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return hash_ngrams(
            self.signature(shingles).reshape(n_bands, -1), np.arange(n_bands)
        ).view(np.int64)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
