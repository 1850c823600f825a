"""Words, the runs between ASCII white space, as arrays inside a task, and their hashes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. Text `i` has `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of which is null."""
        pieces = pc.ascii_split_whitespace(texts)
        flat = pieces.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(filled).dictionary_encode()
        bounds = np.append(0, np.cumsum(filled))[pieces.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """For each word, its 64-bit hash."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    return pd.util.hash_array(
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Let every bit of an unsigned 64-bit value affect all others."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix of unsigned 64-bit values, starting from the row's seed."""
    hashes = mix_bits(seeds.astype(np.uint64) + _GOLDEN_RATIO)
    for column in values.T:
        hashes = mix_bits(hashes ^ column)
    return hashes


def hash_grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, a hash of the `width` word hashes from there on, with zeros past the end."""
    grams = hashes.copy()
    for shift in range(1, width):
        grams *= _GOLDEN_RATIO
        grams[:-shift] += hashes[shift:]
    return mix_bits(grams)


def sliding_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive ranks, which are below 2^32, the position of the leftmost smallest."""
    best = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach = reach + step
    return (best & (2**32 - 1)).view(np.int64)
