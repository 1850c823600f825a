"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each sliding byte window is ranked by how far its entropy is from the typical value. Windows that rank
first in enough neighbourhoods are selected as features. Selection depends only on nearby bytes, so a
passage has the same features at any offset. Features are inserted in order into a sequence of small
Bloom filters. A digest is a byte matrix with one row per filter and depends only on the text.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ebbwatch.llm.words import hash_ngrams, sliding_argmin

WINDOW_BYTES = 32
NEIGHBOURHOOD = 32
MIN_VOTES = 8

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# In bits per byte. Prose clusters around the typical entropy; windows below the threshold are filler.
TYPICAL_ENTROPY = 3.6
LOW_ENTROPY_THRESHOLD = 1.0

_FIXED_POINT = 1024
_LOW_ENTROPY_RANK = 2**20
_INVALID_WINDOW_RANK = _LOW_ENTROPY_RANK + 1
_BLOCK_BYTES = 2**16


def digest_texts(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Compute a digest for each text. Texts shorter than a window have one feature; empty texts have none."""
    padding = bytes(WINDOW_BYTES + NEIGHBOURHOOD)
    data = np.frombuffer(padding.join([b"", *texts, b""]), np.uint8)
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(lengths + len(padding)) - lengths
    is_window_start = np.zeros(len(data), bool)
    for start, n_windows in zip(
        starts, np.maximum(lengths - WINDOW_BYTES + 1, lengths > 0)
    ):
        is_window_start[start : start + n_windows] = True

    feature_offsets = _find_feature_offsets(data, is_window_start)
    text_indices = np.searchsorted(starts, feature_offsets, side="right") - 1
    windows = sliding_window_view(data, WINDOW_BYTES)[feature_offsets].view("<u8")
    hashes = hash_ngrams(windows, np.minimum(lengths, WINDOW_BYTES)[text_indices])
    return _build_bloom_filters(hashes, text_indices, len(texts))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical or both empty).

    Each filter is scored by the fraction of its set bits shared with its best match in the other
    digest, corrected for chance overlap. Scores from both digests are averaged, weighted by set bit count.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    one = one.view(np.uint64)
    other = other.view(np.uint64)
    bit_counts = _count_set_bits(one)
    other_bit_counts = _count_set_bits(other)
    weighted_sum = 0.0
    other_best_scores = np.zeros(len(other))
    for bloom_filter, n_bits in zip(one, bit_counts):
        expected_overlap = n_bits * other_bit_counts / FILTER_BITS
        excess_overlap = _count_set_bits(bloom_filter & other) - expected_overlap
        weighted_sum += n_bits * max(
            0.0, (excess_overlap / (n_bits - expected_overlap)).max()
        )
        other_best_scores = np.maximum(
            other_best_scores, excess_overlap / (other_bit_counts - expected_overlap)
        )
    return float(
        (weighted_sum + other_best_scores @ other_bit_counts)
        / (bit_counts.sum() + other_bit_counts.sum())
    )


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of each sliding window, in bits per byte.

    The rolling sum of c log c over byte counts is updated with two table lookups per step. Sums use
    fixed-point integers, so identical windows have exactly the same entropy.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    counts = np.arange(1, WINDOW_BYTES + 1)
    delta_table = np.diff(
        np.rint(_FIXED_POINT * counts * np.log2(counts)), prepend=0
    ).astype(np.int32)
    deltas = delta_table.take(matches_before)
    deltas[WINDOW_BYTES:] -= delta_table.take(matches_after[:-WINDOW_BYTES])
    sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    return np.log2(WINDOW_BYTES) - sums / (_FIXED_POINT * WINDOW_BYTES)


def _find_feature_offsets(data: np.ndarray, is_window_start: np.ndarray) -> np.ndarray:
    """Find feature start offsets, processing in blocks so the arrays fit in the CPU cache."""
    feature_offsets = []
    for block_start in range(0, len(data), _BLOCK_BYTES):
        margin = NEIGHBOURHOOD + WINDOW_BYTES
        start = max(0, block_start - margin)
        end = block_start + _BLOCK_BYTES + margin
        offsets = start + _select_popular_windows(
            data[start:end], is_window_start[start:end]
        )
        feature_offsets.append(
            offsets[(offsets >= block_start) & (offsets < block_start + _BLOCK_BYTES)]
        )
    return np.concatenate(feature_offsets)


def _select_popular_windows(
    data: np.ndarray, is_window_start: np.ndarray
) -> np.ndarray:
    """Return offsets of windows ranked first in at least `MIN_VOTES` neighbourhoods. Ties go to the leftmost."""
    entropies = window_entropies(data)
    ranks = (
        _LOW_ENTROPY_RANK
        - 1
        - (np.abs(entropies - TYPICAL_ENTROPY) * _FIXED_POINT).astype(np.int64)
    )
    ranks[entropies < LOW_ENTROPY_THRESHOLD] = _LOW_ENTROPY_RANK
    ranks[~is_window_start[: len(ranks)]] = _INVALID_WINDOW_RANK
    votes = sliding_argmin(ranks, NEIGHBOURHOOD)
    run_starts = np.flatnonzero(np.append(True, votes[1:] != votes[:-1]))
    selected = votes[run_starts[np.diff(run_starts, append=len(votes)) >= MIN_VOTES]]
    return selected[is_window_start[selected]]


def _build_bloom_filters(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    n_features = np.bincount(text_indices, minlength=n_texts)
    filter_offsets = np.append(0, np.cumsum(-(-n_features // FEATURES_PER_FILTER)))
    index_in_text = (
        np.arange(len(text_indices))
        - (np.cumsum(n_features) - n_features)[text_indices]
    )
    filter_indices = filter_offsets[text_indices] + index_in_text // FEATURES_PER_FILTER
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.float64)
