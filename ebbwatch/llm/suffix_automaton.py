"""A word-level suffix automaton over passages that tracks the first occurrence of each window."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.words import Words

_SYMBOL_BITS = 32
_PASSAGE_SEPARATOR = 2**31 - 1
_UNKNOWN_WORD = 2**31 - 2


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as flat arrays for cheap serialization and vectorized matching.

    `moves` holds the sorted (state, word) transition keys and `targets` their target states. Per state,
    `links` is the suffix link and `depths` the longest match length. `first_doc` and `first_end` locate
    the first occurrence of the last `window` words of a match that reaches the state.
    """

    window: int
    vocabulary: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray
    first_doc: np.ndarray
    first_end: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch, window: int) -> "SuffixAutomaton":
        """Build an automaton from a non-empty batch of `doc_id`, `start` (word offset) and `text`."""
        passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        _, first_indices = np.unique(
            passages["text"].dictionary_encode().indices, return_index=True
        )
        passages = passages.take(first_indices)
        words = Words.of(passages["text"])
        doc_ids, positions = (
            np.insert(values, words.bounds[1:], 0)
            for values in _word_positions(passages, words)
        )
        edges, links, depths, ends = _build_automaton(
            np.insert(words.codes, words.bounds[1:], _PASSAGE_SEPARATOR)
        )

        sources = np.arange(len(edges)).repeat(np.fromiter(map(len, edges), np.int64))
        keys = sources << _SYMBOL_BITS | np.fromiter(
            chain.from_iterable(edges), np.int64
        )
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
        order = keys.argsort()
        first = ends[_window_states(links, depths, window)]
        return cls(
            window,
            words.vocabulary,
            keys[order],
            targets[order],
            links,
            depths,
            doc_ids[first],
            positions[first],
        )

    def matching_statistics(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and automaton state of the longest match ending at each word."""
        vocabulary_codes = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
            _UNKNOWN_WORD
        )
        symbols = vocabulary_codes.to_numpy()[words.codes]
        lengths, states = np.zeros((2, len(symbols)), np.int32)

        cursor, stop = words.bounds[:-1], words.bounds[1:]
        state, length = np.zeros((2, len(cursor)), np.int64)
        while (active := cursor < stop).any():
            cursor = cursor[active]
            stop = stop[active]
            state = state[active]
            length = length[active]
            transition_key = state << _SYMBOL_BITS | symbols[cursor]
            index = np.minimum(
                np.searchsorted(self.moves, transition_key), len(self.moves) - 1
            )
            has_transition = self.moves[index] == transition_key
            should_advance = has_transition | (state == 0)
            state = np.where(
                has_transition, self.targets[index], self.links[state]
            ).astype(np.int64)
            length = np.where(has_transition, length + 1, self.depths[state])
            lengths[cursor], states[cursor] = length, state
            cursor = cursor + should_advance
        return lengths, states

    def repeated_spans(
        self, passages: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find maximal spans of windows that have an earlier occurrence in the index.

        Returns each span's document id and its start and exclusive end word offsets.
        """
        words = Words.of(passages["text"])
        doc_ids, positions = _word_positions(passages, words)
        lengths, states = self.matching_statistics(words)
        first_doc = self.first_doc[states]
        first_end = self.first_end[states]
        seen_before = (first_doc < doc_ids) | (
            (first_doc == doc_ids) & (first_end < positions)
        )
        boundaries = np.flatnonzero(
            np.diff((lengths >= self.window) & seen_before, prepend=False, append=False)
        )
        run_starts = boundaries[0::2]
        run_ends = boundaries[1::2] - 1
        return (
            doc_ids[run_starts],
            positions[run_starts] + 1 - self.window,
            positions[run_ends] + 1,
        )


def _word_positions(
    passages: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document id and its position within that document."""
    rows = words.rows()
    offsets = passages["start"].to_numpy() - words.bounds[:-1]
    return passages["doc_id"].to_numpy()[rows], (
        np.arange(len(rows)) + offsets[rows]
    ).astype(np.int32)


def _build_automaton(
    symbols: np.ndarray,
) -> tuple[list[dict[int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Build the edges, suffix links, depths and first end positions online (Blumer et al., 1985)."""
    edges, links, depths, ends = [{}], [-1], [0], [0]
    last = 0
    for position, symbol in enumerate(symbols.tolist()):
        state, last = last, len(edges)
        edges.append({})
        links.append(0)
        depths.append(position + 1)
        ends.append(position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if depths[target] == depths[state] + 1:
            links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        depths.append(depths[state] + 1)
        ends.append(ends[target])
        links[target] = links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
    links[0] = 0
    return edges, np.array(links, np.int32), np.array(depths, np.int32), np.array(ends)


def _window_states(links: np.ndarray, depths: np.ndarray, window: int) -> np.ndarray:
    """Map each state to the state on its suffix link path that represents its last `window` words."""
    ancestors = np.where(depths[links] >= window, links, np.arange(len(links)))
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors
