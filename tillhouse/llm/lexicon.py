"""Vectorized fuzzy lookup of words in a lexicon.

Each word's Levenshtein automaton is run over the lexicon's trie, and a branch is pruned as soon as the automaton
can no longer accept. All words share one universal transition table (Schulz and Mihov, 2002): its input is not a
letter but a bitmask of where that letter occurs in the word near the current depth.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import counts_to_offsets, concat_ranges

MAX_EDITS = 2
# Minimum term lengths at which one and two edits are allowed.
_EDIT_LENGTH_THRESHOLDS = (5, 8)
_BAND_WIDTH = 2 * MAX_EDITS + 1
# Maximum number of (word, node) pairs traversed at a time. Does not affect the results.
_PAIRS_PER_BATCH = 2**20


def edit_budget(length: int) -> int:
    """Return the maximum edit distance for a term of this length. Short terms allow none, to avoid false positives."""
    return sum(length >= threshold for threshold in _EDIT_LENGTH_THRESHOLDS)


def _build_levenshtein_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Return the transition table and each state's edit distances to the word prefixes near the current depth."""
    distance_cap = MAX_EDITS + 1
    states = [(*[distance_cap] * MAX_EDITS, *range(distance_cap))]
    transitions = []
    for state in states:
        for bitmask in range(2**_BAND_WIDTH):
            next_row = [distance_cap]
            for position, (diagonal, above) in enumerate(
                zip(state, (*state[1:], distance_cap))
            ):
                next_row.append(
                    min(
                        diagonal + 1 - (bitmask >> position & 1),
                        above + 1,
                        next_row[-1] + 1,
                        distance_cap,
                    )
                )
            if (next_state := tuple(next_row[1:])) not in states:
                states.append(next_state)
            transitions.append(states.index(next_state))
    return np.reshape(transitions, (len(states), -1)), np.array(states)


_TRANSITIONS, _DISTANCES = _build_levenshtein_automaton()
_MIN_DISTANCE = _DISTANCES.min(axis=1)


def _deduplicate_spellings(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative span index per distinct spelling, and the spelling id of every span."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * codes.itemsize),
        pa.py_buffer(codes[concat_ranges(starts, lengths)]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    unique_spans = np.empty(len(encoded.dictionary), int)
    spelling_ids = encoded.indices.to_numpy()
    unique_spans[spelling_ids] = np.arange(len(starts))
    return unique_spans, spelling_ids


class Lexicon:
    """Array-backed trie of distinct terms, with nodes in breadth-first order so that siblings are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = tuple(terms)
        budgets = {"": 0}
        for term in sorted(self.terms, key=len):
            budgets |= {
                term[:end]: edit_budget(len(term)) for end in range(1, len(term) + 1)
            }
        prefixes = sorted(budgets, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]], int)
        self._letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        self._budgets = np.array([budgets[prefix] for prefix in prefixes])
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + counts_to_offsets(self._children)[:-1]
        self._term_at = np.full(len(prefixes), -1)
        self._term_at[[nodes[term] for term in self.terms]] = np.arange(len(self.terms))

    def search(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index, closest term and edit distance of each code point span within a term's edit budget.

        Edits are allowed at any position, and each distinct spelling is searched once. Ties go to the earlier term.
        """
        padded_codes = np.pad(codes, (MAX_EDITS, 0))
        lengths = ends - starts
        unique_spans, spelling_ids = _deduplicate_spellings(codes, starts, lengths)
        batches = np.array_split(
            unique_spans, len(unique_spans) * len(self.terms) // _PAIRS_PER_BATCH + 1
        )
        edits, term_ids = np.hstack(
            [
                self._closest(padded_codes, starts[batch], lengths[batch])
                for batch in batches
            ]
        )
        matched_spans = np.flatnonzero(edits[spelling_ids] <= MAX_EDITS)
        return (
            matched_spans,
            term_ids[spelling_ids[matched_spans]],
            edits[spelling_ids[matched_spans]],
        )

    def _closest(
        self, padded_codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie for each word's edit distance and closest term. Unmatched words get ``MAX_EDITS + 1``."""
        child_counts = np.full(len(starts), self._children[0])
        words = np.repeat(np.arange(len(starts)), child_counts)
        nodes = concat_ranges(self._first_child[0], child_counts)
        states = np.zeros(len(words), int)
        stride = len(self.terms) + 1
        best = np.full(len(starts), (MAX_EDITS + 1) * stride)
        depth = 0
        while len(words):
            positions, letters = starts[words] + depth, self._letters[nodes]
            match_bits = (
                (padded_codes.take(positions + step, mode="clip") == letters).view(
                    np.uint8
                )
                for step in range(_BAND_WIDTH)
            )
            states = _TRANSITIONS[
                states, sum(bit << step for step, bit in enumerate(match_bits))
            ]
            depth += 1
            remaining = lengths[words] - depth
            budgets = self._budgets[nodes]
            terminals = np.flatnonzero(
                (self._term_at[nodes] >= 0) & (np.abs(remaining) <= MAX_EDITS)
            )
            edits = _DISTANCES[states[terminals], remaining[terminals] + MAX_EDITS]
            within_budget = edits <= edit_budget(depth)
            np.minimum.at(
                best,
                words[terminals][within_budget],
                (edits * stride + self._term_at[nodes[terminals]])[within_budget],
            )

            child_counts = self._children[nodes] * (
                (_MIN_DISTANCE[states] <= budgets) & (remaining > -budgets)
            )
            words = np.repeat(words, child_counts)
            states = np.repeat(states, child_counts)
            nodes = concat_ranges(self._first_child[nodes], child_counts)
        return np.divmod(best, stride)
