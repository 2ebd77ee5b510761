"""Vectorised greedy parsing of texts into the longest phrases found in a reference text."""

from __future__ import annotations

import numpy as np

# Byte used to right-pad the texts in a batch. It never appears in a reference.
PADDING = 0


def build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build a suffix automaton (Blumer et al., 1985). Paths from state 0 are the substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in reference:
        state, current = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[last] + 1)
        last = current
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = current
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[current] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[current] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


class CrossParser:
    """A suffix automaton stored as a flat table, where a missing transition starts a new phrase.

    Each entry is twice the next state's row offset, plus 1 if a phrase starts. The last two columns
    handle symbols absent from the reference (each counts as one phrase) and padding.
    """

    def __init__(self, reference: bytes) -> None:
        transitions = build_transitions(reference)
        columns = {symbol: column for column, symbol in enumerate(transitions[0])}
        unknown_column = len(columns)
        width = len(columns) + 2
        # An extra state with no transitions represents a phrase boundary.
        self._between = len(transitions) * width
        restarts = [2 * width * state + 1 for state in transitions[0].values()]
        default_row = np.array(
            [*restarts, 2 * self._between + 1, 2 * self._between], np.int32
        )
        self._table = np.tile(default_row, len(transitions) + 1)
        cells = [
            n * width + columns[symbol]
            for n, row in enumerate(transitions)
            for symbol in row
        ]
        self._table[cells] = [
            2 * width * target for row in transitions for target in row.values()
        ]
        columns[PADDING] = unknown_column + 1
        self._columns = bytes(
            columns.get(symbol, unknown_column) for symbol in range(256)
        )

    def count_phrases(self, batch: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. ``batch[n]`` holds the n-th byte of every text."""
        columns = np.frombuffer(batch.tobytes().translate(self._columns), np.uint8)
        row_offsets = np.full(batch.shape[1], self._between, np.int32)
        phrase_counts = np.zeros_like(row_offsets)
        for column in columns.reshape(batch.shape):
            entries = self._table.take(row_offsets + column)
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return phrase_counts
