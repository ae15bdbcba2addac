"""Build a suffix automaton from a training text and cross-parse batches of passages against it."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# This byte never occurs in valid UTF-8, so it is safe for padding passages.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a text, stored as an edge list.

    A text of n bytes has fewer than 2n states and 3n edges (Blumer et al., 1985).
    """

    text_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton online, one byte at a time."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0

        def add_state(out_edges: dict[int, int], suffix_link: int, length: int) -> int:
            edges.append(out_edges)
            suffix_links.append(suffix_link)
            max_lengths.append(length)
            return len(edges) - 1

        for byte in text:
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = add_state(
                    dict(edges[target]), suffix_links[target], max_lengths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state].get(byte) == target:
                    edges[state][byte] = clone
                    state = suffix_links[state]

        edge_list = [
            (state, *edge)
            for state, out_edges in enumerate(edges)
            for edge in out_edges.items()
        ]
        sources, labels, targets = np.array(edge_list, np.int32).reshape(-1, 3).T
        return cls(len(text), sources.copy(), labels.astype(np.uint8), targets.copy())

    def count_phrases(self, passages: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of bytes.

        A byte absent from the training text is its own phrase. Parsing is vectorized over columns.
        """
        symbols, table = self._transitions()
        state = np.full(passages.shape[1], table.size - table.shape[1], np.int32)
        phrase_counts = np.zeros(passages.shape[1], np.int32)
        flat_table = table.ravel()
        for row in passages:
            transition = flat_table.take(state + symbols.take(row))
            phrase_counts += transition & 1
            state = transition >> 1
        return phrase_counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column mapping and the dense transition table.

        The last row is the "no match yet" state. Each entry is twice the offset of the next state's
        row, plus 1 if the byte starts a new phrase. The table is rebuilt on every call so that a
        task holds only one language's table in memory at a time.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels, minlength=256))
        width = len(alphabet) + 2
        num_states = int(self.targets.max(initial=0)) + 2
        symbols = np.full(256, width - 2, np.int32)
        symbols[alphabet], symbols[PADDING] = np.arange(len(alphabet)), width - 1

        restart_states = np.full(width, num_states - 1, np.int32)
        is_root_edge = self.sources == 0
        restart_states[symbols[self.labels[is_root_edge]]] = self.targets[is_root_edge]
        table = np.tile(2 * width * restart_states + 1, (num_states, 1))
        table[self.sources, symbols[self.labels]] = 2 * width * self.targets
        table[:, -1] = 2 * width * np.arange(num_states)
        return symbols, table
