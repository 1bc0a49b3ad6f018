"""An Aho-Corasick automaton over word ids, stored in three flat arrays at 16 bytes per state.

States are numbered breadth-first, ordered by (parent, word) within each level. The array of
(parent, word) keys is therefore sorted and doubles as the transition table. A state never depends
on more words than the longest pattern has, so long inputs are split into overlapping segments and
matched in a vectorized scan.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

STATE_BYTES = 16

# Number of words per segment in the vectorized scan, excluding the overlap.
_SEGMENT_LENGTH = 160


@dataclass
class Automaton:
    """Aho-Corasick matcher. State 0 is the root, and word id -1 marks a word that appears in no pattern."""

    # Incoming edge of each state, encoded as parent * n_words + word id.
    edges: np.ndarray
    # Failure link of each state: the state of its longest proper suffix.
    fallbacks: np.ndarray
    # Output link of each state: its longest suffix (including itself) that is a complete pattern, or 0.
    outputs: np.ndarray
    # Transition from the root for each word id, with a trailing 0 for word id -1.
    openings: np.ndarray
    # First state of each trie level, starting at depth 1.
    levels: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_words: int
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton from patterns given as ranges of ``words``, and return it with each pattern's end state."""
        edges = [np.array([-1])]
        end_states = np.zeros(len(starts), np.int64)
        levels = [1]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            level_edges, inverse = np.unique(
                end_states[active] * n_words + words[starts[active] + depth],
                return_inverse=True,
            )
            end_states[active] = levels[-1] + inverse
            edges.append(level_edges)
            levels.append(levels[-1] + len(level_edges))

        links = (
            np.zeros(size, np.int32) for size in (levels[-1], levels[-1], n_words + 1)
        )
        automaton = cls(np.concatenate(edges), *links, np.array(levels[:-1]))
        automaton.outputs[end_states] = end_states
        for level_start, level_edges in zip(levels, edges[1:], strict=False):
            states, (parents, last_words) = np.arange(
                level_start, level_start + len(level_edges)
            ), np.divmod(level_edges, n_words)
            if level_start == 1:
                automaton.openings[last_words] = states
                continue
            automaton.fallbacks[states] = automaton.advance(
                automaton.fallbacks[parents], last_words
            )
            non_terminal = states[automaton.outputs[states] == 0]
            automaton.outputs[non_terminal] = automaton.outputs[
                automaton.fallbacks[non_terminal]
            ]
        return automaton, end_states

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word) pair, following failure links as needed."""
        next_states = self.openings[words]
        pending = np.flatnonzero((states > 0) & (words >= 0))
        states = states[pending]
        while len(pending):
            edge_keys = states * np.int64(len(self.openings) - 1) + words[pending]
            positions = self.edges.searchsorted(edge_keys)
            found = self.edges.take(positions, mode="clip") == edge_keys
            next_states[pending[found]], states = (
                positions[found],
                self.fallbacks[states],
            )
            unresolved = ~found & (states > 0)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, exclusive end position and end state of every pattern match."""
        overlap = len(self.levels)
        padded = np.pad(words, (overlap, _SEGMENT_LENGTH), constant_values=-1)
        segments = np.ascontiguousarray(
            sliding_window_view(padded, overlap + _SEGMENT_LENGTH)[::_SEGMENT_LENGTH].T
        )
        states = np.zeros((len(segments) + 1, segments.shape[1]), np.int32)
        for step, step_words in enumerate(segments):
            states[step + 1] = self.advance(states[step], step_words)

        end_states = self.outputs[states[overlap + 1 :].T.ravel()]
        hits = [(np.flatnonzero(end_states), end_states[end_states > 0])]
        while len(hits[-1][0]):
            suffix_states = self.outputs[self.fallbacks[hits[-1][1]]]
            hits.append(
                (hits[-1][0][suffix_states > 0], suffix_states[suffix_states > 0])
            )
        last_positions, end_states = map(np.concatenate, zip(*hits, strict=True))
        return (
            last_positions + 1 - self.levels.searchsorted(end_states, "right"),
            last_positions + 1,
            end_states,
        )
