"""Vectorized execution of the tokenization automaton over many short words.

Each prefix of a word matches exactly one path through the automaton. All words advance one byte at a
time, and the last arc of each path is selected from the tokens that end at the current byte. These
arcs determine both the token count of every prefix and the encoding of the whole word.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from sensorlake.llm.automaton import Automaton

_NO_TOKEN = -1
# Tokens are looked up last byte first, with separate trie roots for word-internal and word-final tokens.
_INNER_ROOT, _FINAL_ROOT = 0, 1


@dataclass(frozen=True)
class Arcs:
    """For each byte in a batch of words, the last arc and the token count of the path that ends there."""

    tokens: np.ndarray
    widths: np.ndarray
    counts: np.ndarray

    def encodings(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of the words delimited by ``offsets``, and each word's token count."""
        on_path = np.zeros(len(self.tokens), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self.widths[positions]
            is_active = positions >= starts
            starts = starts[is_active]
            positions = positions[is_active]
        return self.tokens[on_path], self.counts[offsets[1:] - 1]


@dataclass(frozen=True)
class PathTable:
    """An automaton stored as flat arrays, with a trie of its reversed token strings."""

    edges: pd.Index
    token_at_node: np.ndarray
    columns: np.ndarray
    row_behind: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, automaton: Automaton, symbol_to_byte: Mapping[str, int]) -> "PathTable":
        """Build the table for ``automaton``, using ``symbol_to_byte`` to convert its token strings to bytes."""
        nodes, tokens = {}, [_NO_TOKEN, _NO_TOKEN]
        vocab_by_root = {
            _INNER_ROOT: automaton.inner_tokens,
            _FINAL_ROOT: automaton.final_tokens,
        }
        for root, vocab in vocab_by_root.items():
            for token_text, token in vocab.items():
                if all(symbol in symbol_to_byte for symbol in token_text):
                    node = root
                    for symbol in reversed(token_text):
                        node = nodes.setdefault(
                            node << 8 | symbol_to_byte[symbol], len(tokens)
                        )
                        if node == len(tokens):
                            tokens.append(_NO_TOKEN)
                    tokens[node] = token
        # Every row has an even length, so concatenating them preserves the index parity that marks a gap.
        row_stride = len(automaton.columns) + 1
        gaps = [
            np.asarray(row, np.int64) + state * row_stride
            for state, row in enumerate(automaton.gaps)
        ]
        return cls(
            edges=pd.Index(list(nodes), np.int64),
            token_at_node=np.array(tokens, np.int32),
            columns=np.asarray(automaton.columns, np.int64),
            row_behind=np.asarray(automaton.targets, np.int64) * row_stride,
            gaps=np.concatenate(gaps),
        )

    def arcs(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Run the automaton over the non-empty words in ``data``, delimited by ``offsets``."""
        tokens, widths, counts = (np.zeros(len(data), np.int32) for _ in range(3))
        starts, lengths = offsets[:-1], np.diff(offsets)
        for prefix_len in range(1, lengths.max(initial=0) + 1):
            starts = starts[lengths >= prefix_len]
            lengths = lengths[lengths >= prefix_len]
            ends = starts + prefix_len - 1
            nodes = np.where(lengths == prefix_len, _FINAL_ROOT, _INNER_ROOT)
            for width in range(1, prefix_len + 1):
                nodes = (
                    self.edges.get_indexer(nodes << 8 | data[ends - width + 1])
                    + _FINAL_ROOT
                    + 1
                )
                candidates = self.token_at_node[nodes]
                matches = np.flatnonzero(candidates != _NO_TOKEN)
                if width < prefix_len:
                    row_offsets = self.row_behind[tokens[ends[matches] - width]]
                    matches = matches[self._has_arc(row_offsets, candidates[matches])]
                match_ends = ends[matches]
                tokens[match_ends], widths[match_ends] = candidates[matches], width
                counts[match_ends] = 1 + (
                    counts[match_ends - width] if width < prefix_len else 0
                )
                ends = np.delete(ends, matches)
                nodes = np.delete(nodes, matches)
                if not len(ends):
                    break
        return Arcs(tokens, widths, counts)

    def _has_arc(self, row_offsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        # Deduplicate and sort first: few pairs are distinct, and searching for sorted keys is cache-friendly.
        codes, unique_keys = pd.factorize(row_offsets + self.columns[tokens], sort=True)
        return (np.searchsorted(self.gaps, unique_keys, "right") & 1 == 0)[codes]
