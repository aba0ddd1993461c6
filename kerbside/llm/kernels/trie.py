"""Unigram tokenisation using the Viterbi algorithm over a trie of each batch's distinct pre-tokens."""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.kernels.arrays import flatten_bytes, to_struct_array
from kerbside.llm.kernels.words import TokenisedTexts

# A path value packs the cost (in millionths of a nat) into the high bits and the token count into the low 12 bits.
# Minimising it selects the most likely path, breaking ties by fewest tokens.
COST_SCALE = 1_000_000
_COUNT_BITS = 12
# Pre-tokens share no prefixes beyond this depth, so a trie level is not worth the overhead for so few bytes.
TRIE_DEPTH = 2**_COUNT_BITS - 1


class PieceTable:
    """A byte-level automaton over the vocabulary, with one state per piece prefix."""

    def __init__(self, log_probabilities: Mapping[bytes, float]):
        prefixes = sorted(
            {
                piece[:size]
                for piece in log_probabilities
                for size in range(len(piece) + 1)
            }
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves = pd.Index(
            [
                -1,
                *(
                    prefix_to_state[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self.values = np.full(len(prefixes), 2**61)
        for piece, log_probability in log_probabilities.items():
            self.values[prefix_to_state[piece]] = (
                round(-log_probability * COST_SCALE) << _COUNT_BITS
            ) + 1

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next state for each state and byte, or -1 if there is no transition."""
        return self._moves.get_indexer(states * 256 + next_bytes)

    def best_path(self, pre_token: bytes) -> tuple[int, int]:
        """Return the cost and token count of a single pre-token's best path, using the same recurrence as the trie."""
        best, partial_matches = (0, 0), []
        for byte in pre_token:
            transitions = (
                (self._move_table.get(state * 256 + byte), base)
                for state, _, base in [(0, 0, best), *partial_matches]
            )
            partial_matches = [
                (*transition, base) for transition, base in transitions if transition
            ]
            best = min(
                (cost + piece_cost, n_tokens + 1)
                for _, piece_cost, (cost, n_tokens) in partial_matches
            )
        return best

    @cached_property
    def _move_table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._moves, enumerate((self.values >> _COUNT_BITS).tolist())))


def compute_best_path_values(pre_tokens: pa.Array, pieces: PieceTable) -> np.ndarray:
    """Build a trie of the pre-tokens level by level and return the best path value for each pre-token.

    Each node's forward score is computed once and shared by all pre-tokens with that prefix. Nodes pass
    this score to their children, along with the partial piece matches that may still be extended.
    """
    data, offsets = flatten_bytes(pre_tokens)
    data = np.frombuffer(data, np.uint8)
    sizes = np.diff(offsets)
    path_values = np.zeros(len(sizes), np.int64)
    active = np.arange(len(sizes))
    node = np.zeros(len(sizes), np.int64)
    scores = np.zeros(1, np.int64)
    partial_matches = []
    for depth in range(sizes.max(initial=0)):
        node, edges = pd.factorize(node * 256 + data[offsets[active] + depth])
        parents, next_bytes = edges >> 8, edges & 255
        candidates = [(np.zeros_like(scores), scores), *partial_matches]
        scores = np.full(len(edges), 2**61)
        partial_matches = []
        for states, base_scores in candidates:
            states = states[parents]
            base_scores = base_scores[parents]
            valid_idx = np.flatnonzero(states >= 0)
            states[valid_idx] = pieces.step(states[valid_idx], next_bytes[valid_idx])
            if len(valid_idx := valid_idx[states[valid_idx] >= 0]):
                scores[valid_idx] = np.minimum(
                    scores[valid_idx],
                    base_scores[valid_idx] + pieces.values[states[valid_idx]],
                )
                partial_matches.append((states, base_scores))
        is_terminal = sizes[active] == depth + 1
        path_values[active[is_terminal]] = scores[node[is_terminal]]
        active = active[~is_terminal]
        node = node[~is_terminal]
    return path_values


def count_tokens(texts: pa.Array, pieces: PieceTable) -> pa.StructArray:
    words = TokenisedTexts(texts)
    word_ids, unique_words = words.dictionary()
    fits_in_trie = pc.binary_length(unique_words).to_numpy() <= TRIE_DEPTH
    paths = np.empty((2, len(unique_words)), np.int64)
    paths[:, fits_in_trie] = np.divmod(
        compute_best_path_values(unique_words.filter(fits_in_trie), pieces),
        1 << _COUNT_BITS,
    )
    for word_id in np.flatnonzero(~fits_in_trie):
        paths[:, word_id] = pieces.best_path(unique_words[word_id].as_py())
    costs, n_tokens = (
        np.diff(np.append(0, np.cumsum(values[word_ids]))[words.bounds])
        for values in paths
    )
    return to_struct_array(
        n_words=words.counts, n_tokens=n_tokens, log_probability=-costs / COST_SCALE
    )
