"""Text-to-symbol encoding and the forward-backward algorithm for a hidden Markov model."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbside.llm.kernels.arrays import (
    flatten_bytes,
    concat_ranges,
    to_struct_array,
    split_batches,
)
from kerbside.llm.kernels.words import LOWER_CASE_TABLE, TokenisedTexts

# The hash value used for the end-of-text token.
END_TOKEN = 0
_COUNTING_BATCH_BYTES = 8 << 20
_TRAINING_BATCH_BYTES = 1 << 19


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities or expected counts, indexed as `initial[s]`, `transitions[s, next_s]` and `emissions[symbol, s]`."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated in Python over several megabytes of text at a time."""
    for batch in split_batches(batches, budget=_COUNTING_BATCH_BYTES):
        tokens = np.concatenate(
            [_tokenise(chunk["text"])[0] for chunk in split_batches([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["word", "n"]
        )


def encode(
    texts: pa.Array, listed: pd.Index, log_counts: np.ndarray, rare: int
) -> pa.StructArray:
    """Encode tokens as 16-bit indices into the vocabulary `listed`, capped at `rare`.

    `log_counts` is summed per text for in-vocabulary tokens. Out-of-vocabulary tokens are encoded
    as `rare` and also returned for a separate lookup.
    """
    tokens, bounds = _tokenise(texts)
    vocab_idx = listed.get_indexer(tokens)
    oov_idx = np.flatnonzero(vocab_idx < 0)
    is_rare = (vocab_idx < 0) | (vocab_idx >= rare)
    token_log_counts = (
        log_counts.take(vocab_idx, mode="wrap")
        if len(listed)
        else np.zeros(len(vocab_idx))
    )
    token_log_counts[oov_idx] = 0
    symbols = np.where(is_rare, rare, vocab_idx).astype("<u2")
    buffers = [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(symbols)]
    return to_struct_array(
        symbols=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        unlisted=pa.ListArray.from_arrays(
            np.searchsorted(oov_idx, bounds).astype(np.int32), tokens[oov_idx]
        ),
        n_tokens=np.diff(bounds),
        n_rare=np.add.reduceat(is_rare, bounds[:-1], dtype=np.int64),
        log_counts=np.add.reduceat(token_log_counts, bounds[:-1]),
        rare_log_counts=np.add.reduceat(token_log_counts * is_rare, bounds[:-1]),
    )


def log10_likelihoods(encoded: pa.Array, chain: HiddenMarkovModel) -> pa.Array:
    """Return the exact log10 likelihood of each full sequence."""
    symbols, starts, lengths = _unpack_sequences(encoded)
    order = np.argsort(-lengths)
    totals = np.zeros(len(order))
    for _, _, scale in _forward_pass(chain, symbols, starts[order], lengths[order]):
        totals[: len(scale)] += np.log10(scale)
    return pa.array(totals[np.argsort(order)])


def expected_counts(
    batches: Iterable[pa.RecordBatch], chain: HiddenMarkovModel, stretch: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's expected counts (the E-step) over segments of at most `stretch` symbols.

    Yields the non-zero rows of the stacked initial, transition and emission tables, indexed by `line`.
    """
    counts = HiddenMarkovModel(*map(np.zeros_like, chain))
    for batch in split_batches(batches, "symbols", _TRAINING_BATCH_BYTES):
        symbols, starts, lengths = _unpack_sequences(batch["symbols"])
        n_segments = -(-lengths // stretch)
        starts = (
            np.repeat(starts, n_segments)
            + concat_ranges(np.zeros_like(starts), n_segments) * stretch
        )
        lengths = np.diff(starts, append=len(symbols))
        order = np.argsort(-lengths)
        _accumulate_expected_counts(
            counts,
            chain,
            list(_forward_pass(chain, symbols, starts[order], lengths[order])),
        )
    stacked = np.vstack(counts)
    row_idx = np.flatnonzero(stacked.any(axis=1))
    yield pa.record_batch(
        {"line": row_idx}
        | {f"state{state}": column for state, column in enumerate(stacked[row_idx].T)}
    )


def _forward_pass(
    chain: HiddenMarkovModel,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple]:
    """Run the forward algorithm on a batch of sequences, which must be sorted by descending length.

    Yields the observations, scaled forward probabilities and scaling factors at each time step.
    """
    prior = chain.initial[None, :]
    ones = np.ones(len(chain.initial))
    for t, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    ):
        observations = symbols.take(starts[:n_active] + t)
        alpha = prior[:n_active] * chain.emissions.take(observations, axis=0)
        scale = alpha @ ones
        alpha /= scale[:, None]
        prior = alpha @ chain.transitions
        yield observations, alpha, scale


def _accumulate_expected_counts(
    counts: HiddenMarkovModel, chain: HiddenMarkovModel, forward_steps: list[tuple]
) -> None:
    """Run the backward pass and update `counts`, overwriting the forward probabilities with posteriors in place."""
    weighted_beta = np.zeros((0, len(chain.initial)))
    for observations, alpha, scale in reversed(forward_steps):
        n_continuing = len(weighted_beta)
        beta = weighted_beta @ chain.transitions.T
        counts.transitions[:] += chain.transitions * (
            alpha[:n_continuing].T @ weighted_beta
        )
        weighted_beta = chain.emissions.take(observations, axis=0) / scale[:, None]
        weighted_beta[:n_continuing] *= beta
        alpha[:n_continuing] *= beta
    observations, posteriors, _ = zip(*forward_steps)
    counts.initial[:] += posteriors[0].sum(axis=0)
    observations = np.concatenate(observations).astype(np.int64)
    for state, weights in enumerate(np.concatenate(posteriors).T):
        counts.emissions[:, state] += np.bincount(
            observations, weights, len(chain.emissions)
        )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenisedTexts(texts, LOWER_CASE_TABLE)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], END_TOKEN
    ), words.bounds + np.arange(len(texts) + 1)


def _unpack_sequences(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(encoded)
    return np.frombuffer(data, "<u2"), offsets[:-1] // 2, np.diff(offsets) // 2
