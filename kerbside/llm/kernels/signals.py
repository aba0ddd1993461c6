"""Language-agnostic text quality signals and Bradley-Terry model fitting."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kerbside.llm.kernels.arrays import mix64, find_runs
from kerbside.llm.kernels.words import LOWER_CASE_TABLE, TokenisedTexts

BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "other_symbols": string.punctuation.replace(".", "").replace(",", ""),
    "line_breaks": "\n",
    "spaces": " \t",
}
SIGNALS = (
    *BYTE_CLASSES,
    "one_letter_words",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "length",
    "brevity",
)
# Every signal lies in [0, 1]. Its effect is piecewise linear, with breakpoints at these knots.
KNOTS = np.array([0.0, 0.05, 0.15, 0.4, 0.7])
N_FEATURES = len(SIGNALS) * len(KNOTS)

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)


def measure(texts: pa.Array) -> pa.Array:
    """Compute `SIGNALS` over the full length of each text."""
    words = TokenisedTexts(texts, LOWER_CASE_TABLE)
    data = np.frombuffer(words.raw, np.uint8)
    text_idx = words.owners()
    sizes = words.sizes()
    hashes = words.hashes()
    byte_counts = np.array(
        [
            np.bincount(data[start + 1 : stop], minlength=256)
            for start, stop in pairwise(words.offsets)
        ]
    )
    byte_ratios = (
        byte_counts
        @ _BYTE_CLASS_MATRIX
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )

    size_histogram = np.bincount(
        text_idx * 16 + np.minimum(sizes, 15), minlength=len(texts) * 16
    ).reshape(-1, 16)
    starts = words.window_starts(3)
    trigram_hashes = mix64(
        hashes[starts] * np.uint64(9)
        + hashes[starts + 1] * np.uint64(3)
        + hashes[starts + 2]
    )
    word_counts = [
        size_histogram[:, 1],
        size_histogram[:, 2:4].sum(axis=1),
        size_histogram[:, 15],
        *_count_repeats(text_idx, hashes, len(texts)),
        _count_repeats(text_idx[starts], trigram_hashes, len(texts))[0],
    ]
    word_ratios = np.column_stack(word_counts) / np.maximum(words.counts, 1)[:, None]
    log_length = np.minimum(np.log1p(words.counts) / 10, 1)
    signals = np.column_stack(
        [byte_ratios, word_ratios, log_length, 1 / (1 + words.counts)]
    ).astype(np.float32)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(SIGNALS), signals.ravel()
    )


def expand_features(signals: pa.Array) -> np.ndarray:
    values = signals.flatten().to_numpy().reshape(-1, len(SIGNALS), 1)
    return np.maximum(values - KNOTS, 0).reshape(-1, N_FEATURES)


def fit_bradley_terry(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights to winner-minus-loser features, minimising L2-regularised mean logistic loss with damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(50):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicates, in total and of its most frequent item, excluding first occurrences."""
    keys = np.sort(text_idx << 36 | (hashes >> 28).view(np.int64))
    starts, lengths = find_runs(keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys[starts] >> 36, lengths - 1)
    return np.bincount(keys[starts] >> 36, lengths - 1, n_texts), max_repeats
