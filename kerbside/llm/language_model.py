"""Score texts with a hidden Markov language model trained by Baum-Welch on the corpus itself.

The emission vocabulary holds the most frequent words and one shared symbol for all rare words. That symbol's
probability is split among words in proportion to their smoothed counts, so the model covers every word in the
corpus plus one unknown word. Word counts stay in a distributed table because they grow with the corpus.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from kerbside.functions.numeric import total
from kerbside.llm.common import materialise, text_bytes, make_text_udf, expand_struct
from kerbside.llm.kernels import markov
from kerbside.llm.kernels.markov import HiddenMarkovModel, log10_likelihoods

N_STATES = 8
N_ITERATIONS = 4
EMISSION_VOCAB_SIZE = 16_384
IN_MEMORY_VOCAB_SIZE = 1 << 21
SEGMENT_LENGTH = 256
SMOOTHING = 0.1

_ENCODED_SCHEMA = "symbols binary, unlisted array<long>, n_tokens long, n_rare long, log_counts double, rare_log_counts double"


class Vocabulary(NamedTuple):
    """Training word counts (`word`, `n`) and an in-memory list of frequent words. The first `emitted` have their own symbol."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    listed: np.ndarray
    listed_counts: np.ndarray
    emitted: int

    def smoothing(self) -> np.ndarray:
        """Return each symbol's pseudocount. The last symbol covers all rare words and the unknown word."""
        return SMOOTHING * np.append(
            np.ones(self.emitted), self.n_words - self.emitted + 1
        )

    def symbol_weights(self) -> np.ndarray:
        """Return the smoothed count of each symbol."""
        emitted_counts = self.listed_counts[: self.emitted]
        return (
            np.append(emitted_counts, self.n_tokens - emitted_counts.sum())
            + self.smoothing()
        )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    n_states: int = N_STATES,
    iterations: int = N_ITERATIONS,
    emitted_words: int = EMISSION_VOCAB_SIZE,
    listed_words: int = IN_MEMORY_VOCAB_SIZE,
    stretch: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Train on every row for which `held_out` is not true, and score all rows.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and one end token is appended. Tokens are
    identified by a 64-bit hash. The result contains only `doc_id` and these columns:

    - `held_out`, `n_tokens`, `n_known` (seen in training) and `train_tokens`
    - `base_score`: the log10 probability under a unigram model with add-0.1 smoothing
    - `score`: the exact log10 probability under the hidden Markov model, from the scaled forward algorithm

    Training splits texts into segments of `stretch` tokens to bound memory use; scoring uses the full
    text. A null or empty text is just the end token. Duplicate rows are each counted and scored, and
    ids may be null. With no training rows, every token is the unknown word and both scores are 0.
    """
    if min(n_states, stretch, listed_words) < 1 or not 0 <= emitted_words < 2**16:
        raise ValueError(
            "states, stretch and listed words must be positive, and emitted words below 65,536"
        )
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), text_bytes()
    )
    vocabulary = build_vocabulary(
        texts.where(~col("held_out")), emitted_words, listed_words
    )
    encoded = encode_texts(texts, vocabulary)
    weights = vocabulary.symbol_weights()
    model = train_hmm(
        encoded.where(~col("held_out")), vocabulary, n_states, iterations, stretch
    )

    def compute_log_likelihoods(symbols: pa.Array) -> pa.Array:
        return log10_likelihoods(symbols, model)

    unlisted_stats = (
        encoded.select("row", explode("unlisted").alias("word"))
        .join(vocabulary.counts, "word", "left")
        .groupBy("row")
        .agg(
            count_if(col("n").isNull()).alias("n_unknown"),
            F.sum(log10(coalesce("n", lit(0)) + SMOOTHING)).alias(
                "unlisted_log_counts"
            ),
        )
    )
    unlisted_log_counts = coalesce("unlisted_log_counts", lit(0.0))
    rare_word_log_prob = (
        col("rare_log_counts")
        + unlisted_log_counts
        - col("n_rare") * math.log10(weights[-1])
    )
    return (
        encoded.withColumn(
            "of_symbols", arrow_udf(compute_log_likelihoods, "double")("symbols")
        )
        .join(unlisted_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_tokens") - coalesce("n_unknown", lit(0))).alias("n_known"),
            lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (
                col("log_counts")
                + unlisted_log_counts
                - col("n_tokens") * math.log10(weights.sum())
            ).alias("base_score"),
            (col("of_symbols") + rare_word_log_prob).alias("score"),
        )
    )


def build_vocabulary(
    train_df: DataFrame, emitted_words: int, listed_words: int
) -> Vocabulary:
    """Count all tokens and collect the words with a relative frequency of at least 1 / `listed_words`.

    Tasks look up these words (at most `listed_words`) in memory. The rest need a join, but are too rare to be hot keys.
    """
    partial_counts = train_df.select("text").mapInArrow(
        markov.count_words, "word long, n long"
    )
    counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_tokens, n_words = counts.agg(total(col("n")), count("*")).first()
    frequent_words = counts.where(
        col("n") >= math.ceil(n_tokens / listed_words)
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    words = frequent_words["word"].to_numpy()
    frequencies = frequent_words["n"].to_numpy()
    # Words seen once map to the rare symbol, so the model learns where unknown words tend to occur.
    return Vocabulary(
        counts,
        n_tokens,
        n_words,
        words,
        frequencies,
        min(emitted_words, int((frequencies > 1).sum())),
    )


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each text with two bytes per token and materialise the result, so later passes skip tokenisation."""
    encode = partial(
        markov.encode,
        listed=pd.Index(vocabulary.listed),
        log_counts=np.log10(vocabulary.listed_counts + SMOOTHING),
        rare=vocabulary.emitted,
    )
    encoded = expand_struct(texts, make_text_udf(encode, _ENCODED_SCHEMA)("text")).drop(
        "text"
    )
    return materialise(
        encoded.withColumn("row", monotonically_increasing_id()), "encoded-texts"
    )


def train_hmm(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    n_states: int,
    iterations: int,
    stretch: int,
) -> HiddenMarkovModel:
    """Train an HMM with Baum-Welch. Expected counts are summed per partition, then aggregated by matrix row."""
    state_columns = [f"state{state}" for state in range(n_states)]
    schema = ", ".join(["line long", *(f"{name} double" for name in state_columns)])
    symbol_weights = vocabulary.symbol_weights()
    smoothing = vocabulary.smoothing()[:, None]
    # Initialise states as randomly perturbed unigram models with strong self-transitions, so they quickly converge to topics.
    noise = np.random.default_rng(0).lognormal(
        sigma=0.7, size=(len(symbol_weights), n_states)
    )
    model = _normalise_counts(
        HiddenMarkovModel(
            np.ones(n_states),
            np.eye(n_states) + 0.01 / n_states,
            symbol_weights[:, None] * noise,
        )
    )
    for _ in range(iterations):
        partial_counts = encoded.select("symbols").mapInArrow(
            partial(markov.expected_counts, chain=model, stretch=stretch), schema
        )
        row_indices, *sums = (
            column.to_numpy()
            for column in partial_counts.groupBy("line")
            .sum(*state_columns)
            .toArrow()
            .columns
        )
        counts = np.zeros((1 + n_states + len(symbol_weights), n_states))
        counts[row_indices] = np.column_stack(sums)
        initial = counts[0]
        transitions = counts[1 : 1 + n_states]
        emissions = counts[1 + n_states :]
        occupancy = (emissions.sum(axis=0) + 1) / (emissions.sum() + n_states)
        model = _normalise_counts(
            HiddenMarkovModel(
                initial + SMOOTHING,
                transitions + SMOOTHING,
                emissions + smoothing * occupancy,
            )
        )
    return model


def _normalise_counts(counts: HiddenMarkovModel) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        counts.initial / counts.initial.sum(),
        counts.transitions / counts.transitions.sum(axis=1, keepdims=True),
        counts.emissions / counts.emissions.sum(axis=0),
    )
