"""Classify document quality with a Bradley-Terry model trained on preference pairs and thresholded at a corpus quantile."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, atan, avg, col, count, count_if, floor

from kerbside.functions.logistic import sigmoid
from kerbside.llm.common import sample_by_hash, materialise, text_bytes, make_text_udf
from kerbside.llm.kernels.signals import (
    N_FEATURES,
    expand_features,
    fit_bradley_terry,
    measure,
)
from kerbside.operators.selection import find_nth_smallest

PASS_SCORE = 0.3
MAX_EXAMPLES = 20_000
N_PAIRS = 60_000
PENALTY = 0.003
QUANTILE_BINS = 20_000

_PASS_MARGIN = math.log(PASS_SCORE / (1 - PASS_SCORE))
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRanker:
    """Bradley-Terry model in which text A is preferred to text B with probability sigmoid(strength A - strength B).

    `cut` is the strength threshold, and `rejected_share` is the fraction of the fitted corpus below it.
    """

    weights: tuple[float, ...]
    cut: float
    rejected_share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1, equal to `PASS_SCORE` at the threshold) and `predicted` (1 at or above the threshold).

        The score depends only on the full `text`, so identical texts score the same. A null text is treated as empty.
        """
        scored = docs.withColumn("score", self._score())
        return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `score` predicts to be good, unchanged."""
        return docs.filter(self._score() >= PASS_SCORE)

    def _score(self) -> Column:
        return sigmoid(
            _compute_strength(_compute_signals(), self.weights)
            - self.cut
            + _PASS_MARGIN
        )


def fit_quality_ranker(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
    n_pairs: int = N_PAIRS,
    penalty: float = PENALTY,
) -> QualityRanker:
    """Fit a ranker on `labels` (`doc_id`, `quality` 0 or 1), and choose its threshold from all of `docs`.

    Up to `max_examples` documents per class are sampled by hash and combined into
    `n_pairs` (good, bad) preference pairs. The weights minimise the logistic loss on the pairs'
    feature differences, with a ridge `penalty` divided by the number of minority-class examples.

    The threshold is the `reject_share` quantile of all document strengths. By default the quantile
    minimises the misclassification cost over all labelled documents, where rejecting a good document
    costs 0.7 and accepting a bad one 0.3. Tied strengths always fall on the same side of the threshold.

    Null or invalid labels, ids with conflicting labels and null ids are ignored, and duplicate labels
    count once. If either class is missing there are no pairs: every text scores 0.5 and is accepted.
    """
    if not 0 <= (reject_share or 0) < 1:
        raise ValueError("the share to reject must be at least 0 and below 1")
    labels_by_id = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
    )
    signals_df = docs.select("doc_id", _compute_signals().alias("signals"))
    signals_df = materialise(
        signals_df.join(materialise(labels_by_id, "labels"), "doc_id", "left"),
        "signals",
    )
    positives, negatives = (
        _sample_training_features(signals_df, label, max_examples) for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return QualityRanker((0.0,) * N_FEATURES, _PASS_MARGIN, 0.0)

    rng = np.random.default_rng(0)
    differences = (
        positives[rng.permutation(n_pairs) % len(positives)]
        - negatives[rng.permutation(n_pairs) % len(negatives)]
    )
    weights = tuple(
        fit_bradley_terry(
            differences, penalty / min(len(positives), len(negatives))
        ).tolist()
    )
    strengths = signals_df.select(
        _compute_strength(col("signals"), weights).alias("strength"), "good"
    )
    threshold, rejected_share = (
        _find_best_threshold(strengths)
        if reject_share is None
        else _find_threshold_for_share(strengths, reject_share)
    )
    return QualityRanker(weights, threshold, rejected_share)


def _compute_signals() -> Column:
    return make_text_udf(measure, "array<float>")(text_bytes())


def _compute_strength(signals: Column, weights: tuple[float, ...]) -> Column:
    def apply_weights(values: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,j->i", expand_features(values), weights))

    return arrow_udf(apply_weights, "double")(signals)


def _sample_training_features(
    signals_df: DataFrame, label: int, limit: int
) -> np.ndarray:
    examples = signals_df.filter(col("good") == label)
    examples = sample_by_hash(examples, examples.count(), limit, "doc_id", "signals")
    return expand_features(
        examples.select("signals").toArrow()["signals"].combine_chunks()
    )


def _find_threshold_for_share(
    strengths: DataFrame, reject_share: float
) -> tuple[float, float]:
    """Return the highest threshold that rejects at most `reject_share` of the documents, and the share actually rejected."""
    strengths = materialise(strengths, "strengths")
    threshold = (
        find_nth_smallest(
            strengths, "strength", lambda n: math.floor(reject_share * n) + 1
        )
        - _ROUNDING_TOLERANCE
    )
    return (
        threshold,
        strengths.agg(avg((col("strength") < threshold).cast("int"))).first()[0],
    )


def _find_best_threshold(strengths: DataFrame) -> tuple[float, float]:
    """Return the threshold between histogram bins with the lowest misclassification cost, and the share it rejects."""
    # The arctangent maps unbounded strengths into a fixed number of bins.
    histogram = strengths.groupBy(
        floor(atan(col("strength") / 10) / math.pi * QUANTILE_BINS)
    )
    counts = histogram.agg(
        count("*"), count_if(col("good") == 1), count_if(col("good") == 0)
    )
    bins, *bin_counts = np.array(sorted(counts.collect())).T
    cum_docs, cum_good, cum_bad = (
        np.append(0, np.cumsum(column)) for column in bin_counts
    )
    bin_edges = np.concatenate(
        [bins[:1] - 0.5, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1.5]
    )
    thresholds = 10 * np.tan(np.clip(bin_edges / QUANTILE_BINS, -0.5, 0.5) * math.pi)

    costs = (1 - PASS_SCORE) * cum_good + PASS_SCORE * (cum_bad[-1] - cum_bad)
    min_cost_indices = np.flatnonzero(costs == costs.min())
    widest_gap_index = min_cost_indices[
        np.argmax(np.diff(bins, prepend=bins[0], append=bins[-1])[min_cost_indices])
    ]
    return float(thresholds[widest_gap_index]), float(
        cum_docs[widest_gap_index] / cum_docs[-1]
    )
