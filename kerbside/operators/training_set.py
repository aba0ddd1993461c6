"""Log-loss aggregation over labelled examples, run on each iteration of a logistic regression fit."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline

from kerbside.errors import InputError
from kerbside.functions.logistic import log_loss, sigmoid
from kerbside.functions.numeric import nested_literal, total
from kerbside.kernels.newton import Loss
from kerbside.sources.scratch import cached

FEATURES = ("lon", "lat", "time_in_hours")

_MODELS_TYPE = "array<struct<model: int, class_value: double, weights: array<double>>>"


class TrainingSet:
    """Training examples with a `surcharge` label and `FEATURES` columns, used to evaluate model weights.

    Each row of weights follows the order of `FEATURES`, with the intercept last if there is one.
    `count_col` optionally names a column holding the number of trips each example represents.
    """

    def __init__(
        self,
        examples: DataFrame,
        with_intercept: bool = False,
        count_col: str | None = None,
    ):
        terms = [*FEATURES, "1"] if with_intercept else list(FEATURES)
        self.examples = examples
        self.with_intercept = with_intercept
        self.n_weights = len(terms)
        self.n_rows = (
            examples.count()
            if count_col is None
            else examples.agg(total(count_col)).first()[0]
        )

        # Only the weights differ between passes, so the expressions are built once.
        is_positive = col("surcharge") == col("class_value")
        gradient = [f"(p - y) * {term}" for term in terms]
        hessian = [
            f"p * (1 - p) * {x_i} * {x_j}"
            for x_i, x_j in combinations_with_replacement(terms, 2)
        ]
        self._margin = expr(
            " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(terms))
        )
        self._per_row = {
            "p": sigmoid("margin"),
            "y": is_positive.cast("int"),
            "loss": log_loss("margin", is_positive),
        }
        self._sums = array(
            *(
                expr(f"sum({count_col or 1} * {term})")
                for term in ("loss", *gradient, *hessian)
            )
        )

    def loss(self, class_values: Sequence[float], weights: np.ndarray) -> Loss:
        """Compute the total loss, gradient and Hessian of one model per class value in a single pass."""
        models = [
            {"model": model_idx, "class_value": value, "weights": row}
            for model_idx, (value, row) in enumerate(
                zip(class_values, weights.tolist())
            )
        ]
        exploded_df = self.examples.select(
            "*", inline(nested_literal(models, _MODELS_TYPE))
        )
        scored_df = exploded_df.withColumn("margin", self._margin).withColumns(
            self._per_row
        )

        row_idx, col_idx = np.triu_indices(self.n_weights)
        sums = np.zeros((len(models), 1 + self.n_weights + len(row_idx)))
        for model_idx, values in scored_df.groupBy("model").agg(self._sums).collect():
            sums[model_idx] = values
        total_loss, gradient, upper_triangle = np.split(
            sums, [1, 1 + self.n_weights], axis=1
        )
        hessian = np.empty((len(models), self.n_weights, self.n_weights))
        hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = upper_triangle
        return Loss(total_loss[:, 0], gradient, hessian)


@contextmanager
def training_set(
    examples: DataFrame, with_intercept: bool = False, may_be_empty: bool = False
) -> Iterator[TrainingSet]:
    """Cache the label and feature columns. Raises `InputError` on empty input unless `may_be_empty` is set."""
    with cached(examples.select("surcharge", *FEATURES)) as cached_df:
        dataset = TrainingSet(cached_df, with_intercept)
        if not (dataset.n_rows or may_be_empty):
            raise InputError(
                "no usable row remains: none has a valid time, a finite position and a surcharge"
            )
        yield dataset
