"""Incremental training state, used to refit weights without rereading historical trips.

The historical loss is approximated in two parts. Coarse grid `cells` of mean features capture its shape
far from the current weights. A quadratic `remainder` corrects the residual, so that the sum matches the
value, gradient and Hessian of the true loss. State size grows with the area covered, not the trip count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rint, when

from kerbside.kernels.newton import Loss, minimise
from kerbside.operators.training_set import FEATURES, TrainingSet

CELLS_SCHEMA = (
    "surcharge double, lon double, lat double, time_in_hours double, n_trips double"
)
GRID_CELL_DEGREES = 1 / 16
# Weak L2 regularisation keeps the weights finite along directions with no observed variance yet.
_RIDGE_PENALTY = 1e-4


class Memory(NamedTuple):
    """Training state carried between batches.

    `weights` is the current optimum and `remainder` is the residual loss at those weights.
    `spread` is the Hessian over all `n_seen` trips, evaluated at zero weights.
    """

    weights: np.ndarray
    remainder: Loss
    spread: np.ndarray
    n_seen: int

    @classmethod
    def empty(cls, weights: np.ndarray) -> "Memory":
        n_models, dim = weights.shape
        return cls(
            weights,
            Loss(*map(np.zeros, [n_models, (n_models, dim), (n_models, dim, dim)])),
            np.zeros(1),
            0,
        )

    @classmethod
    def from_record(cls, record: dict, decay_factor: float = 1.0) -> "Memory":
        """Restore the state from a saved record, scaling the residual loss by `decay_factor`."""
        residual = Loss(
            *(decay_factor * np.array(record[name]) for name in Loss._fields)
        )
        return cls(
            np.array(record["weights"]),
            residual,
            np.array(record["spread"]),
            record["n_seen"],
        )

    def to_record(self) -> dict:
        arrays = {
            "weights": self.weights,
            "spread": self.spread,
            **self.remainder._asdict(),
        }
        return {name: values.tolist() for name, values in arrays.items()} | {
            "n_seen": self.n_seen
        }

    def learn(
        self,
        batch: TrainingSet,
        old_cells_df: DataFrame,
        new_cells_df: DataFrame,
        class_values: Sequence[float],
        prior: np.ndarray,
        prior_trips: int,
    ) -> "Memory":
        """Refit the weights on the batch plus the approximate historical loss, and return the updated state.

        `old_cells_df` and `new_cells_df` hold the cell statistics before and after merging this batch.
        The weights are regularised towards `prior` with an effective sample size of `max(prior_trips - n_seen, 0)`.
        """
        n_seen = self.n_seen + batch.n_rows
        hessian_at_zero = (
            self.spread
            + batch.loss(class_values[:1], np.zeros_like(prior[:1])).hessian[0]
        )
        penalty_matrix = max(
            prior_trips / n_seen - 1, 0
        ) * hessian_at_zero + _RIDGE_PENALTY * np.eye(batch.n_weights)
        weighted_df = batch.examples.withColumn("n_trips", lit(1.0)).unionByName(
            old_cells_df
        )
        training = TrainingSet(weighted_df, batch.with_intercept, "n_trips")
        residual = self.remainder.convex()

        def compute_total_loss(weights: np.ndarray) -> Loss:
            return Loss(
                *map(
                    np.add,
                    training.loss(class_values, weights),
                    residual.moved_by(weights - self.weights),
                )
            )

        result = minimise(compute_total_loss, prior, penalty_matrix, self.weights)
        cell_loss = TrainingSet(new_cells_df, batch.with_intercept, "n_trips").loss(
            class_values, result.weights
        )
        return Memory(
            result.weights,
            Loss(*map(np.subtract, result.loss, cell_loss)),
            hessian_at_zero,
            n_seen,
        )


def merge_cell_stats(
    cells_df: DataFrame, examples: DataFrame, class_values: Sequence[float]
) -> DataFrame:
    """Merge new examples into the trip counts and feature means per class, hour and grid cell.

    Surcharges outside `class_values` are grouped into a single class.
    """
    label = when(col("surcharge").isin(list(class_values)), col("surcharge")).otherwise(
        float("inf")
    )
    weighted_df = examples.withColumns(
        {"surcharge": label, "n_trips": lit(1.0)}
    ).unionByName(cells_df)
    lat_bin, lon_bin = (rint(col(name) / GRID_CELL_DEGREES) for name in ("lat", "lon"))
    means = [
        (F.sum(col(name) * col("n_trips")) / F.sum("n_trips")).alias(name)
        for name in FEATURES
    ]
    grouped = weighted_df.groupBy("surcharge", lat_bin, lon_bin, floor("time_in_hours"))
    return grouped.agg(*means, F.sum("n_trips").alias("n_trips")).select(
        "surcharge", *FEATURES, "n_trips"
    )
