"""Streaming inference and incremental training for the surcharge model."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, trunc

from kerbside.functions.geometry import has_finite_coordinates
from kerbside.functions.numeric import percent
from kerbside.operators.features import (
    build_labelled_examples,
    build_surcharge_features,
)
from kerbside.operators.surcharge_memory import CELLS_SCHEMA, Memory, merge_cell_stats
from kerbside.operators.surcharge_model import (
    MODEL_SCHEMA,
    BinaryClassModel,
    SurchargeModel,
)
from kerbside.operators.training_set import FEATURES, training_set
from kerbside.sources.tables import create_local_df
from kerbside.sources.versioned import Draft, Version
from kerbside.streaming.base import VersionedTableJob, upsert_counts

PRIOR_TRIPS = 300


class SurchargeScorer(VersionedTableJob):
    """Appends each trip's actual and predicted surcharge and tracks accuracy per pickup date."""

    SCHEMAS = {
        "predictions": "trip_id bigint, pickup_date date, actual double, predicted double",
        "daily": "pickup_date date, n_scored bigint, n_labelled bigint, n_correct bigint",
    }
    GROWING = ("predictions",)

    def __init__(self, spark: SparkSession, path: str, model: SurchargeModel):
        super().__init__(spark, path)
        self.model = self.pinned(model)

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = self.model.predict(
            build_surcharge_features(stream).filter(has_finite_coordinates())
        )
        pickup_date = col("pickup_ts").cast("date").alias("pickup_date")
        return scored.select("trip_id", pickup_date, "actual", "predicted")

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        new_predictions = draft.extend("predictions", batch_df).read("predictions")
        counts = new_predictions.groupBy("pickup_date").agg(
            count("*").alias("n_scored"),
            count("actual").alias("n_labelled"),
            count_if(col("actual") == col("predicted")).alias("n_correct"),
        )
        upsert_counts(
            draft, "daily", counts, ["pickup_date"], trunc("pickup_date", "month")
        )

    def predictions(self) -> DataFrame:
        """Return all trips scored so far. `actual` is null unless a finite surcharge was billed."""
        return self.tables.latest().read("predictions")

    def daily_accuracy(self) -> DataFrame:
        """Return accuracy and the counts of scored, labelled and correctly predicted trips per pickup date."""
        return (
            self.tables.latest()
            .read("daily")
            .withColumn("accuracy_pct", percent("n_correct", "n_labelled"))
        )


class IncrementalSurchargeTrainer(VersionedTableJob):
    """Incrementally trains a surcharge model on batches of labelled trips without rereading earlier batches.

    Each update runs Newton's method on the current batch and a summary of earlier ones (`Memory`), so there
    is no learning rate to tune. Until `prior_trips` trips have been seen, `first_model` acts as a prior
    weighted by the shortfall, so a small sample cannot override it. A `retention` below 1 decays the
    summary on every batch to adapt to concept drift.
    """

    SCHEMAS = {
        "cells": CELLS_SCHEMA,
        "updates": f"update_no int, {MODEL_SCHEMA}, n_trips bigint, batch_loss double, fitted_loss double",
    }
    GROWING = ("updates",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first_model: SurchargeModel,
        retention: float = 1.0,
        prior_trips: int = PRIOR_TRIPS,
    ):
        super().__init__(spark, path)
        self.first_model = self.pinned(first_model)
        self.retention = retention
        self.prior_trips = prior_trips

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_labelled_examples(stream).select("trip_id", "surcharge", *FEATURES)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        class_values = self.first_model.class_values
        metadata = draft.notes
        fit_intercept = any(clf.intercept for clf in self.first_model.classes)
        with training_set(batch_df, fit_intercept, may_be_empty=True) as training:
            if not training.n_rows:
                return
            prior = np.array(
                [clf.weights[: training.n_weights] for clf in self.first_model.classes],
                dtype=float,
            )
            state = (
                Memory.from_record(metadata["memory"], self.retention)
                if "memory" in metadata
                else Memory.empty(prior)
            )
            cells = (
                draft.read("cells")
                .withColumn("n_trips", col("n_trips") * self.retention)
                .filter("n_trips > 0")
            )
            draft.replace(
                "cells", merge_cell_stats(cells, training.examples, class_values)
            )
            new_state = state.learn(
                training,
                cells,
                draft.read("cells"),
                class_values,
                prior,
                self.prior_trips,
            )
            stacked_weights = np.vstack([state.weights, new_state.weights])
            losses = (
                training.loss(class_values * 2, stacked_weights).value / training.n_rows
            )

        metadata.update(
            update_no=metadata.get("update_no", 0) + 1, memory=new_state.to_record()
        )
        class_losses = zip(self._model(draft).classes, losses.reshape(2, -1).T)
        rows = [
            (metadata["update_no"], *clf, training.n_rows, *loss_pair)
            for clf, loss_pair in class_losses
        ]
        draft.extend(
            "updates",
            create_local_df(self.spark, rows, self.SCHEMAS["updates"]).coalesce(1),
        )

    def model(self) -> SurchargeModel:
        """Return the model as of the latest committed batch."""
        return self._model(self.tables.latest())

    def updates(self) -> DataFrame:
        """Return the weights after each batch, with two mean losses over that batch's `n_trips` trips.

        `batch_loss` is the out-of-sample loss before the update; `fitted_loss` is the training loss after it.
        """
        return self.tables.latest().read("updates")

    def _model(self, version: Version) -> SurchargeModel:
        if "memory" not in version.notes:
            return self.first_model
        fitted = zip(self.first_model.classes, version.notes["memory"]["weights"])
        return SurchargeModel(
            [
                BinaryClassModel(clf.class_index, clf.class_value, *weights)
                for clf, weights in fitted
            ]
        )
