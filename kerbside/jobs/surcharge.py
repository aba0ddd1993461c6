"""Jobs that train the surcharge model on trip files and score trip files with it."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.operators.features import (
    SURCHARGE_COLUMNS,
    build_labelled_examples,
    build_surcharge_features,
)
from kerbside.operators.surcharge_fit import fit_by_lbfgs, fit_by_newton
from kerbside.operators.surcharge_metrics import (
    count_class_outcomes,
    build_class_report,
)
from kerbside.operators.surcharge_model import (
    FIXED_MODEL,
    WEIGHT_COLUMNS,
    SurchargeModel,
)
from kerbside.operators.training_set import training_set
from kerbside.sources.files import require_new_path
from kerbside.sources.prediction_text import write_prediction_text
from kerbside.sources.schemas import SURCHARGE_EXPORT_SCHEMA, TABLE_SCHEMAS
from kerbside.sources.tables import create_local_df
from kerbside.sources.trip_files import read_trips

log = logging.getLogger(__name__)

SOLVERS = {"newton": fit_by_newton, "lbfgs": fit_by_lbfgs}


class ScoringResult(NamedTuple):
    """Per-trip predictions and the accuracy over the written actual/predicted pairs (None if there are no pairs)."""

    predictions: DataFrame
    accuracy_pct: float | None


def train_surcharges(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    solver: str = "newton",
    schema: str | None = SURCHARGE_EXPORT_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Run `train_and_save` on the trip files at `input_path`."""
    return train_and_save(
        read_trips(spark, input_path, schema, SURCHARGE_COLUMNS, multi_line),
        model_path,
        solver,
    )


def score_surcharges(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    model_path: str | None = None,
    schema: str | None = SURCHARGE_EXPORT_SCHEMA,
    multi_line: bool = False,
) -> ScoringResult:
    """Run `score_and_write` on the trip files at `input_path`, with a saved model or the fixed weights."""
    model = (
        FIXED_MODEL if model_path is None else SurchargeModel.load(spark, model_path)
    )
    return score_and_write(
        read_trips(spark, input_path, schema, SURCHARGE_COLUMNS, multi_line),
        model,
        output_folder,
    )


def train_and_save(
    trips: DataFrame, model_path: str, solver: str = "newton"
) -> DataFrame:
    """Fit one model per surcharge class, save the weights, and report per-class training loss and accuracy."""
    return _train(trips, require_new_path(trips.sparkSession, model_path), solver)


def score_and_write(
    trips: DataFrame, model: SurchargeModel, output_folder: str
) -> ScoringResult:
    """Score trips that have a timestamp, write actual/predicted pairs as text to a new folder, and compute accuracy."""
    keys = ["trip_id"] if "trip_id" in trips.columns else []
    predictions = model.predict(build_surcharge_features(trips)).select(
        *keys, "actual", "predicted", "is_correct"
    )
    accuracy_pct = write_prediction_text(predictions, output_folder)
    log.info(
        "Accuracy in percent over the pairs in %s: %s", output_folder, accuracy_pct
    )
    return ScoringResult(predictions, accuracy_pct)


def train_then_score(
    read_train: Callable[[], DataFrame],
    test: DataFrame,
    model_path: str,
    output_folder: str,
) -> DataFrame:
    """Score `test` with the model saved at `model_path`, and report per-class metrics.

    The training trips are read only if no complete model has been saved yet. The training loss is saved
    with the weights, so a restart can reproduce the report without the training data.
    """
    spark = test.sparkSession
    if not SurchargeModel.is_saved(spark, model_path):
        _train(read_train(), model_path, "newton")
    model = SurchargeModel.load(spark, model_path)
    weights = spark.read.schema(
        f"{TABLE_SCHEMAS['surcharge_weights']}, train_log_loss double"
    ).parquet(model_path)
    accuracy_pct = score_and_write(test, model, output_folder).accuracy_pct
    outcomes = count_class_outcomes(model, model.predict(build_labelled_examples(test)))
    return weights.join(outcomes, "class_index").withColumn(
        "accuracy_pct", lit(accuracy_pct).cast("double")
    )


def _train(trips: DataFrame, model_path: str, solver: str) -> DataFrame:
    spark = trips.sparkSession
    with training_set(build_labelled_examples(trips)) as training:
        model = SOLVERS[solver](training)
        report = build_class_report(model, training.examples)
        report = report.select(
            *WEIGHT_COLUMNS, "n_rows", "n_positive", "log_loss", "accuracy_pct"
        )
        rows = sorted(report.collect())
    model.save(spark, model_path, train_log_loss=[row.log_loss for row in rows])
    return create_local_df(spark, rows, report.schema.toDDL())
