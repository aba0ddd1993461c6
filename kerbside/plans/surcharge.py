"""Training, scoring and evaluation queries for surcharge models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kerbside.jobs.surcharge import score_and_write, train_then_score
from kerbside.operators import surcharge_metrics as metrics
from kerbside.operators.features import build_surcharge_features, with_slot_and_day
from kerbside.operators.surcharge_by_zone import fit_zone_models
from kerbside.operators.surcharge_fit import (
    run_gradient_descent,
    fit_and_evaluate,
    fit_by_lbfgs,
)
from kerbside.operators.surcharge_model import (
    CLASS_VALUES,
    FIXED_MODEL,
    MODEL_SCHEMA,
    build_constant_model,
)
from kerbside.operators.training_set import training_set
from kerbside.plans.inputs import (
    held_out_examples,
    load_surcharge_model,
    stored_zones,
    training_examples,
)
from kerbside.sources.prediction_text import read_prediction_text
from kerbside.sources.scratch import new_scratch_path, resolve_output_path
from kerbside.sources.tables import create_local_df, read_table

PENALTIES = (0.0, 0.0001, 0.001, 0.01)
OTHER_CLASS = -1.0

_CLASS = ("class_index", "class_value")
_WEIGHTS = ("w_lon", "w_lat", "w_hours")


def surcharge_train_then_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the model, reload it to score the test set, and return per-class metrics.

    Predictions are written to `output` as text. Training is skipped if a model already exists at `model_path`.
    """
    model_path = model_path or new_scratch_path(spark, "surcharge-model")
    read_train = partial(read_table, spark, data_dir, "surcharge_train")
    test = read_table(spark, data_dir, "surcharge_test")
    return train_then_score(
        read_train,
        test,
        model_path,
        resolve_output_path(spark, output, "surcharge-pairs"),
    )


def surcharge_lbfgs_fit(
    spark: SparkSession, data_dir: str, class_value: float = CLASS_VALUES[0]
) -> DataFrame:
    """Fit a binary classifier with MLlib's L-BFGS and return its weights, training loss and error rate."""
    examples = training_examples(spark, data_dir)
    with training_set(examples) as train_set:
        model = fit_by_lbfgs(train_set, [class_value])
    return metrics.build_class_report(model, examples).select(
        "class_value", *_WEIGHTS, "n_rows", "log_loss", "error_rate"
    )


def surcharge_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and cost history of the 0.3 surcharge classifier over ten gradient descent steps."""
    rows = [
        (step, *model, cost)
        for step, (model, cost) in enumerate(
            run_gradient_descent(training_examples(spark, data_dir))
        )
    ]
    history = create_local_df(spark, rows, f"round_no int, {MODEL_SCHEMA}, cost double")
    return history.select("round_no", "intercept", *_WEIGHTS, "cost")


def surcharge_intercept_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three one-vs-rest classifiers with an intercept and report their training and test loss."""
    results = fit_and_evaluate(
        training_examples(spark, data_dir),
        held_out_examples(spark, data_dir),
        with_intercept=True,
    )
    train_loss = col("objective").alias("train_log_loss")
    return results.select(
        *_CLASS,
        "intercept",
        *_WEIGHTS,
        "n_train",
        "n_test",
        train_loss,
        "test_log_loss",
    )


def surcharge_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifiers at four regularisation strengths and flag the lowest test loss for each class."""
    results = fit_and_evaluate(
        training_examples(spark, data_dir),
        held_out_examples(spark, data_dir),
        PENALTIES,
    )
    return results.select(
        "class_index",
        "penalty",
        "class_value",
        *_WEIGHTS,
        "objective",
        "test_log_loss",
        "is_best",
    )


def surcharge_zone_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time-of-day models for each stored zone to capture local patterns that a city-wide model misses."""
    return fit_zone_models(
        stored_zones(spark, data_dir).label(training_examples(spark, data_dir))
    )


def surcharge_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's mean log loss per class on the training and test sets."""
    model = load_surcharge_model(spark, data_dir)
    train_report, test_report = (
        metrics.build_class_report(model, loader(spark, data_dir)).withColumn(
            "dataset", lit(name)
        )
        for name, loader in (("train", training_examples), ("test", held_out_examples))
    )
    return train_report.union(test_report).select(
        "dataset", *_CLASS, "n_rows", "log_loss"
    )


def surcharge_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summed loss gradient at the stored weights to check convergence."""
    report = metrics.build_class_report(
        load_surcharge_model(spark, data_dir), training_examples(spark, data_dir)
    )
    return report.select(*_CLASS, "n_rows", "g_intercept", "g_lon", "g_lat", "g_hours")


def surcharge_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's confusion matrix counts, accuracy and error rate on the training set."""
    report = metrics.build_class_report(
        load_surcharge_model(spark, data_dir), training_examples(spark, data_dir)
    )
    return report.select(
        *_CLASS,
        "true_pos",
        "false_pos",
        "true_neg",
        "false_neg",
        "accuracy_pct",
        "error_rate",
    )


def surcharge_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored classifier's probability and binary prediction for test trips with a pickup time."""
    features = build_surcharge_features(read_table(spark, data_dir, "surcharge_test"))
    predictions = load_surcharge_model(spark, data_dir).by_class(features)
    return predictions.select(
        "trip_id", *_CLASS, "probability", "is_predicted", "is_actual"
    )


def surcharge_binary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (actual, predicted) surcharge pair for each stored classifier and training trip.

    -1 denotes the negative class, so a true negative is the pair (-1, -1).
    """
    predictions = load_surcharge_model(spark, data_dir).by_class(
        training_examples(spark, data_dir)
    )
    actual = when(col("is_predicted") | col("is_actual"), col("surcharge")).otherwise(
        OTHER_CLASS
    )
    predicted = when(col("is_predicted"), col("class_value")).otherwise(OTHER_CLASS)
    return predictions.select(
        "trip_id", "class_index", actual.alias("actual"), predicted.alias("predicted")
    )


def surcharge_text_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored model's test predictions as text and read back the (actual, predicted) pairs."""
    output = resolve_output_path(spark, output, "surcharge-pairs")
    score_and_write(
        read_table(spark, data_dir, "surcharge_test"),
        load_surcharge_model(spark, data_dir),
        output,
    )
    return read_prediction_text(spark, output)


def surcharge_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the test set, with precision and recall on the diagonal."""
    return metrics.compute_confusion_matrix(
        load_surcharge_model(spark, data_dir).predict(
            held_out_examples(spark, data_dir)
        )
    )


def surcharge_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test trips whose billed surcharge equals the stored model's prediction."""
    predictions = load_surcharge_model(spark, data_dir).predict(
        held_out_examples(spark, data_dir)
    )
    return predictions.filter("is_correct").select(
        "trip_id", "surcharge", "probability"
    )


def surcharge_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test trips whose billed surcharge differs from the stored model's prediction."""
    model = load_surcharge_model(spark, data_dir)
    misclassified = model.predict(held_out_examples(spark, data_dir)).filter(
        ~col("is_correct")
    )
    is_known_class = col("actual").isin(model.class_values).alias("is_known_class")
    return misclassified.select(
        "trip_id", "actual", "predicted", "probability", is_known_class
    )


def surcharge_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's ROC AUC on the test set."""
    return metrics.compute_roc_auc(
        load_surcharge_model(spark, data_dir), held_out_examples(spark, data_dir)
    )


def surcharge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's precision and recall at thresholds from 5% to 95%."""
    return metrics.sweep_thresholds(
        load_surcharge_model(spark, data_dir), held_out_examples(spark, data_dir)
    )


def surcharge_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's calibration curve: predicted probability against observed frequency."""
    return metrics.compute_calibration_curve(
        load_surcharge_model(spark, data_dir), held_out_examples(spark, data_dir)
    )


def surcharge_accuracy_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's test accuracy by zone and time slot."""
    zoned_examples = stored_zones(spark, data_dir).label(
        with_slot_and_day(held_out_examples(spark, data_dir))
    )
    return metrics.compute_accuracy(
        load_surcharge_model(spark, data_dir).predict(zoned_examples),
        "zone_id",
        "time_slot",
    )


def surcharge_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of the stored model, the fixed-weight model and a constant 0.3 baseline."""
    models = {
        "stored": load_surcharge_model(spark, data_dir),
        "fixed": FIXED_MODEL,
        "constant": build_constant_model(CLASS_VALUES[0]),
    }
    return metrics.compare_models(models, "stored", held_out_examples(spark, data_dir))
