"""Surcharge model training.

With so few features the full Hessian takes only a few aggregates, so the default solver is Newton's
method. It usually converges in under ten passes, each shared by all classes and penalties.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, desc, lit, row_number

from kerbside.functions.logistic import one_vs_rest_label
from kerbside.functions.numeric import ratio
from kerbside.kernels.newton import OptimisationResult, minimise
from kerbside.operators.surcharge_model import (
    CLASS_VALUES,
    MODEL_SCHEMA,
    BinaryClassModel,
    SurchargeModel,
)
from kerbside.operators.training_set import FEATURES, TrainingSet, training_set
from kerbside.sources.tables import create_local_df

# Default initial weights, learning rate and number of steps for gradient descent.
GD_INITIAL_MODEL = BinaryClassModel(
    class_index=0, class_value=0.3, intercept=3.0, w_lon=0.02, w_lat=0.02, w_hours=0.02
)
GD_LEARNING_RATE = 0.0001
GD_NUM_STEPS = 10

_WARM_START_TASKS = 8
# Keeps the warm-start weights bounded when a rare class is missing from the sample.
_WARM_START_PENALTY = 1e-8


def fit_by_newton(
    training: TrainingSet,
    class_values: Sequence[float] = CLASS_VALUES,
    guess_rows: int | None = None,
) -> SurchargeModel:
    """Fit an unregularised one-vs-rest model on all rows using Newton's method.

    The solver starts from zero, or warm-starts from a fit on a sample of about `guess_rows` rows.
    On large datasets a warm start saves most of the full passes and reaches the same optimum.
    """
    return _build_model(
        class_values,
        _optimise_weights(
            training, class_values, np.zeros(len(class_values)), guess_rows
        ).weights,
    )


def fit_and_evaluate(
    train_df: DataFrame,
    test_df: DataFrame,
    penalties: Sequence[float] = (0.0,),
    with_intercept: bool = False,
    class_values: Sequence[float] = CLASS_VALUES,
    guess_rows: int | None = None,
) -> DataFrame:
    """Fit a model for each class and penalty, and evaluate them all in one pass over `test_df`.

    The minimised `objective` is the mean training loss plus penalty / 2 times the squared L2 norm of the weights.
    `is_best` marks the lowest `test_log_loss` per class, breaking ties in favour of the larger penalty.
    See `fit_by_newton` for `guess_rows`.
    """
    indexes, reg_params = zip(*product(range(len(class_values)), penalties))
    targets = [class_values[index] for index in indexes]
    with training_set(train_df, with_intercept) as training:
        result = _optimise_weights(training, targets, np.array(reg_params), guess_rows)
    with training_set(test_df, with_intercept, may_be_empty=True) as test_set:
        test_loss = test_set.loss(targets, result.weights).value

    models = [
        BinaryClassModel(index, class_values[index], *weights)
        for index, weights in zip(indexes, result.weights)
    ]
    metrics = zip(reg_params, result.objective / training.n_rows, test_loss)
    fits_df = create_local_df(
        train_df.sparkSession,
        (model + model_metrics for model, model_metrics in zip(models, metrics)),
        f"{MODEL_SCHEMA}, penalty double, objective double, test_log_loss double",
    )
    rank_window = Window.partitionBy("class_index").orderBy(
        "test_log_loss", desc("penalty")
    )
    return (
        fits_df.withColumn("n_train", lit(training.n_rows).cast("bigint"))
        .withColumn("n_test", lit(test_set.n_rows).cast("bigint"))
        .withColumn("test_log_loss", ratio("test_log_loss", "n_test"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def fit_by_lbfgs(
    training: TrainingSet,
    class_values: Sequence[float] = CLASS_VALUES,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
    penalty: float = 0.0,
) -> SurchargeModel:
    """Fit a model without an intercept using MLlib's L-BFGS, one class at a time.

    See `fit_and_evaluate` for `penalty`. Unlike the Newton solver, MLlib assigns zero weight to
    constant features.
    """
    estimator = LogisticRegression(
        family="binomial",
        fitIntercept=False,
        standardization=False,
        regParam=penalty,
        maxIter=max_iterations,
        tol=tolerance,
    )
    features = array_to_vector(array(*FEATURES)).alias("features")
    models = [
        estimator.fit(
            training.examples.select(
                one_vs_rest_label("surcharge", value).alias("label"), features
            )
        )
        for value in class_values
    ]
    return _build_model(
        class_values, np.array([model.coefficients.toArray() for model in models])
    )


def run_gradient_descent(
    examples: DataFrame,
    initial_model: BinaryClassModel = GD_INITIAL_MODEL,
    rate: float = GD_LEARNING_RATE,
    steps: int = GD_NUM_STEPS,
) -> list[tuple[BinaryClassModel, float]]:
    """Run full-batch gradient descent for one class. Return the model and mean loss initially and after each step."""
    history = []
    weights = np.array([initial_model.weights])
    with training_set(examples, with_intercept=True) as training:
        for _ in range(steps + 1):
            loss = training.loss([initial_model.class_value], weights)
            model = BinaryClassModel(
                initial_model.class_index,
                initial_model.class_value,
                *weights[0].tolist(),
            )
            history.append((model, float(loss.value[0]) / training.n_rows))
            weights = weights - rate * loss.gradient / training.n_rows
    return history


def _optimise_weights(
    training: TrainingSet,
    targets: Sequence[float],
    penalties: np.ndarray,
    guess_rows: int | None,
) -> OptimisationResult:
    """Optimise the weights on the full training set for each pair of class value and penalty."""
    warm_start = None
    if guess_rows:
        sample_df = training.examples.sample(
            min(guess_rows / training.n_rows, 1.0), seed=0
        ).repartition(_WARM_START_TASKS)
        with training_set(
            sample_df, training.with_intercept, may_be_empty=True
        ) as sample_set:
            warm_start = _optimise_weights(
                sample_set, targets, penalties + _WARM_START_PENALTY, None
            ).weights
    penalty_matrices = (
        training.n_rows * penalties[:, None, None] * np.eye(training.n_weights)
    )
    return minimise(
        partial(training.loss, targets),
        np.zeros((len(targets), training.n_weights)),
        penalty_matrices,
        warm_start,
    )


def _build_model(class_values: Sequence[float], weights: np.ndarray) -> SurchargeModel:
    rows = enumerate(zip(class_values, weights.tolist()))
    return SurchargeModel(
        [BinaryClassModel(index, value, *row) for index, (value, row) in rows]
    )
