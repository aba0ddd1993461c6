"""Tests that fitted weights are near-optimal and that reported metrics are consistent with them."""

from functools import partial

import numpy as np
import pytest

from kerbside import InputError, SurchargeModel
from kerbside.jobs import surcharge as jobs
from kerbside.operators.surcharge_fit import (
    run_gradient_descent,
    fit_by_lbfgs,
    fit_by_newton,
)
from kerbside.operators.surcharge_model import CLASS_VALUES, BinaryClassModel
from kerbside.operators.training_set import TrainingSet, training_set
from kerbside.plans import surcharge
from kerbside.plans.inputs import stored_zones, training_examples
from kerbside.sources.tables import create_local_df
from tests.support import brute_force, made_up
from tests.support.brute_force import assert_near_optimal, load_labelled_rows, mean_loss
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped

EXAMPLES_SCHEMA = "lon double, lat double, time_in_hours double, surcharge double"


def get_weights(row):
    return np.array([row.w_lon, row.w_lat, row.w_hours])


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def expected_holdout_loss(features, is_positive, weights):
    return (
        pytest.approx(mean_loss(features, is_positive, weights))
        if len(features)
        else None
    )


@pytest.mark.parametrize("guess_rows", [None, 25], ids=["from zero", "from a sample"])
def test_training_saves_near_optimal_weights(
    spark, data_dir, tmp_path, monkeypatch, guess_rows
):
    monkeypatch.setitem(
        jobs.SOLVERS, "newton", partial(fit_by_newton, guess_rows=guess_rows)
    )
    model_path = str(tmp_path / "model")
    rows = sorted(
        jobs.train_surcharges(
            spark, f"{data_dir}/surcharge_train.parquet", model_path
        ).collect()
    )
    assert [row[:2] for row in rows] == list(enumerate(CLASS_VALUES))
    assert [row[:5] for row in rows] == [
        class_model[:5]
        for class_model in SurchargeModel.load(spark, model_path).classes
    ]
    features, labels = load_labelled_rows(data_dir, "surcharge_train")
    for row in rows:
        is_positive = labels == row.class_value
        assert_near_optimal(row.log_loss, features, is_positive, get_weights(row))
        assert (row.n_rows, row.n_positive) == (len(labels), is_positive.sum())
        assert row.accuracy_pct == pytest.approx(
            100 * np.mean((features @ get_weights(row) >= 0) == is_positive)
        )


def test_lbfgs_reaches_optimum_on_non_constant_features(spark, data_dir):
    features, labels = load_labelled_rows(data_dir, "surcharge_train")
    (row,) = surcharge.surcharge_lbfgs_fit(spark, data_dir).collect()
    has_variance = np.ptp(features, axis=0) > 0
    assert not get_weights(row)[~has_variance].any()
    assert_near_optimal(
        row.log_loss,
        features[:, has_variance],
        labels == 0.3,
        get_weights(row)[has_variance],
    )


def test_lbfgs_regularises_unscaled_weights(spark, odd_dir):
    features, labels = load_labelled_rows(odd_dir, "surcharge_train")
    with training_set(training_examples(spark, odd_dir)) as train_set:
        (fitted,) = fit_by_lbfgs(train_set, [-0.3], penalty=50.0).classes
    min_loss = brute_force.compute_min_loss(features, labels == -0.3, 50.0)
    assert (
        mean_loss(features, labels == -0.3, fitted.weights[:3], 50.0)
        <= 1.001 * min_loss
    )


def test_fit_with_intercept(spark, data_dir):
    (x_train, y_train), (x_test, y_test) = (
        load_labelled_rows(data_dir, f"surcharge_{split}")
        for split in ("train", "test")
    )
    rows = sorted(surcharge.surcharge_intercept_fit(spark, data_dir).collect())
    assert [(row.class_value, row.n_train, row.n_test) for row in rows] == [
        (class_value, len(x_train), len(x_test)) for class_value in CLASS_VALUES
    ]
    for row in rows:
        weights = np.append(get_weights(row), row.intercept)
        assert_near_optimal(
            row.train_log_loss,
            add_intercept_column(x_train),
            y_train == row.class_value,
            weights,
        )
        assert row.test_log_loss == expected_holdout_loss(
            add_intercept_column(x_test), y_test == row.class_value, weights
        )


def test_penalty_sweep(spark, data_dir):
    (x_train, y_train), (x_test, y_test) = (
        load_labelled_rows(data_dir, f"surcharge_{split}")
        for split in ("train", "test")
    )
    rows = sorted(surcharge.surcharge_penalty_sweep(spark, data_dir).collect())
    for class_value in CLASS_VALUES:
        fits = [row for row in rows if row.class_value == class_value]
        assert [row.penalty for row in fits] == [0, 0.0001, 0.001, 0.01]
        assert [row for row in fits if row.is_best] == [
            min(reversed(fits), key=lambda row: row.test_log_loss or 0)
        ]
        for row in fits:
            assert_near_optimal(
                row.objective,
                x_train,
                y_train == class_value,
                get_weights(row),
                row.penalty,
            )
            assert row.test_log_loss == expected_holdout_loss(
                x_test, y_test == class_value, get_weights(row)
            )


def test_zone_models_are_fitted_independently(spark, data_dir):
    (features, labels), zones = load_labelled_rows(
        data_dir, "surcharge_train"
    ), stored_zones(spark, data_dir)
    zone_ids = zones.ids[
        brute_force.pairwise_distances(features[:, [1, 0]], zones.centres).argmin(
            axis=1
        )
    ]
    rows = sorted(surcharge.surcharge_zone_models(spark, data_dir).collect())
    expected_keys = [
        (zone_id, *class_key)
        for zone_id in np.unique(zone_ids)
        for class_key in enumerate(CLASS_VALUES)
    ]
    assert [row[:3] for row in rows] == expected_keys
    for row in rows:
        hours = features[zone_ids == row.zone_id, 2]
        is_positive = labels[zone_ids == row.zone_id] == row.class_value
        assert (row.n_rows, row.n_positive) == (len(hours), is_positive.sum())
        weights = [row.w_hours, row.intercept]
        assert_near_optimal(
            row.objective / row.n_rows,
            add_intercept_column(hours),
            is_positive,
            weights,
            1 / row.n_rows,
        )


def test_scoring_is_consistent_with_saved_weights(spark, data_dir, tmp_path):
    (x_train, y_train), (x_test, y_test) = (
        load_labelled_rows(data_dir, f"surcharge_{split}")
        for split in ("train", "test")
    )
    rows = sorted(
        surcharge.surcharge_train_then_score(
            spark, data_dir, str(tmp_path / "predictions")
        ).collect()
    )
    y_pred = np.take(
        CLASS_VALUES, np.argmax([x_test @ get_weights(row) for row in rows], axis=0)
    )
    for row in rows:
        assert_near_optimal(
            row.train_log_loss, x_train, y_train == row.class_value, get_weights(row)
        )
        true_mask = y_test == row.class_value
        pred_mask = y_pred == row.class_value
        assert (row.n_actual, row.n_predicted, row.n_correct) == (
            true_mask.sum(),
            pred_mask.sum(),
            (true_mask & pred_mask).sum(),
        )
        assert row.accuracy_pct == (
            pytest.approx(100 * np.mean(y_test == y_pred)) if len(y_test) else None
        )
    lines = [
        row.value for row in spark.read.text(str(tmp_path / "predictions")).collect()
    ]
    assert sorted(lines) == sorted(
        str(pair) for pair in np.column_stack([y_test, y_pred]).tolist()
    )


def test_restart_scores_from_saved_model_without_training_data(
    spark, odd_dir, tmp_path
):
    run = partial(
        surcharge.surcharge_train_then_score, spark, model_path=str(tmp_path / "model")
    )
    first_run_rows = run(odd_dir).collect()
    test_dir = made_up.write_tables(
        tmp_path / "data",
        {"surcharge_test": made_up.make_edge_case_tables()["surcharge_test"]},
    )
    assert sorted(run(test_dir).collect()) == sorted(first_run_rows)


def test_recovers_from_crash_during_model_save(spark, odd_dir, tmp_path):
    run = partial(
        surcharge.surcharge_train_then_score,
        spark,
        odd_dir,
        model_path=str(tmp_path / "model"),
    )
    (tmp_path / "model" / "_temporary").mkdir(parents=True)
    with stopped("before"):
        run()
    assert_same_rows(run(), run(model_path=None).collect())


def test_outlier_coordinates_do_not_cause_premature_convergence(spark, sample_dir):
    features, labels = load_labelled_rows(sample_dir, "surcharge_train")
    outlier_df = create_local_df(spark, [(1e9, 1e9, 12.0, 0.0)], EXAMPLES_SCHEMA)
    with training_set(
        training_examples(spark, sample_dir)
        .select(*outlier_df.columns)
        .union(outlier_df)
    ) as train_set:
        (fitted,) = fit_by_newton(train_set, [0.0]).classes
    assert mean_loss(
        features, labels == 0, fitted.weights[:3]
    ) < 1.001 * brute_force.compute_min_loss(features, labels == 0)


def test_gradient_and_hessian_match_finite_differences(spark, odd_dir):
    train_set = TrainingSet(training_examples(spark, odd_dir), with_intercept=True)
    weights = np.array([0.001, 0.002, -0.03, 0.5])
    perturbations = 1e-7 * np.eye(4)
    loss, loss_plus, loss_minus = (
        train_set.loss([0.3] * 4, weights + sign * perturbations) for sign in (0, 1, -1)
    )
    np.testing.assert_allclose(
        (loss_plus.value - loss_minus.value) / 2e-7, loss.gradient[0], rtol=1e-5
    )
    np.testing.assert_allclose(
        (loss_plus.gradient - loss_minus.gradient) / 2e-7, loss.hessian[0], rtol=1e-5
    )


def test_gradient_descent_updates_weights_simultaneously(spark):
    df = create_local_df(
        spark, [(1.0, 2.0, 3.0, 0.3), (3.0, 2.0, 0.0, 0.0)], EXAMPLES_SCHEMA
    )
    (_, initial_loss), (updated, loss) = run_gradient_descent(
        df, BinaryClassModel(0, 0.3, 0.0, 0.0, 0.0), rate=0.1, steps=1
    )
    assert updated.weights == pytest.approx((-0.05, 0, 0.075, 0))
    assert loss < initial_loss == pytest.approx(np.log(2))


def test_training_without_valid_rows_raises_input_error(spark):
    with pytest.raises(InputError, match="no usable row"):
        run_gradient_descent(create_local_df(spark, [], EXAMPLES_SCHEMA))
