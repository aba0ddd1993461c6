"""Tests for surcharge model prediction and persistence."""

import math

import pytest

from kerbside import ModelError, SurchargeModel
from kerbside.operators.surcharge_metrics import compute_roc_auc, build_class_report
from kerbside.operators.surcharge_model import (
    FIXED_MODEL,
    MODEL_SCHEMA,
    BinaryClassModel,
    build_constant_model,
)
from kerbside.sources.tables import create_local_df

EXAMPLES_SCHEMA = "lon double, lat double, time_in_hours double, surcharge double"


def test_predict_selects_largest_margin_and_breaks_ties_by_class_order(spark):
    cases = {
        (-73.95, 40.75, 12.0): 0.3,
        (-73.70, 41.00, 12.0): 0.0,
        (73.95, -41.02, 0.0): -0.3,
        (0.0, 0.0, 0.0): 0.3,
        (5000.0, 5000.0, 0.0): 0.0,
        (None, 40.75, 12.0): None,
    }
    predictions_df = FIXED_MODEL.predict(
        create_local_df(
            spark, [(*features, 0.3) for features in cases], EXAMPLES_SCHEMA
        )
    )
    assert [row.predicted for row in predictions_df.collect()] == list(cases.values())


def test_zero_weights_predict_positive_with_log_loss_ln_2(spark):
    examples_df = create_local_df(
        spark, [(1.0, 2.0, 3.0, 0.3), (3.0, 2.0, 0.0, -1.0)], EXAMPLES_SCHEMA
    )
    row = build_class_report(build_constant_model(0.3), examples_df).first()
    assert (row.true_pos, row.false_pos, row.error_rate, row.log_loss) == (
        1,
        1,
        0.5,
        pytest.approx(math.log(2)),
    )
    assert (row.g_intercept, row.g_lon, row.g_lat, row.g_hours) == (0, 1, 0, -1.5)


@pytest.mark.parametrize(
    "weight, auc", [(1.0, 0.875), (1e-9, 0.875), (-3.0, 0.125), (0.0, 0.5)]
)
def test_roc_auc_counts_ties_as_half_and_is_scale_invariant(spark, weight, auc):
    rows = [
        (0.0, 0.0, hours, amount)
        for hours, amount in [(1.0, 0.0), (2.0, 0.0), (2.0, 0.3), (3.0, 0.3)]
    ]
    model = SurchargeModel([BinaryClassModel(0, 0.3, 0.0, 0.0, weight)])
    assert (
        compute_roc_auc(model, create_local_df(spark, rows, EXAMPLES_SCHEMA))
        .first()
        .auc
        == auc
    )


def test_save_and_load_preserve_class_order_and_exact_weights(spark, tmp_path):
    model = SurchargeModel(
        [
            class_model._replace(intercept=0.1 + 0.2)
            for class_model in FIXED_MODEL.classes
        ]
    )
    model.save(spark, str(tmp_path / "model"))
    assert SurchargeModel.load(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize(
    "last, complaint",
    [
        ([], "lacks the class"),
        ([BinaryClassModel(2, -0.3, math.nan, 1.0, 1.0)], "not finite"),
        ([BinaryClassModel(2, -0.3, 1.0, None, 1.0)], "not finite"),
        ([BinaryClassModel(2, 0.3, 1.0, 1.0, 1.0)], "twice"),
    ],
)
def test_load_rejects_invalid_model(spark, tmp_path, last, complaint):
    create_local_df(
        spark, [*FIXED_MODEL.classes[:2], *last], MODEL_SCHEMA
    ).write.parquet(str(tmp_path / "model"))
    with pytest.raises(ModelError, match=complaint):
        SurchargeModel.load(spark, str(tmp_path / "model"))
