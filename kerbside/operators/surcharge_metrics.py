"""Evaluation metrics for surcharge models on labelled examples."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from kerbside.functions.logistic import log_loss
from kerbside.functions.numeric import nested_literal, percent, ratio, total
from kerbside.operators.selection import with_range_bucket
from kerbside.operators.surcharge_model import SurchargeModel

THRESHOLDS_PCT = range(5, 100, 5)
CALIBRATION_BINS = 10


def build_class_report(model: SurchargeModel, examples: DataFrame) -> DataFrame:
    """Return one row per class with its weights, mean log loss, summed gradient and binary confusion counts.

    Select only the columns you need; Spark prunes the unused aggregates.
    """
    predicted = col("is_predicted")
    actual = col("is_actual")
    error = col("probability") - actual.cast("double")
    aggs = {
        "n_rows": count("*"),
        "n_positive": count_if(actual),
        "true_pos": count_if(predicted & actual),
        "false_pos": count_if(predicted & ~actual),
        "true_neg": count_if(~predicted & ~actual),
        "false_neg": count_if(~predicted & actual),
        "g_intercept": F.sum(error),
        "g_lon": F.sum(error * col("lon")),
        "g_lat": F.sum(error * col("lat")),
        "g_hours": F.sum(error * col("time_in_hours")),
    }
    metrics_df = (
        model.by_class(examples)
        .groupBy("class_index")
        .agg(
            *(expr.alias(name) for name, expr in aggs.items()),
            avg(log_loss("margin", actual)).alias("log_loss"),
        )
    )
    return _join_class_metrics(model, metrics_df, *aggs).withColumns(
        {
            "accuracy_pct": percent(col("true_pos") + col("true_neg"), "n_rows"),
            "error_rate": ratio(col("false_pos") + col("false_neg"), "n_rows"),
        }
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count trips by actual and predicted surcharge. On the diagonal, the shares are recall and precision."""
    counts_df = predictions.groupBy("actual", "predicted").agg(
        count("*").alias("n_trips")
    )
    # Broadcast the totals instead of using a window: `predicted` has one value per class, but `actual` is unbounded.
    predicted_totals_df = counts_df.groupBy("predicted").agg(
        F.sum("n_trips").alias("n_predicted")
    )
    return counts_df.join(broadcast(predicted_totals_df), "predicted").select(
        *counts_df.columns,
        ratio("n_trips", F.sum("n_trips").over(Window.partitionBy("actual"))).alias(
            "share_of_actual"
        ),
        ratio("n_trips", "n_predicted").alias("share_of_predicted"),
    )


def count_class_outcomes(model: SurchargeModel, predictions: DataFrame) -> DataFrame:
    """Count the actual, predicted and correctly predicted trips for each class."""
    outcomes = []
    for class_model in model.classes:
        actual = col("actual") == class_model.class_value
        predicted = col("predicted") == class_model.class_value
        outcomes.append(
            struct(
                lit(class_model.class_index).cast("bigint").alias("class_index"),
                count_if(actual).alias("n_actual"),
                count_if(predicted).alias("n_predicted"),
                count_if(actual & predicted).alias("n_correct"),
            )
        )
    return predictions.agg(array(*outcomes).alias("classes")).select(inline("classes"))


def compute_accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute prediction accuracy per group, or overall if no keys are given."""
    counts_df = predictions.groupBy(*keys).agg(
        count("*").alias("n_trips"), count_if("is_correct").alias("n_correct")
    )
    return counts_df.withColumn("accuracy_pct", percent("n_correct", "n_trips"))


def compare_models(
    models: Mapping[str, SurchargeModel], baseline: str, examples: DataFrame
) -> DataFrame:
    """Compute each model's accuracy and count its improved and regressed predictions relative to `baseline`."""
    correct_by_model = {}
    for index, (name, model) in enumerate(models.items()):
        examples = model.predict(examples).withColumnRenamed(
            "is_correct", f"is_correct_{index}"
        )
        correct_by_model[name] = col(f"is_correct_{index}")
    results = [
        struct(
            lit(name).alias("model"),
            count("*").alias("n_rows"),
            count_if(is_correct).alias("n_correct"),
            percent(count_if(is_correct), count("*")).alias("accuracy_pct"),
            count_if(is_correct & ~correct_by_model[baseline]).alias("n_gained"),
            count_if(~is_correct & correct_by_model[baseline]).alias("n_lost"),
        )
        for name, is_correct in correct_by_model.items()
    ]
    return examples.agg(array(*results).alias("models")).select(inline("models"))


def compute_calibration_curve(
    model: SurchargeModel, examples: DataFrame, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per class and probability bin."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        model.by_class(examples)
        .groupBy("class_index", bin_index.alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg("probability").alias("mean_probability"),
            avg(col("is_actual").cast("int")).alias("observed_rate"),
        )
    )


def sweep_thresholds(
    model: SurchargeModel,
    examples: DataFrame,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Compute precision and recall per class at each inclusive probability threshold.

    Trips are pre-aggregated by the highest threshold they meet, so only the counts are exploded per threshold.
    """
    max_threshold = coalesce(
        *(
            when(col("probability") >= pct / 100, pct)
            for pct in sorted(thresholds_pct, reverse=True)
        ),
        lit(-1),
    )
    histogram_df = (
        model.by_class(examples)
        .groupBy("class_index", max_threshold.alias("reached"), "is_actual")
        .count()
    )
    predicted = col("reached") >= col("threshold_pct")
    actual = col("is_actual")
    counts_df = (
        _join_class_metrics(model, histogram_df)
        .withColumn(
            "threshold_pct", explode(nested_literal(list(thresholds_pct), "array<int>"))
        )
        .groupBy("class_index", "threshold_pct")
        .agg(
            total("count", predicted & actual).alias("true_pos"),
            total("count", predicted & ~actual).alias("false_pos"),
            total("count", ~predicted & actual).alias("false_neg"),
        )
    )
    tp = col("true_pos")
    return counts_df.withColumns(
        {
            "precision": ratio(tp, tp + col("false_pos")),
            "recall": ratio(tp, tp + col("false_neg")),
        }
    )


def compute_roc_auc(model: SurchargeModel, examples: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per class: the fraction of positive-negative pairs ranked correctly by margin.

    Ties count as half. Each positive outranks the negatives with lower margins, so a cumulative count
    avoids enumerating pairs. It is computed in parallel within ranges of distinct margins, then across the
    range totals. The margins are shuffled twice: to aggregate equal values, and to partition them by range.
    """
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    totals = [F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
    cum_negatives_in_range = F.sum(n_negative).over(
        Window.partitionBy("class_index", "range").orderBy("margin")
    )
    cum_negatives_across_ranges = F.sum(n_negative).over(
        Window.partitionBy("class_index").orderBy("range")
    )
    margin_counts_df = (
        model.by_class(examples)
        .groupBy("class_index", "margin")
        .agg(
            count_if("is_actual").alias("n_positive"),
            count_if(~col("is_actual")).alias("n_negative"),
        )
    )
    class_totals_df = (
        with_range_bucket(
            margin_counts_df,
            "margin",
            _estimate_margin_bounds(model, examples),
            "range",
        )
        .withColumn("wins", n_positive * (cum_negatives_in_range - n_negative / 2))
        .groupBy("class_index", "range")
        .agg(*totals)
        .withColumn(
            "wins",
            col("wins")
            + n_positive.cast("double") * (cum_negatives_across_ranges - n_negative),
        )
        .groupBy("class_index")
        .agg(*totals)
    )
    auc = ratio("wins", n_positive.cast("double") * n_negative).alias("auc")
    all_classes_df = _join_class_metrics(
        model, class_totals_df, "n_positive", "n_negative"
    )
    return all_classes_df.select(
        "class_index", "class_value", "n_positive", "n_negative", auc
    )


def _estimate_margin_bounds(model: SurchargeModel, examples: DataFrame) -> list[float]:
    """Estimate quantiles that split each class's margins into one range per shuffle partition.

    The bounds affect only load balancing, not the result.
    """
    n_ranges = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = [index / n_ranges for index in range(n_ranges)]
    quantiles_df = examples.agg(
        *(
            percentile_approx(clf.margin(), levels, 4 * n_ranges)
            for clf in model.classes
        )
    )
    return sorted(
        {
            bound
            for bounds in quantiles_df.first()
            for bound in bounds or ()
            if math.isfinite(bound)
        }
    )


def _join_class_metrics(
    model: SurchargeModel, metrics_df: DataFrame, *sum_cols: str
) -> DataFrame:
    """Left-join per-class metrics to the model table, filling `sum_cols` with zero when there are no examples."""
    joined_df = model.to_table(metrics_df.sparkSession).join(
        broadcast(metrics_df), "class_index", "left"
    )
    return joined_df.withColumns({name: coalesce(name, lit(0)) for name in sum_cols})
