"""Evaluation metrics for the demand model.

Test trips are pre-aggregated into cells (see `aggregate_demand`), because trips with the same zone,
slot and day all get the same prediction. Trips are scanned once, regardless of how many smoothing
values or periods are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from kerbside.functions.clock import day_number, week_start, weekday_name
from kerbside.functions.numeric import percent, ratio, total
from kerbside.operators.demand_model import (
    ALPHA,
    ALPHAS,
    TIME_KEYS,
    TOP_ZONES,
    DemandModel,
    aggregate_demand,
)
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.scratch import checkpointed
from kerbside.sources.tables import create_local_df


def accuracy_by_alpha(
    model: DemandModel, test_cells: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Compute accuracy per smoothing value: the share of test trips that started in the predicted zone."""
    joined = model.predictions(alphas).join(test_cells, TIME_KEYS, "left")
    return joined.groupBy("alpha").agg(
        F.max("n_total").alias("n_train"), *_hit_counts()
    )


def top_three_accuracy(
    model: DemandModel, test_cells: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Compute top-1 and top-3 accuracy for each slot and weekday."""
    ranks = model.scores([alpha]).select(*TIME_KEYS, "zone_id", "zone_rank")
    counts = (
        test_cells.join(ranks, [*TIME_KEYS, "zone_id"])
        .groupBy("time_slot", weekday_name("day_no").alias("weekday"))
        .agg(
            total("n_trips").alias("n_test"),
            total("n_trips", col("zone_rank") == 1).alias("n_first"),
            total("n_trips", col("zone_rank") <= TOP_ZONES).alias("n_top_three"),
        )
    )
    return counts.withColumns(
        {
            "first_pct": percent("n_first", "n_test"),
            "top_three_pct": percent("n_top_three", "n_test"),
        }
    )


def zone_precision_recall(
    model: DemandModel, test_cells: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Compute precision and recall per zone, with actual, predicted and true positive trip counts."""
    joined = test_cells.join(model.predictions([alpha]), TIME_KEYS)
    stacked = joined.selectExpr(
        "stack(2, zone_id, n_trips, 0L, 0L, predicted, 0L, n_trips, if(zone_id = predicted, n_trips, 0L))"
        " AS (zone_id, n_actual, n_predicted, n_hits)"
    )
    count_cols = ("n_actual", "n_predicted", "n_hits")
    zone_counts = stacked.groupBy("zone_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return model.zones.with_empty_zones(zone_counts, *count_cols).withColumns(
        {
            "precision": ratio("n_hits", "n_predicted"),
            "recall": ratio("n_hits", "n_actual"),
        }
    )


def compare_with_baselines(
    train_cells: DataFrame, test_cells: DataFrame, zones: ZoneMap, alpha: float = ALPHA
) -> DataFrame:
    """Compare the model ('smoothed') with busiest-zone baselines: global ('overall') and per slot and day ('joint')."""
    train_cells = checkpointed(train_cells)
    scores = DemandModel.from_cells(train_cells, zones).scores([alpha])
    zone_metrics = scores.join(
        train_cells.withColumnRenamed("n_trips", "n_joint"),
        [*TIME_KEYS, "zone_id"],
        "left",
    )

    def argmax_zone(metric_col: str) -> Column:
        return min_by(
            "zone_id",
            when(col(metric_col).isNotNull(), struct(-col(metric_col), "zone_id")),
        )

    wide_predictions = zone_metrics.groupBy(*TIME_KEYS).agg(
        argmax_zone("score").alias("smoothed"),
        argmax_zone("n_trips").alias("overall"),
        coalesce(argmax_zone("n_joint"), argmax_zone("n_trips")).alias("joint"),
    )
    predictions = wide_predictions.unpivot(TIME_KEYS, None, "model", "predicted")
    return (
        predictions.join(test_cells, TIME_KEYS, "left")
        .groupBy("model")
        .agg(*_hit_counts())
    )


def cross_validate(
    pickups: DataFrame, zones: ZoneMap, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Cross-validate with one fold per calendar week, and flag the best smoothing value.

    Each fold's training counts are the totals minus the held-out week, so trips are aggregated only once.
    """
    cells, weekly_models = _fit_models_by_period(
        pickups, zones, week_start("pickup_ts")
    )
    predictions = (
        weekly_models.of_other_periods().predictions(alphas).filter(col("n_total") > 0)
    )
    joined = predictions.join(cells, ["period", *TIME_KEYS])
    metrics_by_alpha = {
        row.alpha: row[1:]
        for row in joined.groupBy("alpha").agg(*_hit_counts()).collect()
    }
    rows = [
        (float(alpha), *metrics_by_alpha.get(alpha, (0, 0, None)))
        for alpha in sorted(alphas)
    ]
    best_row = max(rows, key=lambda row: row[2])
    return create_local_df(
        pickups.sparkSession,
        ((*row, row is best_row) for row in rows),
        "alpha double, n_test bigint, n_hits bigint, accuracy_pct double, is_best boolean",
    )


def rolling_backtest(
    pickups: DataFrame, zones: ZoneMap, alpha: float = ALPHA
) -> DataFrame:
    """Evaluate each date with a model trained on all earlier dates, using cumulative daily counts."""
    cells, daily_models = _fit_models_by_period(
        pickups, zones, col("pickup_ts").cast("date")
    )
    predictions = (
        daily_models.of_earlier_periods()
        .predictions([alpha])
        .filter(col("n_total") > 0)
    )
    joined = predictions.filter(col("day_no") == day_number("period")).join(
        cells, ["period", *TIME_KEYS]
    )
    return joined.groupBy(col("period").alias("pickup_date")).agg(
        F.max("n_total").alias("n_train"), *_hit_counts()
    )


def _fit_models_by_period(
    pickups: DataFrame, zones: ZoneMap, period: Column
) -> tuple[DataFrame, DemandModel]:
    """Return demand aggregated by `period`, and a separate model fitted to each period's trips."""
    cells = checkpointed(aggregate_demand(pickups, zones, period.alias("period")))
    return cells, DemandModel.from_cells(
        cells, zones, cells.select("period").distinct()
    )


def _hit_counts() -> list[Column]:
    """Build accuracy aggregates for test cells joined to their `predicted` zone."""
    n_test = total("n_trips")
    n_hits = total("n_trips", col("zone_id") == col("predicted"))
    return [
        n_test.alias("n_test"),
        n_hits.alias("n_hits"),
        percent(n_hits, n_test).alias("accuracy_pct"),
    ]
