"""Per-zone surcharge models with time of day as the only feature."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if

from kerbside.kernels.newton import grouped_loss, minimise
from kerbside.operators.surcharge_model import CLASS_VALUES


def fit_zone_models(
    zoned_examples: DataFrame,
    class_values: Sequence[float] = CLASS_VALUES,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit `intercept` and `w_hours` per zone and class by minimising the total log loss plus a ridge penalty.

    Time of day is the only feature and has at most 1,440 values, so trips are pre-aggregated by minute.
    Each zone can then be fitted from those counts in a single task, regardless of its trip volume.
    """
    positive_counts = array(
        *(count_if(col("surcharge") == value) for value in class_values)
    )
    minute_counts_df = zoned_examples.groupBy("zone_id", "time_in_hours").agg(
        count("*").alias("n_rows"), positive_counts.alias("n_positive")
    )
    n_classes = len(class_values)

    def fit_zone(minute_counts: pa.Table) -> pa.Table:
        n_rows = minute_counts["n_rows"].to_numpy()
        n_positive = np.array(minute_counts["n_positive"].to_pylist()).T
        features = np.column_stack(
            [np.ones(len(n_rows)), minute_counts["time_in_hours"].to_numpy()]
        )
        loss_fn = partial(grouped_loss, features, n_rows, n_positive)
        result = minimise(loss_fn, np.zeros((n_classes, 2)), penalty * np.eye(2))
        return pa.table(
            {
                "zone_id": pa.repeat(minute_counts["zone_id"][0], n_classes),
                "class_index": np.arange(n_classes),
                "class_value": np.array(class_values, dtype=float),
                "n_rows": np.full(n_classes, n_rows.sum()),
                "n_positive": n_positive.sum(axis=1),
                "intercept": result.weights[:, 0],
                "w_hours": result.weights[:, 1],
                "objective": result.objective,
            }
        )

    return minute_counts_df.groupBy("zone_id").applyInArrow(
        fit_zone,
        "zone_id bigint, class_index bigint, class_value double, n_rows bigint, n_positive bigint,"
        " intercept double, w_hours double, objective double",
    )
