"""DuckDB SQL reference implementations of the queries in `surcharge`."""

from kerbside.operators.surcharge_model import FIXED_MODEL, WEIGHT_COLUMNS
from kerbside.plans.common_sql import (
    examples,
    margins_cte,
    build_query,
    nearest_zone_cte,
)

_LOG_LOSS_SQL = "greatest(z, 0) - y::INT * z + ln(1 + exp(-abs(z)))"
_TRAIN_CTES = (
    f"{examples('train', 'surcharge_train')},\n{margins_cte('trained', 'train')}"
)
_TEST_CTES = f"{examples('test', 'surcharge_test')},\n{margins_cte('tested', 'test')}"

FIXED_WEIGHTS_CTE = "fixed_weights({}) AS (VALUES {})".format(
    ", ".join(WEIGHT_COLUMNS),
    ", ".join(
        "({}, {}e0, {}e0, {}e0, {}e0)".format(*classifier)
        for classifier in FIXED_MODEL.classes
    ),
)


def _gradient_descent_step(i: int) -> str:
    return f"""step_{i} AS MATERIALIZED (
    SELECT {i} AS round_no, intercept, w_lon, w_lat, w_hours, avg({_LOG_LOSS_SQL}) AS cost, avg(error) AS g,
           avg(error * lon) AS g_lon, avg(error * lat) AS g_lat, avg(error * time_in_hours) AS g_hours
    FROM (SELECT *, intercept + w_lon * lon + w_lat * lat + w_hours * time_in_hours AS z, surcharge = 3e-1 AS y,
                 1 / (1 + exp(-z)) - y::INT AS error
          FROM train, weights_{i})
    GROUP BY ALL),
weights_{i + 1} AS (
    SELECT intercept - 1e-4 * g AS intercept, w_lon - 1e-4 * g_lon AS w_lon, w_lat - 1e-4 * g_lat AS w_lat,
           w_hours - 1e-4 * g_hours AS w_hours
    FROM step_{i})"""


DESCENT_HISTORY = build_query(
    examples("train", "surcharge_train"),
    "weights_0 AS (SELECT 3e0 AS intercept, 2e-2 AS w_lon, 2e-2 AS w_lat, 2e-2 AS w_hours)",
    *map(_gradient_descent_step, range(11)),
    " UNION ALL ".join(
        f"SELECT round_no, intercept, w_lon, w_lat, w_hours, cost FROM step_{i}"
        for i in range(11)
    ),
)

LOSS_BY_DATASET = build_query(
    _TRAIN_CTES,
    _TEST_CTES,
    " UNION ALL ".join(
        f"""SELECT '{dataset}' AS dataset, class_index, class_value, count(z) AS n_rows, avg({_LOG_LOSS_SQL}) AS log_loss
        FROM surcharge_weights LEFT JOIN {dataset}ed USING (class_index, class_value) GROUP BY ALL"""
        for dataset in ("train", "test")
    ),
)

SUMMED_GRADIENT = build_query(
    _TRAIN_CTES,
    """SELECT class_index, class_value, count(z) AS n_rows, coalesce(sum(p - y::INT), 0) AS g_intercept,
       coalesce(sum((p - y::INT) * lon), 0) AS g_lon, coalesce(sum((p - y::INT) * lat), 0) AS g_lat,
       coalesce(sum((p - y::INT) * time_in_hours), 0) AS g_hours
    FROM surcharge_weights LEFT JOIN trained USING (class_index, class_value) GROUP BY ALL""",
)

TRAINING_OUTCOMES = build_query(
    _TRAIN_CTES,
    """SELECT class_index, class_value, count(*) FILTER (z >= 0 AND y) AS true_pos,
       count(*) FILTER (z >= 0 AND NOT y) AS false_pos, count(*) FILTER (z < 0 AND NOT y) AS true_neg,
       count(*) FILTER (z < 0 AND y) AS false_neg, 100 * avg(((z >= 0) = y)::INT) AS accuracy_pct,
       avg(((z >= 0) <> y)::INT) AS error_rate
    FROM surcharge_weights LEFT JOIN trained USING (class_index, class_value) GROUP BY ALL""",
)

BINARY_PREDICTIONS = build_query(
    examples("timed", "surcharge_test", complete=False),
    margins_cte("tested", "timed"),
    "SELECT trip_id, class_index, class_value, p AS probability, z >= 0 AS is_predicted, y AS is_actual FROM tested",
)

BINARY_PAIRS = build_query(
    _TRAIN_CTES,
    """SELECT trip_id, class_index, if(z < 0 AND NOT y, -1, surcharge) AS actual,
       if(z < 0, -1, class_value) AS predicted
    FROM trained""",
)

PREDICTED_PAIRS = build_query(
    _TEST_CTES,
    "SELECT surcharge AS actual, class_value AS predicted FROM tested WHERE wins",
)

CONFUSION_TABLE = build_query(
    _TEST_CTES,
    """pairs AS (
    SELECT surcharge AS actual, class_value AS predicted, count(*) AS n_trips FROM tested WHERE wins GROUP BY ALL)""",
    """SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY actual) AS share_of_actual,
       n_trips / sum(n_trips) OVER (PARTITION BY predicted) AS share_of_predicted
    FROM pairs""",
)

CORRECTLY_CLASSIFIED_TRIPS = build_query(
    _TEST_CTES,
    "SELECT trip_id, surcharge, p AS probability FROM tested WHERE wins AND y",
)

MISCLASSIFIED_TRIPS = build_query(
    _TEST_CTES,
    """SELECT trip_id, surcharge AS actual, class_value AS predicted, p AS probability,
       surcharge IN (SELECT class_value FROM surcharge_weights) AS is_known_class
    FROM tested WHERE wins AND NOT y""",
)

AREA_UNDER_ROC = build_query(
    _TEST_CTES,
    """paired AS (
    SELECT class_index, avg(CASE WHEN a.z > b.z THEN 1e0 WHEN a.z = b.z THEN 5e-1 ELSE 0e0 END) AS auc
    FROM tested a JOIN tested b USING (class_index) WHERE a.y AND NOT b.y GROUP BY class_index)""",
    """SELECT class_index, class_value, count(*) FILTER (y) AS n_positive, count(*) FILTER (NOT y) AS n_negative, auc
    FROM surcharge_weights LEFT JOIN tested USING (class_index, class_value) LEFT JOIN paired USING (class_index)
    GROUP BY ALL""",
)

THRESHOLD_OUTCOMES = build_query(
    _TEST_CTES,
    "thresholds AS (SELECT class_index, unnest(range(5, 100, 5))::INT AS threshold_pct FROM surcharge_weights)",
    """SELECT class_index, threshold_pct, count(*) FILTER (p >= threshold_pct / 100 AND y) AS true_pos,
       count(*) FILTER (p >= threshold_pct / 100 AND NOT y) AS false_pos,
       count(*) FILTER (p < threshold_pct / 100 AND y) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
    FROM thresholds LEFT JOIN tested USING (class_index) GROUP BY class_index, threshold_pct""",
)

CALIBRATION_BINS = build_query(
    _TEST_CTES,
    """SELECT class_index, least(floor(10 * p), 9)::INT AS bin, count(*) AS n_rows, avg(p) AS mean_probability,
       avg(y::INT) AS observed_rate
    FROM tested GROUP BY ALL""",
)

ACCURACY_BY_ZONE = build_query(
    _TEST_CTES,
    nearest_zone_cte("labelled", "test"),
    """SELECT zone_id, (hour(labelled.pickup_ts) // 2 + 1)::INT AS time_slot, count(*) AS n_trips,
       count(*) FILTER (y) AS n_correct, 100 * n_correct / n_trips AS accuracy_pct
    FROM labelled JOIN tested USING (trip_id) WHERE wins GROUP BY zone_id, time_slot""",
)

MODEL_COMPARISON = build_query(
    _TEST_CTES,
    FIXED_WEIGHTS_CTE,
    margins_cte("fixed", "test", "fixed_weights"),
    """verdicts AS (
    SELECT 'stored' AS model, trip_id, y AS is_right FROM tested WHERE wins
    UNION ALL SELECT 'fixed', trip_id, y FROM fixed WHERE wins
    UNION ALL SELECT 'constant', trip_id, surcharge = 3e-1 FROM test)""",
    """SELECT model, count(trip_id) AS n_rows, count(*) FILTER (is_right) AS n_correct,
       100 * n_correct / nullif(n_rows, 0) AS accuracy_pct, count(*) FILTER (is_right AND NOT y) AS n_gained,
       count(*) FILTER (y AND NOT is_right) AS n_lost
    FROM (VALUES ('stored'), ('fixed'), ('constant')) models(model)
    LEFT JOIN verdicts USING (model) LEFT JOIN (FROM tested WHERE wins) USING (trip_id) GROUP BY model""",
)
