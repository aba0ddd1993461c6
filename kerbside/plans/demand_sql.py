"""DuckDB SQL reference implementations of the queries in `demand`."""

from kerbside.plans.common_sql import (
    ALPHAS,
    SLOT_WEEKDAY_GRID,
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    RECORDED_PICKUPS_CTE,
    WEEKDAYS,
    distance_sql,
    scores,
    build_query,
)
from kerbside.plans.zones_sql import CORRECTED_TRIPS

REQUESTS = """
requests AS (SELECT DISTINCT *, cab_latitude AS lat, cab_longitude AS lon FROM demand_requests),
questions AS (SELECT DISTINCT time_slot, weekday FROM requests)
"""


def _unpivot_features(table: str) -> str:
    return f"""(SELECT zone_id, 'time_slot' AS feature, time_slot::VARCHAR AS value FROM {table}
    UNION ALL SELECT zone_id, 'weekday', weekday FROM {table})"""


VOCABULARY_SIZES = build_query(
    RECORDED_PICKUPS_CTE,
    """SELECT count(*) AS n_trips, count(DISTINCT time_slot) AS n_slots, count(DISTINCT weekday) AS n_weekdays
    FROM recorded""",
)

MODEL_COUNTS = build_query(
    ZONED_HISTORY_CTES,
    f"""SELECT *, count(*) AS n_trips FROM {_unpivot_features("history")} GROUP BY ALL
    UNION ALL SELECT zone_id, 'all', 'all', count(trip_id)
    FROM zone_centroids LEFT JOIN history USING (zone_id) GROUP BY zone_id""",
)

MERGED_COUNTS = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    f"""SELECT zone_id, feature, value, count(*) FILTER (is_old) AS n_before,
       count(*) FILTER (NOT is_old) AS n_added, count(*) AS n_trips
    FROM (SELECT *, true AS is_old FROM {_unpivot_features("history")} UNION ALL SELECT *, false FROM {_unpivot_features("live")})
    GROUP BY ALL""",
)

CORRECTED_COUNTS = build_query(
    ZONED_HISTORY_CTES,
    f"""final AS MATERIALIZED (
    SELECT *, hour(pickup_ts) // 2 + 1 AS time_slot, dayname(pickup_ts) AS weekday FROM ({CORRECTED_TRIPS}))""",
    "removed AS (FROM history SEMI JOIN trip_corrections USING (trip_id))",
    "added AS (FROM final WHERE correction_id IS NOT NULL)",
    f"""SELECT zone_id, feature, value, count(*) FILTER (part = 'history') AS n_before,
       count(*) FILTER (part = 'removed') AS n_removed, count(*) FILTER (part = 'added') AS n_added,
       count(*) FILTER (part = 'final') AS n_trips
    FROM (SELECT *, 'history' AS part FROM {_unpivot_features("history")}
          UNION ALL SELECT *, 'removed' FROM {_unpivot_features("removed")}
          UNION ALL SELECT *, 'added' FROM {_unpivot_features("added")}
          UNION ALL SELECT *, 'final' FROM {_unpivot_features("final")})
    GROUP BY ALL""",
)

LIKELIHOODS = build_query(
    ZONED_HISTORY_CTES,
    f"counts AS (SELECT *, count(*) AS c FROM {_unpivot_features('history')} GROUP BY ALL)",
    "seen AS (SELECT feature, value, count(*) OVER (PARTITION BY feature) AS vocabulary FROM counts GROUP BY 1, 2)",
    "sizes AS (SELECT zone_id, count(trip_id) AS n FROM zone_centroids LEFT JOIN history USING (zone_id) GROUP BY 1)",
    """SELECT zone_id, feature, value, vocabulary, n / (SELECT count(*) FROM history) AS prior,
       (coalesce(c, 0) + 5) / (n + 5 * vocabulary) AS likelihood
    FROM (FROM sizes, seen) LEFT JOIN counts USING (zone_id, feature, value)""",
)

SCORE_GRID = build_query(
    ZONED_HISTORY_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    "SELECT time_slot, weekday, zone_id, score, probability FROM scores",
)

_ANSWERS = """answers AS (
    SELECT time_slot, weekday, list(zone_id ORDER BY zone_id) FILTER (is_best) AS best_zones,
           list(zone_id ORDER BY zone_rank)[:3] AS top_three, max(score) AS best_score
    FROM scores GROUP BY ALL)"""

REQUEST_ANSWERS = build_query(
    ZONED_HISTORY_CTES,
    REQUESTS,
    scores("questions"),
    _ANSWERS,
    "SELECT request_id, best_zones, top_three, best_score FROM requests LEFT JOIN answers USING (time_slot, weekday)",
)

ANSWERS_AS_OF = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    REQUESTS,
    "known AS (SELECT *, '-infinity'::TIMESTAMP AS received_at FROM history UNION ALL BY NAME FROM live)",
    scores("requests", "known", trains_on="t.received_at <= q.requested_at"),
    """SELECT request_id, n_total AS n_known, if(is_blank, NULL, zone_id) AS zone_id, if(is_blank, NULL, score) AS score
    FROM (SELECT *, time_slot IS NULL OR weekday IS NULL AS is_blank FROM scores) WHERE zone_rank = 1""",
)

NEARBY_HOTSPOTS = build_query(
    ZONED_HISTORY_CTES,
    REQUESTS,
    scores("questions"),
    f"""measured AS (
    SELECT request_id, zone_id, zone_rank, score, {distance_sql("r", "c")} AS distance, distance <= 0.05 AS in_reach
    FROM requests r JOIN scores USING (time_slot, weekday) JOIN zone_centroids c USING (zone_id)
    WHERE isfinite(r.lat) AND isfinite(r.lon))""",
    """SELECT request_id, count(*) FILTER (in_reach) AS n_in_reach,
       arg_min(zone_id, zone_rank) FILTER (in_reach) AS zone_id, arg_min(score, zone_rank) FILTER (in_reach) AS score,
       arg_min(distance, zone_rank) FILTER (in_reach) AS distance
    FROM measured GROUP BY request_id""",
)

MINUTE_HOTSPOTS = build_query(
    ZONED_HISTORY_CTES,
    "timed AS (SELECT zone_id, weekday, 60 * hour(pickup_ts) + minute(pickup_ts) AS minute_of_day FROM history)",
    """totals AS (
    SELECT count(*) AS n_total, count(DISTINCT minute_of_day) AS n_minutes, count(DISTINCT weekday) AS n_days
    FROM timed)""",
    f"week AS (SELECT minute::INT AS minute_of_day, unnest({WEEKDAYS}) AS weekday FROM range(1440) minutes(minute))",
    """scored AS (
    SELECT weekday, minute_of_day, zone_id, n / n_total * ((coalesce(m, 0) + 2) / (n + 2 * n_minutes))
           * ((coalesce(d, 0) + 2) / (n + 2 * n_days)) AS score
    FROM (FROM week, totals, (SELECT zone_id, count(*) AS n FROM timed GROUP BY ALL))
    LEFT JOIN (SELECT zone_id, minute_of_day, count(*) AS m FROM timed GROUP BY ALL) USING (zone_id, minute_of_day)
    LEFT JOIN (SELECT zone_id, weekday, count(*) AS d FROM timed GROUP BY ALL) USING (zone_id, weekday))""",
    """SELECT *, ln(score) AS log_score FROM scored
    QUALIFY row_number() OVER (PARTITION BY weekday, minute_of_day ORDER BY score DESC, zone_id) = 1""",
)

OBSERVED_TOP_ZONES = build_query(
    ZONED_HISTORY_CTES,
    "cells AS (SELECT pickup_date, time_slot, zone_id, count(*) AS n_trips FROM history GROUP BY ALL)",
    """SELECT pickup_date, time_slot, (row_number() OVER (slot ORDER BY n_trips DESC, zone_id))::INT AS zone_rank,
       zone_id, n_trips, n_trips / sum(n_trips) OVER slot AS share
    FROM cells WINDOW slot AS (PARTITION BY pickup_date, time_slot) QUALIFY zone_rank <= 3""",
)

EXPECTED_AND_OBSERVED = build_query(
    ZONED_HISTORY_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    "cells AS (SELECT pickup_date, weekday, time_slot, zone_id, count(*) AS n_observed FROM history GROUP BY ALL)",
    """SELECT pickup_date, time_slot, zone_id, n_observed,
       sum(n_observed) OVER (PARTITION BY pickup_date, time_slot) * probability AS expected,
       n_observed / expected AS ratio
    FROM cells JOIN scores USING (time_slot, weekday, zone_id)""",
)

ZONE_DRIFT = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    """counts AS (
    SELECT zone_id, (SELECT count(*) FROM history WHERE zone_id = c.zone_id) AS n_history,
           (SELECT count(*) FROM live WHERE zone_id = c.zone_id) AS n_live
    FROM zone_centroids c)""",
    """SELECT *, n_history / nullif(sum(n_history) OVER (), 0) AS history_share,
       n_live / nullif(sum(n_live) OVER (), 0) AS live_share, live_share / nullif(history_share, 0) AS share_ratio
    FROM counts""",
)

HOLDOUT_PREDICTIONS = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    _ANSWERS,
    """SELECT trip_id, time_slot, weekday, zone_id, best_zones, (zone_id = best_zones[1])::INT AS hit
    FROM live JOIN answers USING (time_slot, weekday)""",
)

TOP_THREE_ACCURACY = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    """SELECT time_slot, weekday, count(*) AS n_test, count(*) FILTER (zone_rank = 1) AS n_first,
       count(*) FILTER (zone_rank <= 3) AS n_top_three, 100 * n_first / n_test AS first_pct,
       100 * n_top_three / n_test AS top_three_pct
    FROM live JOIN scores USING (time_slot, weekday, zone_id) GROUP BY time_slot, weekday""",
)

ZONE_PRECISION_RECALL = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    """pairs AS (
    SELECT live.zone_id AS actual, scores.zone_id AS predicted
    FROM live JOIN scores USING (time_slot, weekday) WHERE zone_rank = 1)""",
    """SELECT zone_id, count(*) FILTER (actual = zone_id) AS n_actual,
       count(*) FILTER (predicted = zone_id) AS n_predicted, count(*) FILTER (actual = predicted) AS n_hits,
       n_hits / nullif(n_predicted, 0) AS precision, n_hits / nullif(n_actual, 0) AS recall
    FROM zone_centroids LEFT JOIN pairs ON zone_id IN (actual, predicted) GROUP BY zone_id""",
)

BASELINE_ACCURACY = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    "cells AS (SELECT time_slot, weekday, zone_id, count(*) AS n_joint FROM history GROUP BY ALL)",
    """picks AS (
    SELECT time_slot, weekday, first(zone_id ORDER BY zone_rank) AS smoothed,
           first(zone_id ORDER BY n_trips DESC, zone_id) AS overall,
           coalesce(first(zone_id ORDER BY n_joint DESC, zone_id) FILTER (n_joint > 0), overall) AS joint
    FROM scores LEFT JOIN cells USING (time_slot, weekday, zone_id) GROUP BY time_slot, weekday)""",
    """predictions AS (
    SELECT time_slot, weekday, unnest(['smoothed', 'overall', 'joint']) AS model,
           unnest([smoothed, overall, joint]) AS predicted
    FROM picks)""",
    """SELECT model, count(trip_id) AS n_test, count(*) FILTER (zone_id = predicted) AS n_hits,
       100 * n_hits / nullif(n_test, 0) AS accuracy_pct
    FROM predictions LEFT JOIN live USING (time_slot, weekday) GROUP BY model""",
)

WEEKLY_CROSS_VALIDATION = build_query(
    ZONED_HISTORY_CTES,
    ALPHAS,
    "weekly AS MATERIALIZED (SELECT zone_id, time_slot, weekday, date_trunc('week', pickup_ts) AS week FROM history)",
    "folds AS (SELECT DISTINCT week, time_slot, weekday, alpha FROM weekly, alphas)",
    scores("folds", "weekly", alpha="alpha", trains_on="t.week <> q.week"),
    """tested AS (
    SELECT alpha, weekly.zone_id = scores.zone_id AS is_hit
    FROM weekly JOIN scores USING (week, time_slot, weekday) WHERE zone_rank = 1 AND n_total > 0)""",
    """SELECT alpha, count(is_hit) AS n_test, count(*) FILTER (is_hit) AS n_hits,
       100 * n_hits / nullif(n_test, 0) AS accuracy_pct, row_number() OVER (ORDER BY n_hits DESC, alpha) = 1 AS is_best
    FROM alphas LEFT JOIN tested USING (alpha) GROUP BY alpha""",
)

DAILY_BACKTEST = build_query(
    ZONED_HISTORY_CTES,
    "days AS (SELECT DISTINCT pickup_date, time_slot, weekday FROM history)",
    scores("days", trains_on="t.pickup_date < q.pickup_date"),
    """SELECT pickup_date, n_total AS n_train, count(*) AS n_test,
       count(*) FILTER (history.zone_id = scores.zone_id) AS n_hits, 100 * n_hits / n_test AS accuracy_pct
    FROM history JOIN scores USING (pickup_date, time_slot) WHERE zone_rank = 1 AND n_total > 0
    GROUP BY pickup_date, n_total""",
)
