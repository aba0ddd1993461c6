"""DuckDB SQL reference implementations of the queries in `live`, after all available data is processed."""

from kerbside.plans.common_sql import (
    FEED_PICKUPS_CTE,
    SLOT_WEEKDAY_GRID,
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    finite_or_null,
    margins_cte,
    scores,
    build_query,
)
from kerbside.plans.demand_sql import REQUESTS
from kerbside.plans.trips_sql import VALIDATED_LINES

UPLOAD_LEDGER = build_query(
    VALIDATED_LINES,
    """SELECT file_name, count(line_no) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
       min(pickup_ts) FILTER (reason IS NULL) AS first_pickup, max(pickup_ts) FILTER (reason IS NULL) AS last_pickup
    FROM (SELECT DISTINCT file_name FROM trip_csv_lines) LEFT JOIN checked USING (file_name) GROUP BY file_name""",
)

LABELLED_FEED = build_query(
    ZONED_FEED_CTES, "SELECT trip_id, pickup_ts, zone_id, time_slot, weekday FROM live"
)

WINDOW_COUNTS = build_query(
    ZONED_FEED_CTES,
    "windowed AS (SELECT *, time_bucket(INTERVAL 2 HOURS, pickup_ts) AS window_start FROM live)",
    """SELECT window_start, zone_id, count(*) AS n_trips,
       count(*) FILTER (received_at >= window_start + INTERVAL 2 HOURS) AS n_late
    FROM windowed GROUP BY ALL""",
)

CURRENT_TOP_ZONES = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    SLOT_WEEKDAY_GRID,
    "known AS (FROM history UNION ALL BY NAME FROM live)",
    scores("grid", "known"),
    "SELECT time_slot, weekday, zone_rank, zone_id, score FROM scores WHERE zone_rank <= 3",
)

ANSWERED_REQUESTS = build_query(
    ZONED_HISTORY_CTES,
    REQUESTS,
    scores("questions"),
    """SELECT request_id, zone_id, score,
       (time_slot IN (SELECT time_slot FROM history) AND weekday IN (SELECT weekday FROM history)) IS true AS is_known
    FROM requests LEFT JOIN (FROM scores WHERE zone_rank = 1) USING (time_slot, weekday)""",
)

REQUEST_OUTCOMES = build_query(
    ZONED_HISTORY_CTES,
    ZONED_FEED_CTES,
    SLOT_WEEKDAY_GRID,
    scores("grid"),
    """occurrences AS (
    SELECT *, requested_at::DATE + to_days(ahead::INT) + to_hours(2 * (time_slot - 1)) AS start
    FROM demand_requests JOIN (FROM scores WHERE zone_rank = 1) USING (time_slot, weekday),
         range(-1, 9) days(ahead))""",
    """advised AS (
    SELECT request_id, zone_id, min(start) AS window_start FROM occurrences
    WHERE dayname(start) = weekday AND start + INTERVAL 2 HOURS > requested_at GROUP BY ALL)""",
    """served AS (
    SELECT advised.*, live.zone_id AS pickup_zone, count(trip_id) AS n
    FROM advised LEFT JOIN live ON pickup_ts >= window_start AND pickup_ts < window_start + INTERVAL 2 HOURS
    GROUP BY ALL)""",
    """SELECT request_id, zone_id, window_start, sum(n)::BIGINT AS n_all,
       sum(if(pickup_zone = zone_id, n, 0))::BIGINT AS n_advised, max(n) AS n_busiest
    FROM served GROUP BY request_id, zone_id, window_start""",
)

DAILY_ACCURACY = build_query(
    FEED_PICKUPS_CTE,
    f"""inputs AS (
    SELECT *, {finite_or_null("improvement_surcharge")} AS surcharge, hour(pickup_ts) + minute(pickup_ts) / 60 AS time_in_hours
    FROM feed)""",
    margins_cte("scored", "inputs"),
    """SELECT pickup_date, count(*) AS n_scored, count(surcharge) AS n_labelled, count(*) FILTER (y) AS n_correct,
       100 * n_correct / nullif(n_labelled, 0) AS accuracy_pct
    FROM scored WHERE wins GROUP BY pickup_date""",
)
