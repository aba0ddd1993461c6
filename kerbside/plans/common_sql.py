"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

The queries are deliberately brute-force. They compute every distance and recount every trip,
so they share none of the optimisations used by the Spark queries.
"""

WEEKDAYS = (
    "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
)
ALPHAS = (
    "alphas AS (SELECT unnest([0.001, 0.01, 0.2, 5, 10, 20, 30, 35])::DOUBLE AS alpha)"
)
SLOT_WEEKDAY_GRID = f"grid AS (SELECT slot::INT AS time_slot, unnest({WEEKDAYS}) AS weekday FROM range(1, 13) slots(slot))"
TRIP_CONTENT_COLUMNS = """
    fleet_id, lpep_pickup_datetime, pickup_longitude, pickup_latitude, improvement_surcharge,
    passenger_count, trip_distance, fare_amount, driver_note
"""
HOLDOUT = f"""
numbered AS (
    SELECT *, row_number() OVER (ORDER BY trip_id) <= count(*) OVER () * 4 // 5 AS is_train,
           row_number() OVER (PARTITION BY {TRIP_CONTENT_COLUMNS} ORDER BY trip_id) = 1 AS is_original
    FROM trip_records),
train_rows AS (SELECT * FROM numbered WHERE is_train),
test_rows AS (SELECT * FROM numbered WHERE NOT is_train AND is_original)
"""


def build_query(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_year_first_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


def parse_month_first_sql(expr: str) -> str:
    pattern = r"\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    formats = "['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, {formats}) END"


def distance_sql(left_alias: str, right_alias: str) -> str:
    lat_diff, lon_diff = (
        f"({left_alias}.{axis} - {right_alias}.{axis})" for axis in ("lat", "lon")
    )
    return f"sqrt({lat_diff} * {lat_diff} + {lon_diff} * {lon_diff})"


def pickups_cte(name: str, trips: str) -> str:
    """Build a CTE of trips with a pickup time and finite coordinates, deduplicating redelivered rows."""
    return f"""{name} AS MATERIALIZED (
    SELECT DISTINCT *, lpep_pickup_datetime AS pickup_ts, pickup_longitude AS lon, pickup_latitude AS lat,
           pickup_ts::DATE AS pickup_date, (hour(pickup_ts) // 2 + 1)::INT AS time_slot,
           dayname(pickup_ts) AS weekday
    FROM {trips}
    WHERE lpep_pickup_datetime IS NOT NULL AND isfinite(pickup_longitude) AND isfinite(pickup_latitude))"""


def nearest_zone_cte(name: str, points: str, centres: str = "zone_centroids") -> str:
    """Build a CTE that adds the `zone_id` and `distance` of each point's nearest centre."""
    return f"""{name} AS MATERIALIZED (
    SELECT {points}.*, nearest.zone_id, nearest.distance
    FROM {points} JOIN (
        SELECT p.trip_id, min({{'distance': {distance_sql("p", "c")}, 'zone_id': c.zone_id}}) AS nearest
        FROM {points} p, {centres} c GROUP BY p.trip_id) USING (trip_id))"""


def moved(name: str, centres: str, assignments: str) -> str:
    """Build a CTE that updates each centre to the mean of its assigned points.

    A centre that coincides with all of its points is left unchanged to avoid floating-point drift.
    """
    return f"""{name} AS MATERIALIZED (
    SELECT zone_id, if(max(distance) > 0, avg(j.lat), c.lat) AS lat, if(max(distance) > 0, avg(j.lon), c.lon) AS lon,
           count(j.trip_id) AS n_trips
    FROM {centres} c LEFT JOIN {assignments} j USING (zone_id) GROUP BY zone_id, c.lat, c.lon)"""


def first_seeds_sql(points: str, k: int = 80) -> str:
    return f"(SELECT row_number() OVER (ORDER BY trip_id) AS zone_id, lat, lon FROM {points} QUALIFY zone_id <= {k})"


def kmeans_ctes(name: str, points: str, initial_centres: str) -> str:
    """Build CTEs for 30 k-means iterations.

    For iteration i, `{name}_joined_i` holds the assignments and `{name}_i` the updated centres.
    """
    ctes = [f"{name}_0 AS MATERIALIZED (SELECT * FROM {initial_centres})"]
    for i in range(1, 31):
        prev_centres = f"{name}_{i - 1}"
        assignments = f"{name}_joined_{i}"
        ctes += [
            nearest_zone_cte(assignments, points, prev_centres),
            moved(f"{name}_{i}", prev_centres, assignments),
        ]
    return ",\n".join(ctes)


def standard_fit_ctes(trips: str) -> str:
    """Build CTEs that fit 80 centres, seeded with the first pickups. `fit_30` holds the final centres."""
    points_cte = f"points AS MATERIALIZED (SELECT trip_id, lat, lon FROM {trips})"
    return f"{points_cte},\n{kmeans_ctes('fit', 'points', first_seeds_sql('points'))}"


def scores(
    requests: str,
    trips: str = "history",
    zones: str = "zone_centroids",
    alpha: str = "5e0",
    trains_on: str = "true",
) -> str:
    """Build CTEs that compute every zone's naive Bayes `score` and `zone_rank` for each request `q`.

    The training data for a request is the trips `t` that satisfy the `trains_on` predicate.
    """
    return f"""asked AS MATERIALIZED (SELECT *, row_number() OVER () AS question FROM {requests}),
totals AS (
    SELECT question, count(*) AS n_total, count(DISTINCT t.time_slot) AS n_times, count(DISTINCT t.weekday) AS n_days
    FROM asked q JOIN {trips} t ON {trains_on} GROUP BY question),
per_zone AS (
    SELECT question, t.zone_id, count(*) AS n, count(*) FILTER (t.time_slot = q.time_slot) AS at_time,
           count(*) FILTER (t.weekday = q.weekday) AS on_day
    FROM asked q JOIN {trips} t ON {trains_on} GROUP BY ALL),
unranked AS (
    SELECT q.*, coalesce(n_total, 0) AS n_total, coalesce(n, 0) AS n_trips,
           coalesce(n / n_total * ((at_time + {alpha}) / (n + {alpha} * n_times))
                    * ((on_day + {alpha}) / (n + {alpha} * n_days)), 0) AS score
    FROM (SELECT asked.*, zone_id FROM asked, {zones}) q
    LEFT JOIN totals USING (question) LEFT JOIN per_zone USING (question, zone_id)),
scores AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY question ORDER BY score DESC, zone_id))::INT AS zone_rank,
           score = max(score) OVER (PARTITION BY question) AS is_best,
           score / nullif(sum(score) OVER (PARTITION BY question), 0) AS probability
    FROM unranked)"""


def examples(name: str, table: str, complete: bool = True) -> str:
    """Build a CTE of surcharge export rows with a valid timestamp.

    If `complete` is set, rows must also have finite coordinates and a finite surcharge.
    """
    return f"""{name} AS MATERIALIZED (
    SELECT trip_id, {parse_month_first_sql("lpep_pickup_datetime")} AS pickup_ts, {finite_or_null("pickup_longitude")} AS lon,
           {finite_or_null("pickup_latitude")} AS lat, {finite_or_null("improvement_surcharge")} AS surcharge,
           hour(pickup_ts) + minute(pickup_ts) / 60 AS time_in_hours
    FROM {table}
    WHERE pickup_ts IS NOT NULL {"AND lon + lat + surcharge IS NOT NULL" if complete else ""})"""


def margins_cte(name: str, table: str, weights: str = "surcharge_weights") -> str:
    """Build a CTE with one row per input row and class.

    Adds margin `z`, probability `p`, label `y` and `wins`, which flags the predicted class.
    """
    return f"""{name} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY z DESC, class_index) = 1 AS wins
    FROM (SELECT *, w_lon * lon + w_lat * lat + w_hours * time_in_hours AS z, 1 / (1 + exp(-z)) AS p,
                 surcharge = class_value AS y
          FROM {table}, {weights}))"""


RECORDED_PICKUPS_CTE = pickups_cte("recorded", "trip_records")
ZONED_HISTORY_CTES = (
    f"{RECORDED_PICKUPS_CTE},\n{nearest_zone_cte('history', 'recorded')}"
)
FEED_PICKUPS_CTE = pickups_cte("feed", "trip_feed")
ZONED_FEED_CTES = f"{FEED_PICKUPS_CTE},\n{nearest_zone_cte('live', 'feed')}"
