"""DuckDB SQL equivalents of the queries in `zones`."""

from kerbside.plans.common_sql import (
    ZONED_HISTORY_CTES,
    HOLDOUT,
    RECORDED_PICKUPS_CTE,
    distance_sql,
    first_seeds_sql,
    kmeans_ctes,
    moved,
    pickups_cte,
    standard_fit_ctes,
    build_query,
    nearest_zone_cte,
)


def _max_centre_shift_sql(iteration: int) -> str:
    return f"(SELECT max({distance_sql('a', 'b')}) FROM fit_{iteration - 1} a JOIN fit_{iteration} b USING (zone_id))"


ZONE_LABELS = build_query(
    ZONED_HISTORY_CTES,
    """SELECT trip_id, r.lpep_pickup_datetime AS pickup_ts, zone_id, distance
    FROM trip_records r LEFT JOIN history USING (trip_id) WHERE r.lpep_pickup_datetime IS NOT NULL""",
)

LABELLED_TRIPS = build_query(
    ZONED_HISTORY_CTES,
    "SELECT trip_records.*, zone_id FROM trip_records JOIN history USING (trip_id)",
)

BUSIEST_ZONE_TRIPS = build_query(
    ZONED_HISTORY_CTES,
    """SELECT trip_id, pickup_ts, lon, lat, zone_id FROM history
    WHERE time_slot = 10 AND weekday = 'Friday'
      AND zone_id = (SELECT zone_id FROM history GROUP BY zone_id ORDER BY count(*) DESC, zone_id LIMIT 1)""",
)

FRIDAY_EVENING_COUNTS = build_query(
    ZONED_HISTORY_CTES,
    """SELECT zone_id, count(trip_id) AS n_trips, count(*) FILTER (time_slot = 10) AS n_in_slot,
       count(*) FILTER (weekday = 'Friday') AS n_on_weekday,
       count(*) FILTER (time_slot = 10 AND weekday = 'Friday') AS n_in_both,
       count(DISTINCT time_slot) AS n_slots, count(DISTINCT weekday) AS n_weekdays
    FROM zone_centroids LEFT JOIN history USING (zone_id) GROUP BY zone_id""",
)

CORRECTED_TRIPS = build_query(
    """latest AS (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1)""",
    """merged AS (
    FROM trip_records ANTI JOIN latest USING (trip_id) UNION ALL BY NAME FROM latest WHERE NOT voided)""",
    pickups_cte("remaining", "merged"),
    nearest_zone_cte("labelled", "remaining"),
    "SELECT trip_id, pickup_ts, lon, lat, zone_id, correction_id FROM labelled",
)

ZONE_EXTENTS = build_query(
    ZONED_HISTORY_CTES,
    """SELECT zone_id, count(*) AS n_trips, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon,
       max(lon) AS max_lon
    FROM history GROUP BY zone_id""",
)

FIRST_SEEDS = build_query(RECORDED_PICKUPS_CTE, f"FROM {first_seeds_sql('recorded')}")

FITTED_ZONES = build_query(
    RECORDED_PICKUPS_CTE,
    standard_fit_ctes("recorded"),
    nearest_zone_cte("labelled", "points", "fit_30"),
    """SELECT zone_id, c.lat, c.lon, count(trip_id) AS n_trips
    FROM fit_30 c LEFT JOIN labelled USING (zone_id) GROUP BY ALL""",
)

FITTED_LABELS = build_query(
    RECORDED_PICKUPS_CTE,
    standard_fit_ctes("recorded"),
    nearest_zone_cte("labelled", "points", "fit_30"),
    "SELECT trip_id, zone_id, distance FROM labelled",
)

FIT_HISTORY = build_query(
    RECORDED_PICKUPS_CTE,
    standard_fit_ctes("recorded"),
    "fit_joined_0 AS (SELECT trip_id, NULL AS zone_id FROM points)",
    " UNION ALL ".join(
        f"""SELECT {i} AS round_no, sum(a.distance * a.distance) AS cost, count(DISTINCT a.zone_id) AS n_occupied,
           count(*) FILTER (a.zone_id IS DISTINCT FROM b.zone_id) AS n_changed, {_max_centre_shift_sql(i)} AS max_shift
        FROM fit_joined_{i} a JOIN fit_joined_{i - 1} b USING (trip_id)"""
        for i in range(1, 31)
    ),
)

COST_BY_ZONE_COUNT = build_query(
    RECORDED_PICKUPS_CTE,
    "points AS MATERIALIZED (SELECT trip_id, lat, lon FROM recorded)",
    *(
        kmeans_ctes(f"fit{k}", "points", first_seeds_sql("points", k))
        for k in (4, 20, 40, 80)
    ),
    *(
        nearest_zone_cte(f"labelled{k}", "points", f"fit{k}_30")
        for k in (4, 20, 40, 80)
    ),
    " UNION ALL ".join(
        f"""SELECT {k} AS k, sum(cost) AS cost, count(*) AS n_occupied, max(n) / sum(n) AS largest_share
        FROM (SELECT sum(distance * distance) AS cost, count(*) AS n FROM labelled{k} GROUP BY zone_id)"""
        for k in (4, 20, 40, 80)
    ),
)

CONVERGED_ZONES = build_query(
    RECORDED_PICKUPS_CTE,
    "points AS MATERIALIZED (SELECT trip_id, lat, lon FROM recorded)",
    kmeans_ctes("fit", "points", "zone_centroids"),
    "steps AS MATERIALIZED ({})".format(
        " UNION ALL ".join(
            f"SELECT zone_id, lat, lon, {i} AS n_rounds, {_max_centre_shift_sql(i)} <= 0.001 AS converged FROM fit_{i}"
            for i in range(1, 31)
        )
    ),
    "settled AS (FROM steps WHERE n_rounds = (SELECT coalesce(min(n_rounds), 30) FROM steps WHERE converged))",
    nearest_zone_cte("labelled", "points", "settled"),
    """SELECT zone_id, c.lat, c.lon, count(trip_id) AS n_trips, n_rounds, converged
    FROM settled c LEFT JOIN labelled USING (zone_id) GROUP BY ALL""",
)

ZONE_CROSSWALK = build_query(
    ZONED_HISTORY_CTES,
    standard_fit_ctes("recorded"),
    nearest_zone_cte("labelled", "points", "fit_30"),
    """SELECT h.zone_id AS old_zone_id, l.zone_id AS new_zone_id, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY h.zone_id) AS share_of_old
    FROM history h JOIN labelled l USING (trip_id) GROUP BY h.zone_id, l.zone_id""",
)

UPDATED_CENTRES = build_query(
    ZONED_HISTORY_CTES,
    moved("means", "zone_centroids", "history"),
    f"""SELECT zone_id, n_trips, m.lat, m.lon, {distance_sql("m", "c")} AS shift
    FROM means m JOIN zone_centroids c USING (zone_id)""",
)

ZONED_HOLDOUT = (
    HOLDOUT,
    pickups_cte("train", "train_rows"),
    pickups_cte("test", "test_rows"),
    standard_fit_ctes("train"),
    nearest_zone_cte("held_out", "test", "fit_30"),
)

HOLDOUT_LABELS = build_query(
    *ZONED_HOLDOUT, "SELECT trip_id, zone_id, distance FROM held_out"
)

HOLDOUT_MEANS = build_query(
    *ZONED_HOLDOUT,
    """SELECT zone_id, c.lat AS centre_lat, c.lon AS centre_lon, count(*) AS n_test, avg(l.lat) AS test_lat,
       avg(l.lon) AS test_lon
    FROM fit_30 c JOIN held_out l USING (zone_id) GROUP BY ALL""",
)

ZONE_SEPARATION = build_query(
    RECORDED_PICKUPS_CTE,
    f"""measured AS (
    SELECT trip_id, zone_id, {distance_sql("p", "c")} AS near FROM recorded p, zone_centroids c)""",
    """paired AS (
    SELECT zone_id, near, lead(near) OVER by_distance AS far, lead(zone_id) OVER by_distance AS rival
    FROM measured WINDOW by_distance AS (PARTITION BY trip_id ORDER BY near, zone_id)
    QUALIFY row_number() OVER by_distance = 1)""",
    """SELECT zone_id, count(*) AS n_trips, avg(near) AS mean_distance,
       avg(if(far = 0, 0, (far - near) / far)) AS mean_separation, first(rival ORDER BY n DESC, rival) AS rival_zone_id
    FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, rival) AS n FROM paired) GROUP BY zone_id""",
)

OUTLIER_PICKUPS = build_query(
    ZONED_HISTORY_CTES,
    """medians AS (
    SELECT zone_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS median_distance
    FROM history GROUP BY zone_id)""",
    """SELECT trip_id, zone_id, distance, median_distance
    FROM history JOIN medians USING (zone_id) WHERE distance > 3 * median_distance""",
)
