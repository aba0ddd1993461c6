"""DuckDB SQL equivalents of the queries in `trips`."""

from kerbside.plans.common_sql import (
    HOLDOUT,
    TRIP_CONTENT_COLUMNS,
    examples,
    finite_or_null,
    parse_month_first_sql,
    build_query,
    parse_year_first_sql,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_LINES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM trip_csv_lines),
headers AS (
    SELECT file_name, fields AS names, [lower(name) FOR name IN fields] AS lowered FROM split WHERE line_no = 1)
"""


def _parse_number_sql(column: str) -> str:
    field_expr = f"fields[list_position(lowered, '{column}')]"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({field_expr}, '{number_pattern}') THEN {finite_or_null(f'try_cast({field_expr} AS DOUBLE)')} END"


VALIDATED_LINES = f"""{_SPLIT_LINES},
checked AS (
    SELECT file_name, line_no, line_text, fields[list_position(lowered, 'lpep_pickup_datetime')] AS time_text,
           coalesce({parse_year_first_sql("time_text")}, {parse_month_first_sql("time_text")}) AS pickup_ts,
           {_parse_number_sql("pickup_longitude")} AS lon, {_parse_number_sql("pickup_latitude")} AS lat,
           {_parse_number_sql("improvement_surcharge")} AS surcharge,
           CASE WHEN list_has_all(lowered, ['lpep_pickup_datetime', 'pickup_longitude', 'pickup_latitude'])
                     IS NOT true THEN 'header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
                WHEN time_text = '' THEN 'no_time'
                WHEN pickup_ts IS NULL THEN 'bad_time'
                WHEN lon IS NULL OR lat IS NULL THEN 'position' END AS reason
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1)
"""

ACCEPTED_LINES = build_query(
    VALIDATED_LINES,
    "SELECT file_name, line_no, pickup_ts, lon, lat, surcharge FROM checked WHERE reason IS NULL",
)

REJECTED_LINES = build_query(
    VALIDATED_LINES,
    "SELECT file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL",
)

COLUMN_TYPES = build_query(
    _SPLIT_LINES,
    """named AS (
    SELECT file_name, len(names) AS n_fields, generate_subscripts(names, 1)::INT AS position,
           unnest(names) AS column_name
    FROM headers)""",
    """cells AS (
    SELECT named.*, fields[position] AS value
    FROM named LEFT JOIN split ON split.file_name = named.file_name AND line_no > 1 AND len(fields) = n_fields)""",
    rf"""SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?\d+')) FILTER (value <> '') THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) FILTER (value <> '') THEN 'double'
            WHEN bool_and({parse_year_first_sql("value")} IS NOT NULL) FILTER (value <> '') THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (value <> '') AS n_values, count(*) FILTER (value = '') AS n_empty
    FROM cells GROUP BY ALL""",
)

FLEET_QUALITY = build_query(
    f"""flagged AS (
    SELECT *, row_number() OVER (PARTITION BY {TRIP_CONTENT_COLUMNS} ORDER BY trip_id) > 1 AS is_repeat,
           (isfinite(pickup_longitude) AND isfinite(pickup_latitude)) IS true AS is_placed
    FROM trip_records)""",
    """SELECT fleet_id, count(*) AS n_rows, count(*) FILTER (lpep_pickup_datetime IS NULL) AS n_no_time,
       count(*) FILTER (NOT is_placed) AS n_bad_position,
       count(*) FILTER (pickup_longitude = 0 AND pickup_latitude = 0) AS n_zero_position,
       count(*) FILTER ((improvement_surcharge IN (3e-1, 0e0, -3e-1)) IS NOT true) AS n_odd_surcharge,
       count(*) FILTER (is_repeat) AS n_repeats, count(lpep_pickup_datetime) FILTER (is_placed) AS n_usable
    FROM flagged GROUP BY fleet_id""",
)

DEMAND_FEATURES = """
SELECT trip_id, pickup_longitude AS lon, pickup_latitude AS lat, ts::DATE AS pickup_date,
       strftime(ts, '%H:%M:%S') AS pickup_time, dayname(ts) AS weekday,
       hour(ts) + minute(ts) / 60 AS time_in_hours, (hour(ts) // 2 + 1)::INT AS time_slot
FROM (SELECT *, lpep_pickup_datetime AS ts FROM trip_records) WHERE ts IS NOT NULL
"""

SURCHARGE_FEATURES = build_query(
    examples("timed", "surcharge_train", complete=False),
    """SELECT trip_id, pickup_ts, dayname(pickup_ts) AS weekday, time_in_hours, lon, lat, surcharge,
       (surcharge = 3e-1)::INT AS y_plus, (surcharge = 0)::INT AS y_zero, (surcharge = -3e-1)::INT AS y_minus
    FROM timed""",
)

FIRST_TRIPS = "SELECT * FROM trip_records ORDER BY trip_id LIMIT 1120000"

SPLIT_ASSIGNMENTS = build_query(
    HOLDOUT,
    """SELECT trip_id, if(is_train, 'train', 'test') AS split
    FROM (FROM train_rows UNION ALL FROM test_rows) WHERE lpep_pickup_datetime IS NOT NULL""",
)

UNSEEN_TEST_ROWS = """
SELECT * EXCLUDE (trip_id) FROM surcharge_test EXCEPT SELECT * EXCLUDE (trip_id) FROM surcharge_train
"""
