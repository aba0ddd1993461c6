"""Explicit schemas for the input tables, which avoid a schema inference pass."""

SURCHARGE_EXPORT_SCHEMA = (
    "trip_id bigint, lpep_pickup_datetime string, pickup_longitude double, pickup_latitude double,"
    " improvement_surcharge double, fare_amount double"
)

TABLE_SCHEMAS = {
    "trip_records": (
        "trip_id bigint, fleet_id bigint, lpep_pickup_datetime timestamp_ntz, pickup_longitude double,"
        " pickup_latitude double, improvement_surcharge double, passenger_count int, trip_distance double,"
        " fare_amount double, driver_note string"
    ),
    "trip_feed": (
        "trip_id bigint, received_at timestamp_ntz, lpep_pickup_datetime timestamp_ntz,"
        " pickup_longitude double, pickup_latitude double, improvement_surcharge double"
    ),
    "trip_corrections": (
        "correction_id bigint, trip_id bigint, issued_at timestamp_ntz, voided boolean,"
        " lpep_pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double"
    ),
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "demand_requests": (
        "request_id bigint, requested_at timestamp_ntz, time_slot int, weekday string,"
        " cab_longitude double, cab_latitude double"
    ),
    "surcharge_train": SURCHARGE_EXPORT_SCHEMA,
    "surcharge_test": SURCHARGE_EXPORT_SCHEMA,
    "surcharge_weights": "class_index bigint, class_value double, w_lon double, w_lat double, w_hours double",
    "zone_centroids": "zone_id bigint, lat double, lon double",
}
