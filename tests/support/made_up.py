"""Small synthetic tables for the tests. All corrupt values are deliberate."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import WEEKDAYS
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.tables import create_local_df

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

TAXI_RANK_POSITION = (-73.9375, 40.75)
EDGE_CASE_POSITIONS = [
    *[
        (0.0, 0.0),
        (-0.0, 0.0),
        (40.75, -73.9375),
        (73.9375, -40.75),
        (999.0, 999.0),
        (-73.875, 40.75),
    ],
    *[
        (None, None),
        (None, 40.7),
        (-73.9, None),
        (math.nan, 40.7),
        (-73.9, math.inf),
        (-math.inf, math.nan),
    ],
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 3, 10, 2, 30),  # nonexistent in the session time zone (DST starts)
    datetime(2024, 11, 3, 1, 30),  # ambiguous in the session time zone (DST ends)
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(2087, 11, 19),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    *[
        None,
        "",
        "unknown",
        "3/1/2024",
        " 3/1/2024 8:15",
        "3/1/2024 8:15 ",
        "3/1/2024 8:15\n",
        "3/1/2024  8:15",
    ],
    *[
        "2/30/2024 8:15",
        "2/29/2023 8:15",
        "13/1/2024 8:15",
        "0/1/2024 8:15",
        "3/1/24 8:15",
        "3/1/2024 24:00",
    ],
    *[
        "3/1/2024 8:60",
        "3/1/2024 8:15:60",
        "3/1/2024 8:5",
        "٣/1/2024 8:15",
        "2024-03-01 08:15:00",
    ],
    *["3/10/2024 2:30", "02/29/2024 00:00:59", "1/1/2001 0:00"],
]
SURCHARGES = (
    [0.3] * 12
    + [0.0] * 5
    + [-0.3] * 3
    + [-0.0, -1.0, 0.30000001, None, math.nan, math.inf]
)
NOTES = [
    *[None, None, "", " ", "late", "Late", "late "],
    *['a "b", c', "two\nlines", "back\\slash", "такси 🚕", "x" * 9000],
]

_HEADER = (
    "lpep_pickup_datetime,Pickup_longitude,Pickup_latitude,improvement_surcharge,Note"
)
EDGE_CASE_FILES = {
    "usual.csv": [
        _HEADER,
        "2024-03-10 02:30:00,-73.9,40.7,0.3,",
        "2024-03-10 02:30:00,-73.9,40.7,0.3,",
        '3/1/2024 8:15,0,0,"0,3","say ""hi"", twice"',
        '"03/01/2024 08:15:09","-7.39e1",+40.,NaN,""',
        '2024-03-01 08:15:00,-73.9,40.7,1e999,"' + 'long"",' * 6000 + '"',
        "",
        _HEADER,
        "2024-03-01 08:15:00,-73.9,40.7",
        "2024-03-01 08:15:00,-73.9,40.7,0.3,a,b",
        '2024-03-01 08:15:00,-73.9,40.7,0.3,"cut off',
        '2024-03-01 08:15:00,-73.9,40.7,0.3,in"side',
        '2024-03-01 08:15:00,-73.9,40.7,0.3,"closed" early',
        ",-73.9,N/A,0.3,",
        '"",-73.9,40.7,0.3,',
        "2024-02-30 08:15:00,-73.9,40.7,0.3,",
        "2024-03-01T08:15:00,-73.9,40.7,0.3,",
        "2024-03-01 08:15:00.5,,40.7,0.3,",
        *(
            f"2024-03-01 08:15:00,{lon},40.7,0.3,"
            for lon in ("", " -73.9", "NaN", "Infinity", "1e999", "1f", "0x1p3")
        ),
    ],
    "reordered.csv": [
        'Count,"PICKUP_LATITUDE",pickup_latitude,PICKUP_LONGITUDE,Empty,LPEP_PICKUP_DATETIME,"A,""B"""',
        "1,40.7,x,-73,,2024-03-01 08:15:00,2024-03-01 08:15:00",
        "-22,41,y,-74,,2024-02-29 23:59:59,7",
    ],
    "no latitude.csv": [
        "lpep_pickup_datetime,Pickup_longitude, Pickup_latitude",
        "2024-03-01 08:15:00,-73.9,40.7",
    ],
    "one column.csv": ["Count", "", "5"],
    "header only.csv": [_HEADER],
    "broken header.csv": [_HEADER + ',"cut', "2024-03-01 08:15:00,-73.9,40.7,0.3,,"],
    "no header.csv": [None, "2024-03-01 08:15:00,-73.9,40.7,0.3,"],
}


def make_csv_lines(files: Mapping[str, Sequence[str | None]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
        if text is not None
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a few hundred rows per table, a third of them at one taxi rank, covering all edge-case values."""
    rng = random.Random(seed)

    def random_position() -> tuple:
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_POSITIONS)
        # Multiples of a power of two sum without rounding error and produce many distance ties.
        return (
            TAXI_RANK_POSITION
            if rng.random() < 0.35
            else (-74 + rng.randrange(48) / 256, 40.625 + rng.randrange(64) / 256)
        )

    def random_timestamp(
        start: datetime, days: int, hours: int = 24
    ) -> datetime | None:
        timestamp = start + timedelta(
            days=rng.randrange(days), seconds=rng.randrange(hours * 3600)
        )
        return rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else timestamp

    def random_export_row() -> tuple:
        text = f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/2024 {rng.randrange(24)}:{rng.randrange(0, 60, 10):02d}"
        text = rng.choice(EDGE_CASE_TIMESTAMP_STRINGS) if rng.random() < 0.3 else text
        return (
            text,
            *random_position(),
            rng.choice(SURCHARGES),
            rng.choice([7.5, None, math.nan]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    def assign_ids(rows: list[tuple], first_id: int) -> list[tuple]:
        rows = [(first_id + 3 * index, *row) for index, row in enumerate(rows)]
        return rng.sample(rows, len(rows))

    def random_arrival_time() -> datetime:
        return datetime(2024, 3, 9) + timedelta(hours=2 * rng.randrange(48))

    # No recorded trip starts between 20:00 and 22:00, so live trips include a time slot the model has not seen.
    trips = [
        (
            rng.choice([1, 1, 2, None]),
            random_timestamp(datetime(2024, 2, 20), 18, 20),
            *random_position(),
            rng.choice(SURCHARGES),
        )
        for _ in range(450)
    ]
    trips = [
        (*trip, rng.choice([1, None]), 1.5, math.nan, rng.choice(NOTES))
        for trip in trips + trips[:3] * 20
    ]
    records = assign_ids(add_duplicates(trips), 2**60)
    shared_rows = [random_export_row() for _ in range(40)] + [
        ("3/1/2024 0:00", 0.0, 0.0, 0.0, 1.0)
    ]
    feed = [
        (
            random_arrival_time(),
            random_timestamp(datetime(2024, 3, 9), 4),
            *random_position(),
            rng.choice(SURCHARGES),
        )
        for _ in range(300)
    ]
    corrections = [
        (
            2**60 + rng.randrange(-20, 150),
            datetime(2024, 3, rng.randint(1, 3)),
            rng.random() < 0.3,
        )
        + (random_timestamp(datetime(2024, 2, 20), 9), *random_position())
        for _ in range(250)
    ]
    slots = [*range(-1, 15), None]
    days = [*WEEKDAYS * 3, None, "", "friday", "Friday ", "Fri"]
    requests = [
        (random_arrival_time(), rng.choice(slots), rng.choice(days), *random_position())
        for _ in range(200)
    ]
    return {
        "trip_records": records,
        "surcharge_train": assign_ids(
            add_duplicates([random_export_row() for _ in range(400)] + shared_rows),
            -500,
        ),
        "surcharge_test": assign_ids(
            add_duplicates([random_export_row() for _ in range(300)] + shared_rows), 0
        ),
        "trip_csv_lines": make_csv_lines(EDGE_CASE_FILES)[::-1],
        "trip_feed": add_duplicates(assign_ids(feed, 2**60)),
        "trip_corrections": add_duplicates(assign_ids(corrections, 10)),
        "demand_requests": add_duplicates(assign_ids(requests, 2**60)),
        "zone_centroids": [
            *[
                (2**40, 40.75, -73.9375),
                (7, 40.75, -73.9375),
                (12, 40.75, -73.8125),
                (0, 40.65, -73.98),
            ],
            *[
                (-3, 0.0, 0.0),
                (5, 40.85, -73.9),
                (4, 40.68, -73.85),
                (99, 80.0, -170.0),
            ],
        ],
        "surcharge_weights": [
            (7, -0.3, -2.8, -5.2, 0.25),
            (-1, 0.3, -1.46, -2.62, 0.007),
            (2, 0.0, 4.3, 7.8, -0.16),
        ],
    }


def make_sparse_tables() -> dict[str, list[tuple]]:
    """Build minimal tables: three identical trips, two training rows, one zone and one class with zero weights."""
    trip = (
        1,
        datetime(2024, 3, 1, 18, 30),
        *TAXI_RANK_POSITION,
        0.3,
        1,
        1.5,
        7.5,
        None,
    )
    return dict.fromkeys(TABLE_SCHEMAS, []) | {
        "trip_records": [(trip_id, *trip) for trip_id in (5, 6, 9)],
        "surcharge_train": [
            (1, "3/1/2024 18:30", *TAXI_RANK_POSITION, 0.3, 7.5),
            (2, "3/1/2024 2:00", *TAXI_RANK_POSITION, 0.0, 7.5),
        ],
        "zone_centroids": [(3, 40.7, -73.9)],
        "surcharge_weights": [(0, 0.3, 0.0, 0.0, 0.0)],
    }


def write_file(data_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically append a Parquet file to a table, so that a running stream never reads a partial file."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(","))
    )
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(arrow_table, path / "_arriving")
    (path / "_arriving").rename(path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], files: int = 3
) -> str:
    for table, rows in tables.items():
        for part in range(files):
            write_file(data_dir, table, rows[part::files])
    return str(data_dir)


def create_table_df(
    spark: SparkSession, table: str, rows: Sequence[tuple]
) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[table])


def create_pickups_df(
    spark: SparkSession, points: Iterable[Sequence[float | None]]
) -> DataFrame:
    """Create a DataFrame of pickups at the given (lat, lon) points, with sequential trip IDs from 0."""
    rows = [(trip_id, *point) for trip_id, point in enumerate(points)]
    return create_local_df(spark, rows, "trip_id bigint, lat double, lon double")
