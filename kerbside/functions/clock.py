"""Expressions for wall-clock timestamps.

Pickup times have no time zone. These expressions never use a time-zone-aware timestamp or a locale,
so results are independent of the session time zone, locale and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_sub,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    substring,
    substring_index,
    weekday,
    when,
)

from kerbside.functions.numeric import ColumnOrName, as_column, nested_literal

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_NUMBERS = range(1, len(WEEKDAYS) + 1)
SLOT_HOURS = 2
SLOTS = range(1, 24 // SLOT_HOURS + 1)
MINUTES_PER_DAY = 24 * 60

# Timestamp formats found in trip files. Year 0000 is not a valid calendar year.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) (\d\d?:\d\d(?::\d\d)?)\z"
_ISO_8601_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"


def parse_year_first(text: ColumnOrName) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("timestamp_ntz"))


def parse_month_first(text: ColumnOrName) -> Column:
    """Strictly parse an `M/d/yyyy H:mm[:ss]` timestamp, returning null if it is invalid."""
    text = as_column(text)
    reordered = regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4")
    return when(text.rlike(_MONTH_FIRST_PATTERN), reordered.try_cast("timestamp_ntz"))


def parse_exported_time(text: ColumnOrName) -> Column:
    """Parse either timestamp format, also accepting the ISO 8601 `T` and fractional seconds that export tools write."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_8601_PATTERN), text.try_cast("timestamp_ntz")
    ).otherwise(parse_month_first(text))


def format_time_of_day(ts: ColumnOrName) -> Column:
    """Format the time of day as `HH:mm:ss`."""
    return substring(substring_index(as_column(ts).cast("string"), " ", -1), 1, 8)


def time_in_hours(ts: ColumnOrName) -> Column:
    """Return fractional hours since midnight, ignoring seconds: 12:30:59 gives 12.5."""
    return hour(ts) + minute(ts) / 60.0


def minute_of_day(ts: ColumnOrName) -> Column:
    return hour(ts) * 60 + minute(ts)


def time_slot(ts: ColumnOrName) -> Column:
    """Return the two-hour slot of the day, from 1 (starting at midnight) to 12."""
    return (floor(hour(ts) / SLOT_HOURS) + 1).cast("int")


def slot_start(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its slot."""
    midnight = as_column(ts).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=(time_slot(ts) - 1) * SLOT_HOURS)


def slot_end(ts: ColumnOrName) -> Column:
    """Return the exclusive end of the timestamp's slot."""
    return slot_start(ts) + make_dt_interval(hours=lit(SLOT_HOURS))


def day_number(ts: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7."""
    return weekday(ts) + 1


def weekday_name(day_no: ColumnOrName) -> Column:
    """Return the full English weekday name for a day number, or null outside 1 to 7."""
    return get(nested_literal(list(WEEKDAYS), "array<string>"), as_column(day_no) - 1)


def named_day_number(name: ColumnOrName) -> Column:
    """Return the day number for an exact English weekday name, 0 for any other string, or null for null input."""
    return array_position(
        nested_literal(list(WEEKDAYS), "array<string>"), as_column(name)
    ).cast("int")


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return date_sub(as_column(ts).cast("date"), weekday(ts))


def next_slot_start(
    ts: ColumnOrName, slot: ColumnOrName, day_no: ColumnOrName
) -> Column:
    """Return the start of the earliest occurrence of the given slot and weekday that ends after `ts`."""
    offset = make_dt_interval(as_column(day_no) - 1, (as_column(slot) - 1) * SLOT_HOURS)
    candidate = week_start(ts).cast("timestamp_ntz") + offset
    return when(candidate >= slot_start(ts), candidate).otherwise(
        candidate + make_dt_interval(lit(7))
    )
