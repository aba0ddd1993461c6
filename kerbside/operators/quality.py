"""Data quality checks to run on a trip table before model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from kerbside.functions.geometry import has_finite_coordinates
from kerbside.functions.numeric import is_finite, total
from kerbside.operators.features import rename_trip_columns
from kerbside.operators.surcharge_model import CLASS_VALUES


def build_quality_report(
    trips: DataFrame, group_col: str = "fleet_id", key_col: str = "trip_id"
) -> DataFrame:
    """Count invalid, suspect and duplicate rows per `group_col`. A row can count towards several metrics.

    The only large shuffle is keyed on all columns except `key_col`, so a dominant fleet does not cause skew.
    """
    trips = rename_trip_columns(trips).drop(key_col)
    distinct_df = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    has_time = col("pickup_ts").isNotNull()
    is_known_surcharge = is_finite("surcharge") & col("surcharge").isin(*CLASS_VALUES)
    return distinct_df.groupBy(group_col).agg(
        total("copies").alias("n_rows"),
        total("copies", ~has_time).alias("n_no_time"),
        total("copies", ~has_finite_coordinates()).alias("n_bad_position"),
        total("copies", (col("lat") == 0) & (col("lon") == 0)).alias("n_zero_position"),
        total("copies", ~is_known_surcharge).alias("n_odd_surcharge"),
        total(col("copies") - 1).alias("n_repeats"),
        total("copies", has_time & has_finite_coordinates()).alias("n_usable"),
    )
