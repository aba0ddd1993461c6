"""Read and write surcharge predictions as `[actual, predicted]` text lines, e.g. `[0.3, -0.3]`."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, btrim, col, count, count_if, from_csv, lit

from kerbside.functions.numeric import percent
from kerbside.sources.files import require_new_path


def write_prediction_text(predictions: DataFrame, path: str) -> float | None:
    """Write one line per row to a new directory, skipping rows where `actual` or `predicted` is null.

    Returns the accuracy of the written rows as a percentage, or None if there are none. The metric
    is observed during the write, so the predictions are computed only once.
    """
    require_new_path(predictions.sparkSession, path)
    actual = col("actual")
    predicted = col("predicted")
    accuracy = percent(count_if(actual == predicted), count("*")).alias("accuracy_pct")
    observation = Observation()
    valid_df = predictions.filter(actual.isNotNull() & predicted.isNotNull()).observe(
        observation, accuracy
    )
    valid_df.select(array(actual, predicted).cast("string")).write.text(path)
    return observation.get["accuracy_pct"]


def read_prediction_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse prediction text files into `actual` and `predicted` columns."""
    pair = from_csv(btrim("value", lit("[]")), "actual double, predicted double")
    return spark.read.text(path).select(pair.alias("pair")).select("pair.*")
