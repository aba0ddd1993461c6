"""One-vs-rest logistic regression that predicts a trip's surcharge from its coordinates and time of day."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    inline,
    lit,
    struct,
)

from kerbside.errors import ModelError
from kerbside.functions.logistic import sigmoid
from kerbside.functions.numeric import nested_literal
from kerbside.limits import MAX_CLASSES
from kerbside.sources.files import Folder
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.tables import collect_bounded, create_local_df

# Billed surcharge amounts, ordered by class index.
CLASS_VALUES = (0.3, 0.0, -0.3)
WEIGHT_COLUMNS = ("class_index", "class_value", "w_lon", "w_lat", "w_hours")
MODEL_SCHEMA = TABLE_SCHEMAS["surcharge_weights"] + ", intercept double"


class BinaryClassModel(NamedTuple):
    """Binary classifier for a single surcharge class."""

    class_index: int
    class_value: float
    w_lon: float
    w_lat: float
    w_hours: float
    intercept: float = 0.0

    @property
    def weights(self) -> tuple[float, float, float, float]:
        return self.w_lon, self.w_lat, self.w_hours, self.intercept

    def margin(self) -> Column:
        """Return the log-odds that a row belongs to this class, or null if its coordinates are missing."""
        lon = col("lon")
        lat = col("lat")
        hours = col("time_in_hours")
        return (
            self.intercept + self.w_lon * lon + self.w_lat * lat + self.w_hours * hours
        )


@dataclass(frozen=True)
class SurchargeModel:
    """Binary classifiers ordered by class index. Weights are inlined as literals, so scoring needs no join."""

    classes: Sequence[BinaryClassModel]

    def __post_init__(self):
        if not self.classes:
            raise ModelError("the surcharge model has no class")
        if not all(
            value is not None and math.isfinite(value)
            for model in self.classes
            for value in model
        ):
            raise ModelError("the surcharge model has a weight that is not finite")
        if len(set(self.class_values)) < len(self.classes):
            raise ModelError("the surcharge model has a class twice")

    @property
    def class_values(self) -> list[float]:
        return [model.class_value for model in self.classes]

    @classmethod
    def from_table(cls, df: DataFrame) -> "SurchargeModel":
        """Build a model from one row per class. Intercepts default to 0 if there is no `intercept` column."""
        columns = (
            BinaryClassModel._fields if "intercept" in df.columns else WEIGHT_COLUMNS
        )
        rows = collect_bounded(df.select(*columns), MAX_CLASSES)
        return cls(
            sorted(
                (BinaryClassModel(*row) for row in rows),
                key=lambda model: model.class_index,
            )
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        class_values: Sequence[float] = CLASS_VALUES,
    ) -> "SurchargeModel":
        """Load a saved model. Raises `ModelError` if any of `class_values` is missing."""
        model = cls.from_table(spark.read.parquet(path))
        if missing := [
            value for value in class_values if value not in model.class_values
        ]:
            raise ModelError(
                f"the surcharge model at {path} lacks the class(es) {missing}"
            )
        return model

    @classmethod
    def from_record(cls, record: dict) -> "SurchargeModel":
        return cls([BinaryClassModel(*values) for values in record["classes"]])

    def to_record(self) -> dict:
        """Convert the model to a JSON-serializable dict without losing precision."""
        return {"classes": [list(model) for model in self.classes]}

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a save to `path` has completed. An interrupted save leaves only temporary files."""
        return bool(Folder(spark, path).names("*.parquet"))

    def save(
        self, spark: SparkSession, path: str, **extra_columns: Sequence[float]
    ) -> None:
        """Write the exact weights and any extra per-class columns as one file. Never overwrites an existing model."""
        if self.is_saved(spark, path):
            raise FileExistsError(f"a surcharge model already exists at {path}")
        Folder(spark, path).create_parquet(
            "weights.parquet", self.to_table(spark, **extra_columns)
        )

    def to_table(
        self, spark: SparkSession, **extra_columns: Sequence[float]
    ) -> DataFrame:
        rows = (
            (*model, *extra_values)
            for model, *extra_values in zip(self.classes, *extra_columns.values())
        )
        return create_local_df(
            spark,
            rows,
            ", ".join([MODEL_SCHEMA, *(f"{name} double" for name in extra_columns)]),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` surcharge, its `probability`, the `actual` surcharge and `is_correct`.

        Compares margins rather than probabilities, which saturate at 1 when margins are large.
        Ties go to the lowest class index. Trips without coordinates get null predictions.
        """
        max_margin = array_max("_margins")
        predicted = get(
            nested_literal(self.class_values, "array<double>"),
            array_position("_margins", max_margin) - 1,
        )
        return (
            df.withColumn(
                "_margins", array(*(model.margin() for model in self.classes))
            )
            .withColumns(
                {
                    "actual": col("surcharge"),
                    "predicted": predicted,
                    "probability": sigmoid(max_margin),
                }
            )
            .withColumn("is_correct", col("actual") == col("predicted"))
            .drop("_margins")
        )

    def by_class(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per class, with `margin`, `probability`, `is_predicted` and `is_actual`."""
        class_margins = [
            struct(
                lit(model.class_index).cast("bigint").alias("class_index"),
                lit(model.class_value).alias("class_value"),
                model.margin().alias("margin"),
            )
            for model in self.classes
        ]
        return df.select("*", inline(array(*class_margins))).withColumns(
            {
                "probability": sigmoid("margin"),
                "is_predicted": col("margin") >= 0,
                "is_actual": col("surcharge") == col("class_value"),
            }
        )


# Default longitude, latitude and hour weights, used for scoring when no model is provided.
FIXED_MODEL = SurchargeModel(
    (
        BinaryClassModel(0, 0.3, -7.73013851557, -13.9339527707, 0.0232455380356),
        BinaryClassModel(1, 0.0, 8.27277654675, 14.9158760986, -0.0249594323763),
        BinaryClassModel(2, -0.3, 1.59030657926, 2.74938187234, -0.0633678342143),
    )
)


def build_constant_model(class_value: float) -> SurchargeModel:
    """Build a model that always predicts `class_value`, for use as an accuracy baseline."""
    return SurchargeModel((BinaryClassModel(0, class_value, 0.0, 0.0, 0.0),))
