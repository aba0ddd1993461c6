"""Categorical Naive Bayes model that predicts the highest-demand zone for a time slot and weekday.

The model consists only of per-zone trip counts by slot and by day. These are computed in one pass,
are additive across batches, and support any input and smoothing value. There are only 13 x 8
(slot, day) combinations, including one unknown slot and one unknown day, so all predictions are
precomputed and requests are served by lookup.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from kerbside.errors import ModelError
from kerbside.functions.clock import DAY_NUMBERS, SLOTS, WEEKDAYS
from kerbside.functions.numeric import nested_literal, ratio, total
from kerbside.kernels import bayes
from kerbside.operators.zone_map import ZoneMap

# The default smoothing value, and the candidates compared during evaluation.
ALPHA = 5.0
ALPHAS = (0.001, 0.01, 0.2, 5.0, 10.0, 20.0, 30.0, 35.0)
TOP_ZONES = 3
# Sentinel for a slot or day outside the valid range.
UNKNOWN = 0
# The model's feature columns, also used as join keys for predictions.
TIME_KEYS = ["time_slot", "day_no"]
COUNTS_SCHEMA = "zone_id bigint, feature string, value string, n_trips bigint"

# Maps each feature to its count array column in the profiles and the corresponding category values.
_FEATURES = {
    "time_slot": ("by_slot", [str(slot) for slot in SLOTS]),
    "weekday": ("by_day", list(WEEKDAYS)),
}


@dataclass(frozen=True)
class DemandModel:
    """A zone map and per-zone count profiles: `n_trips` and the `by_slot` and `by_day` arrays.

    If `keys` is set, the profiles hold a separate model for each period identified by those columns.
    """

    zones: ZoneMap
    profiles: DataFrame
    keys: tuple[str, ...] = ()

    @classmethod
    def fit(cls, pickups: DataFrame, zones: ZoneMap) -> "DemandModel":
        """Fit the model by counting valid pickups. Each task shuffles one row per zone."""
        return cls.from_cells(zones.label(pickups).withColumn("n_trips", lit(1)), zones)

    @classmethod
    def from_cells(
        cls, cells: DataFrame, zones: ZoneMap, periods: DataFrame | None = None
    ) -> "DemandModel":
        """Build a model by aggregating rows of `zone_id`, `time_slot`, `day_no` and `n_trips`.

        If `periods` (a DataFrame of key values) is given, the result holds one model per row.
        """
        keys = () if periods is None else tuple(periods.columns)
        model_rows = (
            cells.sparkSession.range(1, numPartitions=1) if periods is None else periods
        )
        # Placeholder rows give empty zones a profile without affecting the counts.
        placeholders = model_rows.select(*keys, zones.each_id())
        padded = cells.select(*keys, "zone_id", *TIME_KEYS, "n_trips").unionByName(
            placeholders, allowMissingColumns=True
        )
        profiles = padded.groupBy(*keys, "zone_id").agg(
            total("n_trips").alias("n_trips"),
            _conditional_sums(f"time_slot = {slot}" for slot in SLOTS).alias("by_slot"),
            _conditional_sums(f"day_no = {day}" for day in DAY_NUMBERS).alias("by_day"),
        )
        return cls(zones, profiles, keys)

    @classmethod
    def from_counts(cls, counts: DataFrame, zones: ZoneMap) -> "DemandModel":
        """Rebuild a model from the output of `counts`."""
        feature_aggs = [
            _conditional_sums(
                f"feature = '{feature}' AND value = '{value}'" for value in values
            ).alias(column)
            for feature, (column, values) in _FEATURES.items()
        ]
        total_trips = total("n_trips", col("feature") == "all").alias("n_trips")
        return cls(zones, counts.groupBy("zone_id").agg(total_trips, *feature_aggs))

    def plus(self, other: "DemandModel") -> "DemandModel":
        """Merge two models by summing their counts. Both must use the same zone map."""
        if other.zones != self.zones:
            raise ModelError("counts taken under different zone maps cannot be added")
        combined = self.profiles.unionByName(other.profiles)
        return replace(
            self,
            profiles=combined.groupBy(*self.keys, "zone_id").agg(
                *_transform_counts(F.sum)
            ),
        )

    def of_other_periods(self) -> "DemandModel":
        """Return a model for each period, trained on all other periods."""
        return self._of_periods_around(Window.partitionBy("zone_id"))

    def of_earlier_periods(self) -> "DemandModel":
        """Return a model for each period, trained on all earlier periods."""
        return self._of_periods_around(
            Window.partitionBy("zone_id").orderBy(*self.keys)
        )

    def counts(self) -> DataFrame:
        """Return counts in long format: per zone, a total (feature 'all') and a row per slot and weekday with trips."""
        counts = self._by_value().filter(
            (col("n_with_value") > 0) | (col("feature") == "all")
        )
        return counts.select(
            *self.keys,
            "zone_id",
            "feature",
            "value",
            col("n_with_value").alias("n_trips"),
        )

    def likelihoods(self, alpha: float = ALPHA) -> DataFrame:
        """Return each zone's prior and its smoothed likelihood for every slot and weekday seen in training."""
        feature_counts = self._by_value().filter(col("feature") != "all")
        value_window = Window.partitionBy(*self.keys, "feature", "value")
        zone_window = Window.partitionBy(*self.keys, "feature", "zone_id")
        likelihood = bayes.likelihood(
            col("n_with_value"),
            col("n_trips"),
            col("vocabulary"),
            _validate_alpha(alpha),
        )
        return (
            feature_counts.withColumn(
                "prior", ratio("n_trips", F.sum("n_trips").over(value_window))
            )
            .withColumn("occurs", F.sum("n_with_value").over(value_window) > 0)
            .filter("occurs")
            .withColumn("vocabulary", F.count("*").over(zone_window))
            .select(
                *self.keys,
                "zone_id",
                "feature",
                "value",
                "vocabulary",
                "prior",
                likelihood.alias("likelihood"),
            )
        )

    def scores(
        self, alphas: Sequence[float] = (ALPHA,), with_unknown: bool = False
    ) -> DataFrame:
        """Score and rank every zone for each slot, day and smoothing value.

        Each row has `score`, `probability` (the score normalised across zones), `zone_rank` (by score,
        then id), `is_best` (true for all zones tied for first), `n_total` (the training trip count)
        and `is_known` (true if both the slot and the day were seen in training). Empty zones score 0.
        """
        exploded_alphas = explode(
            nested_literal(
                [_validate_alpha(alpha) for alpha in alphas], "array<double>"
            )
        )
        score_inputs = self._evidence(with_unknown).withColumn("alpha", exploded_alphas)
        scored = score_inputs.withColumn(
            "score", demand_score("n_in_slot", "n_slots", col("alpha"))
        )
        window = Window.partitionBy(*self.keys, *TIME_KEYS, "alpha")
        ranking_cols = {
            "probability": ratio("score", F.sum("score").over(window)),
            "is_best": col("score") == F.max("score").over(window),
            "zone_rank": row_number().over(window.orderBy(desc("score"), "zone_id")),
        }
        projected = scored.select(
            *self.keys,
            *TIME_KEYS,
            "alpha",
            "zone_id",
            "n_trips",
            "n_total",
            "is_known",
            "score",
        )
        return projected.withColumns(ranking_cols)

    def predictions(self, alphas: Sequence[float] = (ALPHA,)) -> DataFrame:
        """Return the `predicted` zone and `n_total` for each slot, day and smoothing value."""
        top_ranked = self.scores(alphas).filter(col("zone_rank") == 1)
        return top_ranked.select(
            *self.keys,
            *TIME_KEYS,
            "alpha",
            "n_total",
            col("zone_id").alias("predicted"),
        )

    def answers(self, alpha: float = ALPHA) -> DataFrame:
        """Build a broadcastable prediction lookup table with one row per slot and day, including unknown values.

        Columns: `best_zones` (ascending), `best_score`, `top_three`, `is_known` and `all_scores`
        (in zone map order).
        """
        top_zone = when(col("zone_rank") <= TOP_ZONES, struct("zone_rank", "zone_id"))
        return (
            self.scores([alpha], with_unknown=True)
            .groupBy(*self.keys, *TIME_KEYS)
            .agg(
                sort_array(collect_list(when(col("is_best"), col("zone_id")))).alias(
                    "best_zones"
                ),
                F.max("score").alias("best_score"),
                sort_array(collect_list(top_zone))["zone_id"].alias("top_three"),
                F.max("is_known").alias("is_known"),
                sort_array(collect_list(struct("zone_id", "score")))["score"].alias(
                    "all_scores"
                ),
            )
        )

    def _evidence(self, with_unknown: bool) -> DataFrame:
        """Return the counts needed to score each combination of zone, slot and day."""
        unknown = [UNKNOWN] if with_unknown else []
        time_grid = [
            {"time_slot": slot, "day_no": day}
            for slot in (*unknown, *SLOTS)
            for day in (*unknown, *DAY_NUMBERS)
        ]
        expanded = (
            self.profiles.withColumns(
                {
                    "slots_seen": _presence_bitmask("by_slot"),
                    "days_seen": _presence_bitmask("by_day"),
                }
            )
            .select(
                "*",
                inline(
                    nested_literal(
                        time_grid, "array<struct<time_slot: int, day_no: int>>"
                    )
                ),
            )
            .withColumns(
                {
                    "n_in_slot": _count_at("by_slot", "time_slot"),
                    "n_on_day": _count_at("by_day", "day_no"),
                }
            )
        )
        window = Window.partitionBy(*self.keys, *TIME_KEYS)
        return expanded.withColumns(
            {
                "n_total": F.sum("n_trips").over(window),
                "n_slots": bit_count(bit_or("slots_seen").over(window)),
                "n_days": bit_count(bit_or("days_seen").over(window)),
                "is_known": (F.max("n_in_slot").over(window) > 0)
                & (F.max("n_on_day").over(window) > 0),
            }
        )

    def _of_periods_around(self, window: WindowSpec) -> "DemandModel":
        counts = _transform_counts(lambda count: F.sum(count).over(window) - count)
        return replace(
            self, profiles=self.profiles.select(*self.keys, "zone_id", *counts)
        )

    def _by_value(self) -> DataFrame:
        """Unpivot the profiles to one row per count, labelled by `feature` and `value`."""
        labels = [{"feature": "all", "value": "all"}]
        labels += [
            {"feature": name, "value": value}
            for name, (_, values) in _FEATURES.items()
            for value in values
        ]
        label = get(
            nested_literal(labels, "array<struct<feature: string, value: string>>"),
            "place",
        )
        counts = concat(array("n_trips"), *(column for column, _ in _FEATURES.values()))
        exploded = self.profiles.select(
            "*", posexplode(counts).alias("place", "n_with_value")
        )
        return exploded.withColumns(
            {"feature": label["feature"], "value": label["value"]}
        )


def aggregate_demand(
    pickups: DataFrame, zones: ZoneMap, *group_cols: Column | str
) -> DataFrame:
    """Count `n_trips` per cell (zone, slot and weekday). These counts suffice for training and evaluation."""
    return (
        zones.label(pickups)
        .groupBy(*group_cols, "zone_id", *TIME_KEYS)
        .agg(F.count("*").alias("n_trips"))
    )


def demand_score(
    time_count_col: str, time_cardinality_col: str, alpha: Column | float
) -> Column:
    """Compute the Naive Bayes score from `n_trips`, `n_total`, `n_on_day`, `n_days` and the two given columns."""
    counts = map(
        col,
        (
            "n_trips",
            "n_total",
            time_count_col,
            time_cardinality_col,
            "n_on_day",
            "n_days",
        ),
    )
    return when(col("n_trips") > 0, bayes.score(*counts, alpha)).otherwise(0.0)


def _validate_alpha(alpha: float) -> float:
    if not alpha > 0:
        raise ValueError(f"the smoothing value must be positive, not {alpha}")
    return float(alpha)


def _conditional_sums(conditions: Iterable[str]) -> Column:
    return array(
        *(expr(f"sum(if({condition}, n_trips, 0))") for condition in conditions)
    )


def _transform_counts(func: Callable[[Column], Column]) -> list[Column]:
    """Apply `func` to `n_trips` and to each element of a profile's count arrays."""
    arrays = [
        array(*(func(col(column)[i]) for i in range(len(values)))).alias(column)
        for column, values in _FEATURES.values()
    ]
    return [func(col("n_trips")).alias("n_trips"), *arrays]


def _count_at(counts_col: str, index_col: str) -> Column:
    return coalesce(get(counts_col, col(index_col) - 1), lit(0))


def _presence_bitmask(counts_col: str) -> Column:
    """Build a bitmask with one bit per category, set if the zone has any trips in that category."""
    return aggregate(
        counts_col, lit(0), lambda mask, count: mask * 2 + (count > 0).cast("int")
    )
