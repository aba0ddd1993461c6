"""Size limits for models and summaries that are collected or broadcast.

Exceeding a limit raises an error instead of truncating. Callers with more memory can increase it in the session config.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from kerbside.errors import ModelError


class Limit(NamedTuple):
    setting: str
    default: int
    what: str

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def check(self, spark: SparkSession, count: int) -> None:
        if count > (max_count := self.value(spark)):
            raise ModelError(
                f"more than {max_count} {self.what}; set {self.setting} to allow that"
            )


MAX_ZONES = Limit("spark.kerbside.maxZones", 2000, "zones in the map")
MAX_CLASSES = Limit("spark.kerbside.maxClasses", 64, "classes in the surcharge model")
MAX_GROUPS = Limit("spark.kerbside.maxGroups", 2048, "groups to select from")
