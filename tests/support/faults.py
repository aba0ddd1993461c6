"""Fault injection helpers for simulating job failures and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from kerbside.sources.files import Folder


@contextmanager
def stopped(when: str) -> Iterator[None]:
    """Fail the enclosed job immediately 'before' or 'after' it publishes its next version or model."""
    original_publish = Folder._publish

    def fail_on_publish(folder: Folder, staging_path: str, name: str) -> None:
        if when == "after":
            original_publish(folder, staging_path, name)
        raise RuntimeError("stopped by the test")

    with patch.object(Folder, "_publish", fail_on_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
