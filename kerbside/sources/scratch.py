"""Scratch paths, checkpointing and caching for reusable intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.files import require_new_path


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="kerbside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/kerbside/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, output_path: str | None, prefix: str
) -> str:
    """Return `output_path`, which must not exist yet, or a new scratch path if none is given."""
    return (
        require_new_path(spark, output_path)
        if output_path
        else new_scratch_path(spark, prefix)
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared scratch directory, truncating its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
