"""Helpers for reading and writing small files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._locate(pattern)) or ()
        ]

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, record: dict) -> None:
        """Atomically write a record to a new JSON file."""
        staging_name = _generate_staging_name()
        stream = self._fs.create(self._locate(staging_name), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self._publish(staging_name, name)

    def create_parquet(self, name: str, df: DataFrame) -> None:
        """Atomically write a small DataFrame to a single new Parquet file."""
        staging_name = _generate_staging_name()
        df.coalesce(1).write.parquet(f"{self.path}/{staging_name}")
        (part_file,) = self.names(f"{staging_name}/*.parquet")
        self._publish(f"{staging_name}/{part_file}", name)

    def _publish(self, staging_name: str, name: str) -> None:
        if self.exists(name) or not self._fs.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise FileExistsError(f"another run has already written {self.path}/{name}")


def require_new_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `FileExistsError` if it exists. Jobs call this up front to fail fast."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"the output folder {path} already exists")
    return path


def _generate_staging_name() -> str:
    """Generate a unique staging name. The leading underscore makes Spark readers skip it."""
    return f"_draft-{uuid.uuid4().hex}"
