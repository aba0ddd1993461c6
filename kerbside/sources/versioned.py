"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet cannot be updated in place without exposing a partially written table.
Each write therefore goes to a new folder, and a small numbered manifest, written last, lists
the folders that make up each table. A job that fails before then leaves the previous version intact.
Files are never overwritten or deleted.
"""

import bisect
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbside.sources.files import Folder
from kerbside.sources.tables import create_local_df

# Longer folder lists are replaced by a reference to the last version that lists them,
# so manifests stay small no matter how long a stream keeps appending.
MAX_LISTED_FOLDERS = 64
FOLDERS_PER_TIER = 32
_UNPARTITIONED = ""


class VersionedTables:
    """Versioned tables stored under `path`, each with a declared schema. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schemas = schemas

    def latest(self) -> "Version":
        """Return the latest committed version, or one with empty tables if nothing has been committed."""
        return self.version(self._latest_number())

    def version(self, number: int) -> "Version":
        """Return the given version. Version numbers start at 1."""
        return Version(self, number, self._record(number))

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Yield a draft of the next version and commit it only if the block exits without an error."""
        number = self._latest_number()
        manifest = self._record(number)
        yield Draft(self, number + 1, manifest)
        self.folder.create_json(_manifest_path(number + 1), manifest)

    def merge_folders(self, table: str, prefix: str = "", tier: int = 0) -> None:
        """Run tiered compaction, merging each full tier into a single folder in the next tier.

        A tier is a partition named `prefix` followed by the zero-based tier number.
        """
        current_tier = f"{prefix}{tier}"
        next_tier = f"{prefix}{tier + 1}"
        if len(self.latest().folders(table, [current_tier])) >= FOLDERS_PER_TIER:
            with self.update() as draft:
                draft.append(
                    table,
                    draft.read(table, [current_tier]).hint("rebalance"),
                    lit(next_tier),
                )
                draft.drop(table, [current_tier])
            self.merge_folders(table, prefix, tier + 1)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _record(self, number: int) -> dict:
        return (
            self.folder.read_json(_manifest_path(number))
            if number
            else {"tables": {}, "notes": {}}
        )


def _manifest_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


class Version:
    """A snapshot of the tables, with the writer's progress metadata in `notes`."""

    def __init__(self, tables: VersionedTables, number: int, manifest: dict):
        self._tables = tables
        self._entries: dict[str, dict[str, list[str | int]]] = manifest["tables"]
        self.number = number
        self.notes: dict = manifest["notes"]

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition names in lexicographic order, or an empty list if it was never written."""
        return sorted(self._entries.get(table, {}))

    def folders(
        self, table: str, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return the Parquet folder paths of a table, optionally limited to the given partitions."""
        paths = []
        for part in (
            self.partitions(table) if partitions is None else map(str, partitions)
        ):
            pending = list(self._entries.get(table, {}).get(part, ()))
            while pending:
                entry = pending.pop()
                if isinstance(entry, int):
                    pending += self._tables.version(entry)._entries[table][part]
                else:
                    paths.append(f"{self._tables.folder.path}/{entry}")
        return paths

    def read(self, table: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table or the given partitions. Later commits do not affect the result."""
        spark = self._tables.spark
        schema = self._tables.schemas[table]
        paths = self.folders(table, partitions)
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )


class Draft(Version):
    """An uncommitted version that supports at most one write per table.

    `partition` must evaluate to a date, a number or a simple string. With `gather`, rows are rebalanced
    by partition before writing, so the file count depends on data size rather than the number of tasks.
    """

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        gather: bool = False,
    ) -> Version:
        """Append rows to a table and return a view of only the appended rows."""
        new_entries = self._write(table, df, partition, gather)
        table_entries = self._entries.setdefault(table, {})
        for part, folders in new_entries.items():
            existing = table_entries.get(part, [])
            table_entries[part] = (
                existing if len(existing) < MAX_LISTED_FOLDERS else [self.number - 1]
            ) + folders
        return Version(
            self._tables, self.number, {"tables": {table: new_entries}, "notes": {}}
        )

    def extend(self, table: str, df: DataFrame) -> Version:
        """Append to a table that is always read in full and partitioned by compaction tier (see `merge_folders`)."""
        return self.append(table, df, lit(0))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        gather: bool = False,
    ) -> None:
        """Overwrite an unpartitioned table, or only the partitions present in `df`."""
        self._entries.setdefault(table, {}).update(
            self._write(table, df, partition, gather)
        )

    def drop(self, table: str, partitions: Iterable[str]) -> None:
        """Drop partitions from this version onward without deleting their files."""
        for part in partitions:
            del self._entries[table][part]

    def _write(
        self, table: str, df: DataFrame, partition: Column | None, gather: bool
    ) -> dict[str, list[str]]:
        folder = self._tables.folder
        subdir = f"{table}/{self._attempt}"
        df = df.to(StructType.fromDDL(self._tables.schemas[table]))
        if partition is None:
            df.write.parquet(f"{folder.path}/{subdir}")
            return {_UNPARTITIONED: [subdir]}
        df = df.withColumn("part", partition)
        (df.hint("rebalance", "part") if gather else df).write.partitionBy(
            "part"
        ).parquet(f"{folder.path}/{subdir}")
        return {
            part.removeprefix("part="): [f"{subdir}/{part}"]
            for part in folder.names(f"{subdir}/part=*")
        }

    @cached_property
    def _attempt(self) -> str:
        """A unique folder name that avoids collisions with failed attempts at the same version."""
        return f"{self.number:010d}-{uuid.uuid4().hex[:12]}"
