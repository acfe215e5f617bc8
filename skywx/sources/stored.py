"""Partitioned Parquet tables that support in-place updates through atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skywx.sources.folders import SharedPath

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    progress: int | None = None


class StoredTable:
    """A single-writer table partitioned by a date or integer column.

    Spark's built-in overwrite deletes a partition before replacing it, so an interrupted merge
    would lose that partition's existing rows. Instead, each write goes to new
    ``_versions/<partition>=<value>/write=<id>`` directories and becomes visible only once a manifest
    in ``_commits`` lists them. :meth:`read` uses that manifest, while a plain Parquet reader sees
    no files rather than stale ones. ``partition_by`` is only required for writers.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._root = SharedPath(spark, path)
        self._versions = self._root / "_versions"
        commits = self._root.glob("_commits/*.json")
        self._commit = (
            _Commit(**json.loads((self._root / commits[-1]).read_text()))
            if commits
            else _Commit()
        )

    @property
    def version(self) -> int:
        """The number of committed writes; 0 if the table does not exist yet."""
        return self._commit.version

    @property
    def progress(self) -> int | None:
        """The input position as of the last commit, such as a micro-batch ID."""
        return self._commit.progress

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not change the returned DataFrame."""
        if not self.version:
            raise FileNotFoundError(f"no table at {self._root}")
        schema = StructType.fromJson(self._commit.schema)
        if not self._commit.folders:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        paths = [f"{self._versions}/{folder}" for folder in self._commit.folders]
        reader = self.spark.read.schema(schema).option("basePath", str(self._versions))
        return reader.parquet(*paths).select(schema.names)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions, pruning all others."""
        values = list(values)
        partition_column = F.col(self.partition_by)
        predicate = partition_column.isin(
            [value for value in values if value is not None]
        )
        return self.read().where(
            predicate | partition_column.isNull() if None in values else predicate
        )

    def writes_in(self, value) -> int:
        """Count the writes that make up a partition in the current version."""
        return sum(
            _partition_value(folder) == str(value) for folder in self._commit.folders
        )

    def last_written(self) -> set[str]:
        """Return the partition values written by the latest commit, as strings, without opening any files."""
        return {
            _partition_value(folder)
            for folder in self._commit.folders
            if _write_version(folder) == self.version
        }

    def append(
        self, df: DataFrame, progress: int | None = None, instead_of: Iterable = ()
    ) -> None:
        """Append ``df``, dropping the existing rows of the ``instead_of`` partitions in the same commit."""
        dropped_partitions = set(map(str, instead_of))
        retained_dirs = [
            folder
            for folder in self._commit.folders
            if _partition_value(folder) not in dropped_partitions
        ]
        self._publish(df, retained_dirs + self._write(df), progress)

    def replace(
        self,
        df: DataFrame,
        covers: Callable[[str], bool] = lambda value: False,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``.

        Partitions whose string value satisfies ``covers`` are cleared even if ``df`` has no rows for them.
        ``gather=False`` skips the rebalance, so every task writes a file to each partition it has rows for.
        """
        new_dirs = self._write(df, gather)
        replaced = {_partition_value(folder) for folder in new_dirs}
        retained_dirs = [
            folder
            for folder in self._commit.folders
            if (value := _partition_value(folder)) not in replaced
            and (value == _NULL_PARTITION or not covers(value))
        ]
        self._publish(df, retained_dirs + new_dirs)

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert by rewriting the affected partitions with ``combine`` applied to their rows and ``updates``."""
        if not self.version:
            self.replace(combine(updates))
            return
        updates = updates.persist()
        try:
            existing = self.read_partitions(self.partitions_of(updates))
            self.replace(
                combine(existing.unionByName(updates, allowMissingColumns=True))
            )
        finally:
            updates.unpersist()

    def unused_paths(self) -> list[str]:
        """List the stale paths left by superseded or interrupted writes, for a retention job to delete.

        Directories of the next version are excluded because that write may still be in progress.
        """
        unreferenced_dirs = sorted(
            set(self._versions.glob("*=*/write=*")) - set(self._commit.folders)
        )
        stale_dirs = [
            folder
            for folder in unreferenced_dirs
            if _write_version(folder) <= self.version
        ]
        commits = [
            name
            for name in self._root.glob("_commits/*.json")
            if name < _commit_file(self.version)
        ]
        return [f"{self._versions}/{folder}" for folder in stale_dirs] + [
            f"{self._root}/{name}" for name in commits
        ]

    def _write(self, df: DataFrame, gather: bool = True) -> list[str]:
        write_id = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        output_df = (
            df.hint("rebalance", self.partition_by) if gather else df
        ).withColumn("write", F.lit(write_id))
        output_df.write.mode("append").partitionBy(self.partition_by, "write").parquet(
            str(self._versions)
        )
        return self._versions.glob(f"*=*/write={write_id}")

    def _publish(
        self, df: DataFrame, folders: list[str], progress: int | None = None
    ) -> None:
        progress = self.progress if progress is None else progress
        commit = _Commit(self.version + 1, folders, df.schema.jsonValue(), progress)
        (self._root / _commit_file(commit.version)).create_text(
            json.dumps(asdict(commit))
        )
        self._commit = commit


def _commit_file(version: int) -> str:
    return f"_commits/{version:012}.json"


def _write_version(folder: str) -> int:
    return int(folder.partition("/write=v")[2].partition("-")[0])


def _partition_value(folder: str) -> str:
    return folder.partition("/")[0].partition("=")[2]
