"""Parquet tables with named, atomic commits.

Each commit is written to its own directory and becomes visible once a marker of the same name
exists in ``_commits``. A failed write leaves an orphaned directory that readers ignore, and a
commit whose name already exists is skipped. This makes loads and micro-batches idempotent
without a transactional table format. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from plumbline.operators.joins import prefilter
from plumbline.operators.ordering import build_data_skipping_filter
from plumbline.operators.sizes import broadcast_limit, estimated_bytes
from plumbline.sources.files import count_entries, create_marker, list_names
from plumbline.sources.literals import empty_table


class _Commit(NamedTuple):
    """A commit whose rows supersede those of all earlier commits numbered ``since`` or higher."""

    folder: str
    name: str
    since: int

    @classmethod
    def in_folder(cls, folder: str) -> "_Commit":
        _, since, _, name = folder.split("-", 3)
        return cls(folder, unquote(name), int(since))


class AppendTable:
    """A table to which each commit appends rows. Commits are numbered from 0."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._markers = f"{path}/_commits"
        self._known: list[_Commit] = []

    def commit_names(self) -> list[str]:
        """Return the names of all commits, oldest first."""
        return [commit.name for commit in self._commits()]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows in a new commit. No-op if ``name`` is already committed."""
        self.replace(name, df, since=len(self._commits()))

    def replace(self, name: str, df: DataFrame, since: int = 0) -> None:
        """Replace the rows from commit ``since`` onward in a new commit. No-op if ``name`` is already committed."""
        existing_commits = self._commits()
        if any(commit.name == name for commit in existing_commits):
            return
        folder = f"{len(existing_commits):010d}-{since}-{uuid.uuid4().hex[:8]}-{quote(name, safe='')}"
        df.select(*self.schema.names).to(self.schema).write.parquet(
            f"{self.path}/{folder}"
        )
        create_marker(self.spark, f"{self._markers}/{folder}")
        self._known = [*existing_commits, _Commit.in_folder(folder)]

    def read(self, since: int = 0) -> DataFrame:
        """Return a snapshot of the rows from commit ``since`` onward, unaffected by later commits."""
        commits, active_commits = self._commits(), []
        end = len(commits)
        while end > since:
            active_commits.append(commits[end - 1])
            end = commits[end - 1].since
        return self._scan(active_commits)

    def read_commit(self, *names: str) -> DataFrame:
        """Return the rows of the named commits."""
        return self._scan(
            [commit for commit in self._commits() if commit.name in names]
        )

    def _commits(self) -> list[_Commit]:
        # Markers are never deleted, so the cached commits are valid until the marker count changes.
        if count_entries(self.spark, self._markers) != len(self._known):
            self._known = [
                _Commit.in_folder(folder)
                for folder in list_names(self.spark, self._markers)
            ]
        return self._known

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{commit.folder}" for commit in commits]
        )


class KeyedTable:
    """A merge-on-read table with one row per key, in which each commit inserts, updates or deletes rows.

    A commit stores only the changed rows, and reads return the latest version of each key. To limit the
    number of versions, every ``compact_after`` commits are compacted into one, and the results are
    compacted in tiers of the same size. Full rewrites therefore become less frequent as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        if compact_after < 2:
            raise ValueError("It takes at least two commits to compact")
        self.keys = list(keys)
        self._compact_after = compact_after
        self._versions = AppendTable(
            spark, path, f"{schema}, _version int, _removed boolean"
        )

    def commit_names(self) -> list[str]:
        """Return the names of all commits, oldest first."""
        return self._versions.commit_names()

    def upsert(
        self, name: str, changes_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``changes_df`` and delete the keys in ``removed``. No-op if ``name`` is already committed.

        Keys must be unique across both inputs.
        """
        number = len(self.commit_names())
        versions_df = changes_df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            versions_df = versions_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
        versions_df = versions_df.withColumn("_version", lit(number))

        since = self._compacted_since(number)
        if since < number:
            existing_df = self._versions.read(since)
            versions_df = self._newest(
                existing_df.unionByName(versions_df.select(*existing_df.columns))
            )
        output_df = versions_df if since > 0 else versions_df.where("NOT _removed")
        self._versions.replace(name, output_df.sortWithinPartitions(*self.keys), since)

    def read(self, needed: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits.

        ``needed`` lists values of the leading key columns. Rows with other values may be pruned, so a
        small load avoids shuffling a large table and, because the files are sorted, skips most of the scan.
        """
        versions_df = self._versions.read()
        if needed is not None and estimated_bytes(versions_df) > broadcast_limit(
            versions_df.sparkSession
        ):
            versions_df = prefilter(
                versions_df.where(build_data_skipping_filter(needed, self.keys[0])),
                needed,
            )
        return _drop_tombstones(
            self._newest(versions_df) if len(self.commit_names()) > 1 else versions_df
        )

    def read_commit(self, name: str) -> DataFrame:
        """Return the rows inserted or updated by the named commit."""
        return _drop_tombstones(
            self._versions.read_commit(name).where(
                col("_version") == self.commit_names().index(name)
            )
        )

    def _compacted_since(self, number: int) -> int:
        span = 1
        while (number + 1) % (span * self._compact_after) == 0:
            span *= self._compact_after
        return number + 1 - span

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            versions_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.where("NOT _removed").drop("_version", "_removed")
