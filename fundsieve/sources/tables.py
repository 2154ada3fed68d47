"""Result tables with atomic commits and support for idempotent reruns.

A table is a directory of numbered commits, each one an ordinary Spark write. A commit becomes
visible once Spark writes its ``_SUCCESS`` marker, so readers never see a partial write. Nothing is
ever overwritten, renamed or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsieve.errors import InputError
from fundsieve.plans.joins import lookup_join, prefilter_by_keys
from fundsieve.sources.filesystem import Folder

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(.+)")
_SNAPSHOT = "snapshot"


class _Commit(NamedTuple):
    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.label}"


class _Table:
    """A directory of commits. If ``schema`` is omitted, it is inferred from the data."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._path = folder
        self._folder = Folder(spark, folder)
        self._schema = schema
        self._format = file_format

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return bool(self._labelled(label))

    def version(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return next((commit.number for commit in self._commits()), 0)

    def last_commit(self) -> DataFrame:
        """Read the latest completed commit."""
        return self._load(list(islice(self._commits(), 1)))

    def _attempts(self) -> list[_Commit]:
        """List all commits, including incomplete ones, newest first."""
        matches = map(_COMMIT_NAME_PATTERN.fullmatch, reversed(self._folder.children()))
        return [_Commit(int(match[1]), match[2]) for match in matches if match]

    def _labelled(self, label: str) -> list[_Commit]:
        attempts = (attempt for attempt in self._attempts() if attempt.label == label)
        return list(filter(self._is_complete, attempts))

    def _commit_once(self, rows: DataFrame, label: str) -> DataFrame:
        existing_commits = self._labelled(label)
        return (
            self._load(existing_commits)
            if existing_commits
            else self._commit(rows, label)
        )

    def _is_complete(self, attempt: _Commit) -> bool:
        return self._folder.holds(f"{attempt.name}/_SUCCESS")

    def _commits(self) -> Iterator[_Commit]:
        """Iterate over completed commits, newest first, checking their markers lazily."""
        return filter(self._is_complete, self._attempts())

    def _commit(
        self, rows: DataFrame, label: str, **write_options: object
    ) -> DataFrame:
        """Write the next commit and return its rows, read back from storage."""
        if self._schema is None:
            self._schema = rows.schema
        attempts = self._attempts()
        commit = _Commit(attempts[0].number + 1 if attempts else 1, label)
        (
            rows.select(*self._schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .save(f"{self._path}/{commit.name}", self._format, **write_options)
        )
        return self._load([commit])

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise InputError(f"no table has been stored at {self._path}")
        paths = [f"{self._path}/{commit.name}" for commit in commits]
        return self._spark.read.load(paths, self._format, self._schema)


class SnapshotTable(_Table):
    """A table in which each commit is a full snapshot."""

    def replace(self, rows: DataFrame, **write_options: object) -> DataFrame:
        """Write ``rows`` as the new snapshot and return the committed rows."""
        return self._commit(rows, _SNAPSHOT, **write_options)

    def replace_once(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :meth:`replace`, but skip the write if ``label`` is already committed."""
        return self._commit_once(rows, label)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows`` by ``key``, rewriting the whole table, and return the new snapshot.

        ``rows`` is read twice, so it should be materialized.
        """
        if self.exists():
            unchanged_rows = lookup_join(
                self.read(), rows.select(*key), key, "left_anti"
            )
            rows = rows.unionByName(unchanged_rows)
        return self.replace(rows)

    def location(self) -> str:
        """Return the directory of the latest completed snapshot."""
        return f"{self._path}/{next(self._commits()).name}"

    def read(self) -> DataFrame:
        """Read the latest completed snapshot."""
        return self.last_commit()


class AppendOnlyTable(_Table):
    """A table in which each commit appends rows."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` atomically and return the committed rows."""
        return self._commit(rows, "rows")

    def append_once(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed, and return that commit's rows."""
        return self._commit_once(rows, label)

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and read back the rows with new keys. ``rows`` must be unique by ``key``."""
        if self.exists():
            existing_keys = prefilter_by_keys(
                self.read().select(*key), rows.select(*key)
            )
            rows = rows.join(existing_keys, list(key), "left_anti").select(
                *rows.columns
            )
        return self.append(rows)

    def read(self) -> DataFrame:
        """Read all completed commits."""
        completed = self._folder.children_holding("_SUCCESS")
        return self._load(
            [attempt for attempt in self._attempts() if attempt.name in completed]
        )
