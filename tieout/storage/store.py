"""Tables with atomic commits, maintained by merge and streaming jobs.

Every write goes to a new directory and is committed by creating an empty marker of the same name in ``_commits``.
An interrupted job therefore leaves the previous version intact, a table can be rebuilt from itself, and concurrent
readers are unaffected. Nothing is deleted: an obsolete directory has its marker moved to ``_superseded`` and stays
until the owner's retention policy removes it. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tieout.functions.frames import null_safe_join, union_by_name
from tieout.schema import InputError
from tieout.storage.files import create_marker, list_names, move, without_wildcards

# Compact the table once a read would have to open more than this many directories.
MAX_FOLDERS_TO_MERGE = 24


class _Commit(NamedTuple):
    """A committed write, as encoded in its directory name.

    Its ``kind`` is ``whole``, ``changes``, ``batch<id>``, or ``since<version>`` for all batches from that version on.
    """

    version: str
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return "-".join(self)

    @property
    def covered(self) -> range:
        """The range of versions that this commit covers."""
        first_version = (
            0
            if self.kind == "whole"
            else self.kind[5:] if self.kind.startswith("since") else self.version
        )
        return range(int(first_version), int(self.version) + 1)

    def supersedes(self, previous: "_Commit") -> bool:
        return int(previous.version) in self.covered or (
            self.kind.startswith("batch") and self.kind == previous.kind
        )


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored in ``folder``.

    With a ``key``, later rows supersede earlier ones with the same key, unless all key columns are null. With a
    ``schema``, a table that was never written reads as empty.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str | None = None
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def current_folders(self) -> list[str]:
        """Return the data directories of the current snapshot. All others are superseded or uncommitted."""
        return [
            f"{self.folder}/{commit.name}"
            for commit in _get_active_commits(self._commits())
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        folders = self.current_folders()
        if len(folders) < 2 or not self.key:
            return self._scan(folders)
        commit_dfs = [
            self._scan([folder]).withColumn("_written", lit(index))
            for index, folder in enumerate(folders)
        ]
        updates_df = union_by_name(commit_dfs[1:]).dropna("all", subset=list(self.key))
        updated_keys_df = updates_df.select(
            *self.key, col("_written").alias("_changed")
        )
        is_superseded = col("_written") < col("_changed")
        active_df = null_safe_join(
            union_by_name(commit_dfs[:-1]),
            updated_keys_df,
            self.key,
            "left_anti",
            is_superseded,
        )
        return union_by_name([active_df, commit_dfs[-1]]).drop("_written")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, "whole")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. The rows are written as a delta and merged on read."""
        self._write(df, "changes")
        if len(self.current_folders()) > MAX_FOLDERS_TO_MERGE:
            self.replace(self.read())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, replacing any previous attempt with the same ``batch_id``."""
        commits = _get_active_commits(self._commits())
        kind = f"batch{batch_id}"
        # A stream only ever retries its last micro-batch, so stored batches are safe to compact once a new one arrives.
        if len(commits) >= MAX_FOLDERS_TO_MERGE and commits[-1].kind != kind:
            self._combine_latest(commits)
        self._write(df, kind)

    def _combine_latest(self, commits: list[_Commit]) -> None:
        """Compact the most recent commits.

        To limit write amplification, an older commit is rewritten only with at least as many newer batches as it holds.
        """
        to_compact = [commits.pop(), commits.pop()]
        while commits and len(commits[-1].covered) <= sum(
            len(commit.covered) for commit in to_compact
        ):
            to_compact.append(commits.pop())
        df = self._scan(
            [f"{self.folder}/{commit.name}" for commit in reversed(to_compact)]
        )
        self._write(df, f"since{to_compact[-1].covered.start}")

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-"))
            for name in list_names(self.spark, f"{self.folder}/_commits")
        ]

    def _write(self, df: DataFrame, kind: str) -> None:
        history = self._commits()
        commit = _Commit(
            f"{int(history[-1].version) + 1 if history else 1:08d}",
            kind,
            uuid.uuid4().hex[:12],
        )
        df.write.parquet(f"{self.folder}/{commit.name}")
        create_marker(self.spark, f"{self.folder}/_commits/{commit.name}")
        for superseded in sorted(
            set(history) - set(_get_active_commits([*history, commit]))
        ):
            move(
                self.spark,
                *(
                    f"{self.folder}/{marker_dir}/{superseded.name}"
                    for marker_dir in ("_commits", "_superseded")
                ),
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            if self.schema is None:
                raise InputError(f"Nothing has been published in {self.folder}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(
            list(map(without_wildcards, folders)),
            "parquet",
            self.schema,
            mergeSchema=True,
        )


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    active_commits = []
    for commit in commits:
        active_commits = [
            *(
                previous
                for previous in active_commits
                if not commit.supersedes(previous)
            ),
            commit,
        ]
    return active_commits
