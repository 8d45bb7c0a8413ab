"""Parquet tables with atomic writes, on any file system Spark supports.

Each write goes to a new versioned subdirectory and becomes visible only once its commit marker
exists. Files are never renamed, overwritten or deleted, so a job that fails at any point leaves
committed data readable, and a DataFrame read before a write is unaffected by it. A table supports
only one writer at a time.

A write may carry a *tag*, such as a streaming batch id. A second write with the same tag is
skipped, which makes replays idempotent.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from poolstay.functions import alias_exprs
from poolstay.operators.joins import lookup_join
from poolstay.session import PARQUET_OPTIONS, resolve_hadoop_path
from poolstay.sources.pruning import Bucketing, PruningBounds

Selection = Callable[[DataFrame], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot"
_INCREMENT = "increment"
# A row's commit version, parsed from the prefix of its commit directory name.
_COMMIT_VERSION = rf"int(regexp_extract(_metadata.file_path, r'.*/(\d+)-(?:{_SNAPSHOT}|{_INCREMENT})-', 1))"


@dataclass(frozen=True, order=True)
class _Commit:
    number: int
    kind: str
    tag: str
    path: str


@dataclass(frozen=True)
class Table:
    """A table that supports appends and full overwrites.

    With a declared ``schema``, a missing table reads as empty. If ``bucketing`` is also set, each write
    is partitioned by bucket and sorted by position, enabling partition pruning and data skipping.

    By default a write first shuffles rows by bucket to minimise the file count. With
    ``gather=False`` the shuffle is skipped and every task writes its own file per bucket, which
    suits wide rows read directly from files.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    bucketing: Bucketing | None = None

    def exists(self) -> bool:
        """Return whether the table has any commit, including an empty one."""
        return bool(self._writes())

    def tags(self) -> list[str]:
        """Return the commit tags, oldest first."""
        return [commit.tag for commit in self._writes() if commit.tag]

    def read(self, bounds: PruningBounds | None = None) -> DataFrame:
        """Read the current version of the table, optionally pruned to ``bounds``."""
        return self._load(self._live(), bounds)

    def written(self, tag: str) -> DataFrame:
        """Read the rows committed with ``tag``."""
        return self._load([commit for commit in self._writes() if commit.tag == tag])

    def create(self) -> None:
        """Create an empty table if it does not exist. Requires a declared schema."""
        if not self.exists():
            self._commit(self._next_write([], _SNAPSHOT, ""))

    def replace(
        self, df: DataFrame, tag: str = "", *, gather: bool = True
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(self._conform(df), _SNAPSHOT, tag, gather)

    def append(self, df: DataFrame, tag: str = "", *, gather: bool = True) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the written rows."""
        return self._write(self._conform(df), _INCREMENT, tag, gather)

    def insert_missing(
        self,
        df: DataFrame,
        key_exprs: Sequence[str],
        bounds: PruningBounds | None = None,
        tag: str = "",
    ) -> DataFrame:
        """Append the rows whose key is not already in the table and return the written rows.

        ``key_exprs`` lists SQL expressions; a key with a null component never matches. ``bounds`` limits
        the scan to the range that could contain a match, avoiding a join against the full history.
        """
        join_keys = {
            f"_key{index}": key_expr for index, key_expr in enumerate(key_exprs)
        }
        existing_keys = self.read(bounds).select(*alias_exprs(**join_keys)).distinct()
        return self.append(
            df.select("*", *alias_exprs(**join_keys))
            .join(existing_keys, list(join_keys), "left_anti")
            .drop(*join_keys),
            tag,
        )

    def superseded(self) -> list[str]:
        """List the directories superseded by a later snapshot. They can be deleted once no query reads them."""
        active_commits = self._live()
        return [
            commit.path for commit in self._writes() if commit not in active_commits
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df if self.schema is None else df.to(StructType.fromDDL(self.schema))

    def _write(
        self, df: DataFrame, kind: str, tag: str, gather: bool = True
    ) -> DataFrame:
        if not re.fullmatch(r"[\w-]*", tag, re.ASCII):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        history = self._writes()
        commit = next((commit for commit in history if tag and commit.tag == tag), None)
        if commit is None:
            commit = self._next_write(history, kind, tag)
            if self.bucketing:
                bucketed_df = df.select(
                    "*",
                    *alias_exprs(
                        bucket=self.bucketing.bucket, _position=self.bucketing.position
                    ),
                )
                partitioned_df = (
                    bucketed_df.hint("rebalance", "bucket") if gather else bucketed_df
                )
                sorted_df = partitioned_df.sortWithinPartitions("bucket", "_position")
                sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(
                    "bucket"
                ).parquet(commit.path)
            else:
                df.write.options(**PARQUET_OPTIONS).parquet(commit.path)
            self._commit(commit)
        return self._load(
            [commit], schema=self.schema or df.schema.toNullable().toDDL()
        )

    def _next_write(self, history: Sequence[_Commit], kind: str, tag: str) -> _Commit:
        version = history[-1].number + 1 if history else 1
        return _Commit(
            version,
            kind,
            tag,
            f"{self.path}/{version:08d}-{kind}-{uuid.uuid4().hex[:12]}-{tag}",
        )

    def _commit(self, commit: _Commit) -> None:
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{commit.path}/{_COMMIT_MARKER}"
        )
        file_system.create(marker_path, False).close()

    def _find(self, pattern: str) -> list[list[str]]:
        """Return ``[directory, name]`` for each entry in the commit directories that matches a glob pattern."""
        file_system, glob_path = resolve_hadoop_path(
            self.spark, f"{self.path}/*/{pattern}"
        )
        return [
            status.getPath().toString().split("/")[-2:]
            for status in file_system.globStatus(glob_path) or ()
        ]

    def _writes(self) -> list[_Commit]:
        commits = []
        for directory, _ in self._find(_COMMIT_MARKER):
            version, kind, _, tag = directory.split("-", 3)
            commits.append(_Commit(int(version), kind, tag, f"{self.path}/{directory}"))
        return sorted(commits)

    def _live(self) -> list[_Commit]:
        """Return the latest snapshot, if any, and the incremental commits after it."""
        commits = self._writes()
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
            default=0,
        )
        return commits[start:]

    def _load(
        self,
        commits: Sequence[_Commit],
        bounds: PruningBounds | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        return self._load_numbered(commits, bounds, schema or self.schema).drop(
            "_write"
        )

    def _load_numbered(
        self,
        commits: Sequence[_Commit],
        bounds: PruningBounds | None,
        schema: str | None,
    ) -> DataFrame:
        """Read the given commits, adding each row's commit version as the ``_write`` column."""
        paths = [commit.path for commit in commits]
        if bounds and paths:
            # Also read files outside the bucket directories; they were written before the table was bucketed.
            patterns = ",".join(
                ["part-*", *(f"bucket={bucket}" for bucket in bounds.buckets)]
            )
            commit_paths = set(paths)
            matches = (
                (f"{self.path}/{directory}", name)
                for directory, name in self._find(f"{{{patterns}}}")
            )
            paths = [
                f"{directory}/{name}"
                for directory, name in matches
                if directory in commit_paths
            ]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            # LIMIT 0 lets the optimizer detect the empty relation and eliminate joins against it.
            return self.spark.sql(
                f"SELECT row.*, 0 AS _write FROM (SELECT NULL::struct<{schema}> AS row) LIMIT 0"
            )
        reader = self.spark.read.option("recursiveFileLookup", True)
        if schema:
            reader = reader.schema(f"{schema}, _position bigint" if bounds else schema)
        df = reader.parquet(*paths).selectExpr("*", f"{_COMMIT_VERSION} AS _write")
        return (
            df.filter(f"_position IS NULL OR {bounds.covers('_position')}").drop(
                "_position"
            )
            if bounds
            else df
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A last-write-wins table with one row per key. Its ``bucketing`` must use only key columns.

    An upsert stores only the changed rows, which are merged with the latest snapshot on read. After
    ``max_increments`` upserts, if set, the table is compacted into a new snapshot to keep reads fast.
    """

    key: Sequence[str]
    max_increments: int | None = 32

    def read(self, bounds: PruningBounds | None = None) -> DataFrame:
        return self._latest(bounds, lambda df: df)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns must be key columns that determine the bucket."""
        distinct_keys = keys_df.distinct()
        bounds = (
            self.bucketing.reach(keys_df) if self.bucketing and self.exists() else None
        )
        return self._latest(
            bounds,
            lambda df: lookup_join(
                df, distinct_keys, distinct_keys.columns, "left_semi"
            ),
        )

    def upsert(
        self, df: DataFrame, tag: str = "", delete: DataFrame | None = None
    ) -> DataFrame:
        """Atomically upsert ``df`` and delete the keys in ``delete``, which must not also appear in ``df``.

        Returns the written rows: the upserted rows, plus the deleted keys with null values.
        """
        changes = self._conform(df)
        if delete is not None:
            tombstones = delete.select(*self.key, *alias_exprs(_deleted="true"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written_df = self._write(changes, _INCREMENT, tag)
        if (
            self.max_increments
            and sum(commit.kind == _INCREMENT for commit in self._live())
            >= self.max_increments
        ):
            self.replace(self.read())
        return written_df

    def _latest(self, bounds: PruningBounds | None, key_filter: Selection) -> DataFrame:
        """Return the latest row per key. ``key_filter`` filters on key columns and runs before deduplication."""
        active_commits = self._live()
        snapshot = key_filter(
            self._load(
                [commit for commit in active_commits if commit.kind == _SNAPSHOT],
                bounds,
            )
        )
        increments = [commit for commit in active_commits if commit.kind == _INCREMENT]
        if not increments:
            return snapshot
        changes = key_filter(
            self._load_numbered(increments, bounds, f"{self.schema}, _deleted boolean")
        )
        if len(increments) > 1:
            version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _write DESC)"
            changes = changes.select("*", *alias_exprs(_age=version_rank)).filter(
                "_age = 1"
            )
        unchanged_df = lookup_join(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes.filter("_deleted IS NULL").select(*snapshot.columns)
        )
