"""Merge-on-read upserts on plain Parquet, for tables that are updated a few rows at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bidslate.functions.dates import period_start
from bidslate.functions.literals import is_one_of
from bidslate.operators.relational import (
    with_sql_columns,
    join_null_safe,
    over_clause,
    union_all,
)
from bidslate.operators.skew import disable_broadcast
from bidslate.sources.keys import KeySet, key_hash_expr
from bidslate.sources.warehouse import Warehouse

SNAPSHOT_INTERVAL = 16


class WeeklyPartitioner(NamedTuple):
    """Partitions rows by the `week` of their `day`, so a lookup reads only the weeks that contain its keys.

    If the day cannot be derived from the lookup columns, `index_by` must list those columns, and their hashes are
    indexed by week. Rows with a null day are read by every lookup, which suits keys that appear in every batch.
    """

    day: str
    index_by: Sequence[str] = ()

    @property
    def week(self) -> str:
        return period_start(self.day, "week")


class UpsertTable:
    """A keyed table stored as versioned change sets, where the latest version of each key wins.

    A commit is atomic and writes only the changed rows. Committing a version again overwrites it, so a step that
    reads `before` its own version is idempotent. Every `snapshot_every` commits a full snapshot is also written,
    which bounds the number of change sets a reader merges; older versions are then no longer read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        filing: WeeklyPartitioner | None = None,
    ):
        self._folder = warehouse.within(name)
        self._schema = StructType.fromDDL(
            f"{schema}, deleted boolean, version bigint, week date"
        )
        self._filing = filing
        self._snapshot_every = snapshot_every
        self.columns = self._schema.names[:-3]
        self.keys = list(keys)
        self.values = [column for column in self.columns if column not in keys]

    def commit(self, version: int, df: DataFrame, deleted: str = "FALSE") -> None:
        """Upsert the rows of `df`, which must be unique by key, and delete those matching the `deleted` predicate."""
        self._write("changes", version, df, deleted)
        # Rewrite any snapshot left by an earlier attempt at this version, as it may be stale.
        versions_by_kind = self._parts(version)
        versions_by_kind["changes"].append(version)
        if len(versions_by_kind["changes"]) >= self._snapshot_every:
            self._write(
                "snapshots",
                version,
                self._newest(self._history(versions_by_kind), versions_by_kind),
                "FALSE",
            )

    def newest_version(self) -> int | None:
        return max(
            (
                version
                for versions in self._parts(None).values()
                for version in versions
            ),
            default=None,
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows of one commit, including the `deleted` flag."""
        return self._folder.read("changes", self._schema, [{"version": version}]).drop(
            "version", "week"
        )

    def read(
        self, before: int | None = None, among: str = "TRUE", only: KeySet | None = None
    ) -> DataFrame:
        """Read the table as of the latest version below `before`.

        The `among` predicate and the `only` key filter are applied to stored rows before versions are merged.
        """
        versions_by_kind = self._parts(before)
        history_df = self._history(versions_by_kind).filter(among)
        if only and any(versions_by_kind.values()):
            history_df = only.restrict(
                history_df.filter(self._may_hold(only, versions_by_kind))
            )
        return self._newest(history_df, versions_by_kind).selectExpr(*self.columns)

    def join_current(
        self, df: DataFrame, before: int, only: KeySet | None = None, how: str = "left"
    ) -> DataFrame:
        """Add a `stored` struct of the current values for each row's key, or null. `only` must cover `df`'s keys."""
        current_df = self.read(before, only=only).selectExpr(
            *self.keys, f"struct({', '.join(self.values)}) AS stored"
        )
        return join_null_safe(df, disable_broadcast(current_df), self.keys, how)

    def _write(self, kind: str, version: int, df: DataFrame, deleted: str) -> None:
        cast_exprs = (
            f"CAST({name} AS {self._schema[name].dataType.simpleString()}) AS {name}"
            for name in self.columns
        )
        version_path = f"{kind}/version={version}"
        output_df = df.selectExpr(*cast_exprs, f"{deleted} AS deleted")
        if not (partitioner := self._filing):
            self._folder.replace(version_path, output_df)
            return
        self._folder.replace(
            version_path,
            with_sql_columns(output_df, week=partitioner.week).hint(
                "rebalance", "week"
            ),
            ["week"],
        )
        if partitioner.index_by:
            written_df = self._history({kind: [version]}).filter("week IS NOT NULL")
            hashes_df = written_df.selectExpr(
                f"{key_hash_expr(partitioner.index_by)} AS key_hash", "week"
            )
            self._folder.replace(f"index/{version_path}", hashes_df.distinct())

    def _may_hold(self, only: KeySet, versions_by_kind: dict[str, list[int]]) -> str:
        """Build a partition pruning predicate for the weeks that may contain any version of the keys in `only`."""
        if not (partitioner := self._filing):
            return "TRUE"
        if partitioner.index_by:
            index_df = self._history(
                versions_by_kind, "index/", "key_hash bigint, week date, version bigint"
            )
            weeks = only.found_in(index_df, "week")
        else:
            weeks = only.rows.selectExpr(f"collect_set({partitioner.week})").first()[0]
        return f"week IS NULL OR {is_one_of('week', weeks)}"

    def _parts(self, before: int | None) -> dict[str, list[int]]:
        """Return the versions to merge below `before`: the latest committed snapshot, if any, and later commits."""

        def iter_committed_versions(kind: str, after: int) -> Iterator[int]:
            for version in sorted(
                map(int, self._folder.partition_values(kind)), reverse=True
            ):
                is_in_range = version > after and (before is None or version < before)
                if is_in_range and self._folder.is_finished(kind, {"version": version}):
                    yield version

        snapshot_version = next(iter_committed_versions("snapshots", -1), -1)
        return {
            "snapshots": [snapshot_version] if snapshot_version >= 0 else [],
            "changes": list(iter_committed_versions("changes", snapshot_version)),
        }

    def _history(
        self,
        versions_by_kind: dict[str, list[int]],
        prefix: str = "",
        schema: str | None = None,
    ) -> DataFrame:
        dfs = [
            self._folder.read(
                prefix + kind,
                schema or self._schema,
                [{"version": version} for version in versions],
            )
            for kind, versions in versions_by_kind.items()
            if versions
        ]
        return union_all(dfs) if dfs else self._folder.read("changes", self._schema, [])

    def _newest(
        self, df: DataFrame, versions_by_kind: dict[str, list[int]]
    ) -> DataFrame:
        if sum(map(len, versions_by_kind.values())) > 1:
            df = with_sql_columns(
                df, age=f"row_number() {over_clause(self.keys, 'version DESC')}"
            ).filter("age = 1")
        return df.filter("NOT deleted")
