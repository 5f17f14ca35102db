"""A data-skipping index for looking up log rows by session or auction id without scanning unrelated date partitions.

The index stores a 64-bit hash per id and day. A Bloom filter would be smaller, but with millions of ids per batch,
false positives would force a scan of every partition. Placeholder ids do occur in every partition, so their rows are
copied to separate tables.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame

from bidslate.functions.literals import is_one_of, translate
from bidslate.operators.relational import union_all
from bidslate.operators.skew import PLACEHOLDER_IDS
from bidslate.session import run_concurrently
from bidslate.settings import RunWindow
from bidslate.sources.inputs import filter_partitions
from bidslate.sources.keys import KeySet, key_hash_expr
from bidslate.sources.warehouse import Warehouse

# Maps each id type to its column name in each log that contains it.
ID_COLUMNS = {
    "session": {"auctions": "fs_session_id", "page_hits": "session_id"},
    "auction": {"auctions": "fs_auction_id", "wins": "auction_id"},
}


def placeholder_condition(column: str) -> str:
    """Return a SQL predicate that matches placeholder ids in `column`.

    A null `fs_session_id` matches, because auctions without a session id still form sessions. Other null ids do not.
    """
    return (
        f"coalesce({is_one_of(column, PLACEHOLDER_IDS)}, {column == 'fs_session_id'})"
    )


class LogIndex:
    """An index over a run window's `logs`. `indexed` maps days to index versions; other days are always scanned."""

    def __init__(
        self,
        warehouse: Warehouse,
        logs: Mapping[str, DataFrame],
        window: RunWindow,
        indexed: Mapping[date, int],
    ):
        self.logs = {name: filter_partitions(log, window) for name, log in logs.items()}
        self.window = window
        self._folder = warehouse.within("index")
        self._indexed = indexed
        self._days_without = cache(self._find_days_without)

    def write(self, days: Collection[date], version: int) -> None:
        """Build the index for `days` and write it as `version`."""
        logs = {
            name: log.filter(is_one_of("partition_date", days))
            for name, log in self.logs.items()
        }
        tables = {
            f"placeholder_{name}": _filter_placeholder_rows(name, log)
            for name, log in logs.items()
        }
        for id_type, columns in ID_COLUMNS.items():
            if columns.keys() <= logs.keys():
                tables[id_type] = union_all(
                    _hash_ids(logs[name], column) for name, column in columns.items()
                ).distinct()
        writes = (
            partial(self._folder.replace, f"{name}/version={version}", df)
            for name, df in tables.items()
        )
        run_concurrently(self._folder.spark, *writes)

    def rows(self, name: str, id_type: str, ids: KeySet) -> DataFrame:
        """Return the rows of the named log that match `ids`."""
        skipped_days = self._days_without(id_type, ids)
        log = self.logs[name]
        scanned_df = log.filter(
            is_one_of("partition_date", {*self.window.partitions} - skipped_days)
        )
        placeholder_df = self._read(f"placeholder_{name}", log, skipped_days)
        return ids.restrict(
            scanned_df.unionByName(placeholder_df), [ID_COLUMNS[id_type][name]]
        )

    def _find_days_without(self, id_type: str, ids: KeySet) -> set[date]:
        index = self._read(
            id_type, _hash_ids(self.logs["auctions"], "fs_session_id"), self._indexed
        )
        return self._indexed.keys() - ids.found_in(index, "partition_date")

    def _read(
        self, name: str, template_df: DataFrame, days: Collection[date]
    ) -> DataFrame:
        versions = {day: self._indexed[day] for day in days}
        schema = template_df.selectExpr("*", "0L AS version").schema
        stored = self._folder.read(
            name, schema, [{"version": version} for version in versions.values()]
        )
        return stored.filter(
            f"version = {translate('partition_date', versions)}" if days else "FALSE"
        ).drop("version")


def _hash_ids(log: DataFrame, column: str) -> DataFrame:
    non_placeholder_df = log.filter(f"NOT {is_one_of(column, PLACEHOLDER_IDS)}")
    return non_placeholder_df.selectExpr(
        f"{key_hash_expr([column])} AS key_hash", "partition_date"
    )


def _filter_placeholder_rows(name: str, log: DataFrame) -> DataFrame:
    return log.filter(
        " OR ".join(
            placeholder_condition(columns[name])
            for columns in ID_COLUMNS.values()
            if name in columns
        )
    )
