"""Change detection for sessions affected by new log rows or a shifted run window."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from bidslate.functions.literals import is_one_of
from bidslate.operators.auctions import PARSED_COLUMNS, parse_auctions, with_host
from bidslate.operators.relational import aggregate, union_all
from bidslate.operators.skew import get_shuffle_partitions
from bidslate.plans.logs import WindowedLogs
from bidslate.session import run_concurrently
from bidslate.settings import RunWindow
from bidslate.sources.inputs import InputReader
from bidslate.sources.keys import KeySet
from bidslate.sources.warehouse import Warehouse, scratch_folder
from bidslate.streaming.log_index import LogIndex
from bidslate.streaming.runner import drain, write_batch_by_day


@dataclass(frozen=True)
class FeedCheckpoint:
    """The input state reflected in the tables as of `version`.

    Covers the streamed log through `batch`, and the other logs at the daily row `counts` recorded with the last
    `files` fingerprint. Only the `days` of the run window are in scope, and `indexed` maps each of them to the version
    that last indexed it.
    """

    version: int = -1
    batch: int = -1
    days: list[str] = field(default_factory=list)
    lookups: str = ""
    files: str = ""
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    indexed: dict[str, int] = field(default_factory=dict)

    def changes_since(
        self, previous: FeedCheckpoint, streamed_log: str
    ) -> dict[str, str] | None:
        """Return a SQL predicate per log that matches the rows that entered or left scope since `previous`.

        Return None if a full recompute is needed: on the first run, after a lookup change, or after rows were deleted.
        """
        prior_counts = [
            (log, day, days.get(day, 0))
            for log, days in previous.counts.items()
            for day in previous.days
        ]
        if self.lookups != previous.lookups or any(
            self.counts[log].get(day, 0) < count for log, day, count in prior_counts
        ):
            return None
        window_diff = set(self.days) ^ set(previous.days)
        changed_days = {
            log: window_diff
            | {
                day
                for day in self.days
                if days.get(day) != previous.counts[log].get(day)
            }
            for log, days in self.counts.items()
        }
        conditions = {
            log: _build_arrival_filter(days) for log, days in changed_days.items()
        }
        return {
            **conditions,
            streamed_log: f"batch > {previous.batch} OR {_build_arrival_filter(window_diff)}",
        }

    def still_indexed(
        self, previous: FeedCheckpoint, batch_days: Collection[str]
    ) -> dict[str, int]:
        """Return the index version of each indexed day in the window that has no new rows in any log."""
        changed_days = {
            day
            for log, days in self.counts.items()
            for day in days
            if days[day] != previous.counts[log].get(day)
        }
        return {
            day: previous.indexed[day]
            for day in previous.indexed.keys() & self.days
            if day not in {*changed_days, *batch_days}
        }


class AffectedLogs(WindowedLogs):
    """The run window's logs, filtered to all rows of the `affected` sessions, or unfiltered if that is None.

    `changes` holds a predicate for the changed rows of each of the unfiltered `tables`, in which auctions are already
    parsed. `session_key` lists the auction columns that identify a session, starting with the session id.
    """

    def __init__(
        self,
        inputs: InputReader,
        index: LogIndex,
        tables: Mapping[str, DataFrame],
        changes: Mapping[str, str] | None,
        session_key: Sequence[str],
        scratch: Warehouse,
    ):
        super().__init__(inputs, index.window)
        self.scratch = scratch
        self.affected: KeySet | None = None
        self._rows = logs = dict(index.logs)
        if changes is None:
            return

        def build_key_set(df: DataFrame, column: str) -> KeySet:
            return KeySet(df, [column], scratch)

        def find_auctions_with_changed_device() -> DataFrame:
            session_hits = index.rows(
                "page_hits",
                "session",
                build_key_set(changed["page_hits"], "session_id"),
            )
            reclassified = _find_reclassified_sessions(
                session_hits.filter(f"NOT ({changes['page_hits']})"),
                changed["page_hits"],
            )
            return index.rows(
                "auctions", "session", build_key_set(reclassified, "session_id")
            )

        def find_auctions_with_changed_wins() -> DataFrame:
            return index.rows(
                "auctions",
                "auction",
                build_key_set(
                    changed["wins"].dropna(subset="auction_id"), "auction_id"
                ),
            )

        changed = {name: table.filter(changes[name]) for name, table in tables.items()}
        related_auctions = run_concurrently(
            inputs.spark,
            find_auctions_with_changed_device,
            *([find_auctions_with_changed_wins] if "wins" in tables else []),
        )
        keys = union_all(
            df.select(*session_key) for df in [changed["auctions"], *related_auctions]
        )
        affected_keys = scratch.store("touched", keys.distinct())
        self.affected = KeySet(affected_keys, session_key, scratch)
        session_ids = build_key_set(affected_keys, "fs_session_id")
        logs |= {
            name: index.rows(name, "session", session_ids)
            for name in ("auctions", "page_hits")
        }
        logs["auctions"] = scratch.store(
            "auctions", self.affected.restrict(logs["auctions"])
        )
        if "wins" in tables:
            logs["wins"] = index.rows(
                "wins", "auction", build_key_set(logs["auctions"], "fs_auction_id")
            )

    def set_aside(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in scratch storage, which is deleted when the update finishes."""
        return self.scratch.store(f"aside_{uuid.uuid4().hex}", df)

    @cached_property
    def tasks(self) -> int:
        """The task count, capped for incremental updates so that it does not grow with the size of the logs."""
        full_task_count = super().tasks
        return (
            full_task_count
            if self.affected is None
            else min(full_task_count, get_shuffle_partitions(self._rows["auctions"]))
        )

    def read(self, name: str) -> DataFrame:
        return self._rows[name]

    def sample_auctions(self, days: Collection[date] | None) -> DataFrame:
        """Return all auctions without sampling. Parsed ids are narrow columns, so a full count is cheap."""
        return self._rows["auctions"]

    def parse(self, auctions: DataFrame, tags: Sequence[str]) -> DataFrame:
        return auctions

    def with_domain(self, df: DataFrame) -> DataFrame:
        return self.suffixes.with_domain(df)


# Commits the given version to a stream's tables, using the logs of the affected sessions.
UpdateCallback = Callable[[AffectedLogs, int], None]


class SessionChangeFeed:
    """Streams one log into `warehouse`, polls `static_logs` for new rows, and calls `update` when sessions may change.

    Each auction is parsed once. Progress is checkpointed after the update, so an interrupted update is simply rerun.
    """

    def __init__(
        self,
        inputs: InputReader,
        window: RunWindow,
        warehouse: Warehouse,
        streamed_log: str,
        static_logs: Sequence[str],
        update: UpdateCallback,
        session_key: Sequence[str] = ("fs_session_id",),
    ):
        self._inputs = inputs
        self._window = window
        self._folder = warehouse
        self._streamed = streamed_log
        self._others = static_logs
        self._update = update
        self._unit = session_key
        versions = sorted(
            map(int, warehouse.partition_values("progress")), reverse=True
        )
        last_committed = next(
            (
                version
                for version in versions
                if warehouse.is_finished("progress", {"version": version})
            ),
            None,
        )
        self._done = (
            FeedCheckpoint()
            if last_committed is None
            else FeedCheckpoint(
                **warehouse.read_note("progress", {"version": last_committed})
            )
        )

    def catch_up(self, files_per_batch: int) -> int:
        """Process all available input and return the next version. No log is read if there are no new files."""
        inputs = self._inputs
        days = list(map(str, self._window.partitions))
        fingerprint = inputs.fingerprint(self._others)
        target = replace(
            self._done, days=days, files=fingerprint, lookups=inputs.lookup_digest()
        )
        if fingerprint != self._done.files:
            counts = {
                log: {str(day): count for day, count in inputs.row_counts(log).items()}
                for log in self._others
            }
            target = replace(target, counts=counts)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self._done.batch:
                batch_days = write_batch_by_day(
                    self._folder, _prepare_log_rows(self._streamed, batch_df), batch_id
                )
                self._advance(
                    replace(target, batch=batch_id), set(map(str, batch_days))
                )

        drain(
            inputs.stream(self._streamed, files_per_batch).writeStream.foreachBatch(
                process_batch
            ),
            self._folder,
        )
        target = replace(
            target,
            version=self._done.version,
            batch=self._done.batch,
            indexed=self._done.indexed,
        )
        if target != self._done:
            self._advance(target)
        return self._done.version + 1

    def _advance(
        self, target: FeedCheckpoint, batch_days: Collection[str] = ()
    ) -> None:
        target, spark = (
            replace(target, version=self._done.version + 1),
            self._inputs.spark,
        )
        schema = (
            _prepare_log_rows(self._streamed, self._inputs.log(self._streamed))
            .selectExpr("*", "0L AS batch")
            .schema
        )
        tables = {log: self._static(log, target) for log in self._others}
        tables[self._streamed] = self._folder.read("arrivals", schema).filter(
            f"batch <= {target.batch}"
        )
        changes = target.changes_since(self._done, self._streamed)
        valid_versions = (
            {} if changes is None else target.still_indexed(self._done, batch_days)
        )
        stale_days = [
            date.fromisoformat(day) for day in target.days if day not in valid_versions
        ]
        index = LogIndex(
            self._folder,
            tables,
            self._window,
            {date.fromisoformat(day): valid_versions[day] for day in valid_versions},
        )

        def run_update() -> None:
            with scratch_folder(spark) as scratch_dir:
                logs = AffectedLogs(
                    self._inputs,
                    index,
                    tables,
                    changes,
                    self._unit,
                    Warehouse(spark, scratch_dir),
                )
                self._update(logs, target.version)

        run_concurrently(
            spark, run_update, lambda: index.write(stale_days, target.version)
        )
        target = replace(
            target, indexed=dict.fromkeys(target.days, target.version) | valid_versions
        )
        self._folder.write_note("progress", {"version": target.version}, asdict(target))
        self._done = target

    def _static(self, log: str, target: FeedCheckpoint) -> DataFrame:
        """Read wins and page hits from the source, and auctions from a parsed cache refreshed only for changed days."""
        df = _prepare_log_rows(log, self._inputs.log(log))
        counts = target.counts[log]
        if log != "auctions":
            return df
        partitions = [
            {"partition_date": date.fromisoformat(day)}
            for day in {*target.days, *self._done.days} & counts.keys()
        ]
        parsed_cache = self._folder.stamped(
            lambda partition: str(counts[str(partition["partition_date"])]), reuse=True
        )
        return parsed_cache.store(
            "parsed_auctions", df.hint("rebalance", "partition_date"), partitions
        )


def _find_reclassified_sessions(
    earlier_hits: DataFrame, changed_hits: DataFrame
) -> DataFrame:
    """Return the sessions whose device the changed hits alter.

    Most hits leave the device unchanged, including nearly all hits of a placeholder id.
    """
    hits = union_all([earlier_hits.selectExpr("*", "TRUE AS is_earlier"), changed_hits])
    is_same = " AND ".join(
        f"min({name}) <=> min({name}) FILTER (WHERE is_earlier)"
        for name in ("device_class", "os")
    )
    return aggregate(
        hits.filter("session_id IS NOT NULL"), ["session_id"], f"{is_same} AS is_same"
    ).filter("NOT is_same")


def _prepare_log_rows(log: str, df: DataFrame) -> DataFrame:
    return (
        with_host(parse_auctions(df)).select(*PARSED_COLUMNS, "host")
        if log == "auctions"
        else df
    )


def _build_arrival_filter(days: set[str]) -> str:
    return is_one_of("partition_date", map(date.fromisoformat, sorted(days)))
