"""Compact per-day sketches of session and auction IDs, used to answer queries without scanning the log."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from bidslate.functions.literals import is_one_of, literal
from bidslate.operators import bloom, frequent
from bidslate.operators.auctions import parse_auctions
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse, scratch_folder

ID_TAGS = {"auction": "fs_auction_id", "session": "fs_session_id"}
DAY_KEY = ("id_kind", "partition_date")

# Explodes a parsed auction into one (`id_kind`, `id`) row per ID tag.
EXPLODE_IDS_EXPR = "inline(array({}))".format(
    ", ".join(
        f"struct({literal(kind)} AS id_kind, {tag} AS id)"
        for kind, tag in ID_TAGS.items()
    )
)

COUNTERS_PER_DAY = 4096


class DailyIdTable(ABC):
    """A warehouse table with one partition per day of the auction log, retained after that day's log rows expire."""

    name: str
    columns: str

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @abstractmethod
    def describe(self, ids_df: DataFrame, scratch: Warehouse) -> DataFrame:
        """Build the sketch rows to store, given one row per `id` occurrence with its `DAY_KEY` columns."""

    def update(self, inputs: InputReader) -> None:
        """Build sketches for days that are new or have grown. For other days, only `partition_date` is read."""
        row_counts = inputs.row_counts("auctions")
        warehouse = self._warehouse.stamped(
            lambda partition: str(row_counts[partition["partition_date"]]), reuse=True
        )
        pending_days = [
            day
            for day in row_counts
            if not warehouse.is_reusable(self.name, {"partition_date": day})
        ]
        if not pending_days:
            return
        auctions_df = inputs.log("auctions").filter(
            is_one_of("partition_date", pending_days)
        )
        ids_df = parse_auctions(auctions_df, list(ID_TAGS.values())).selectExpr(
            "partition_date", EXPLODE_IDS_EXPR
        )
        with scratch_folder(inputs.spark) as scratch_dir:
            sketches_df = self.describe(
                ids_df.filter("id IS NOT NULL"), Warehouse(inputs.spark, scratch_dir)
            )
            warehouse.replace_partitions(
                self.name,
                sketches_df.hint("rebalance", "partition_date"),
                _to_partition_specs(pending_days),
            )

    def days(self) -> list[date]:
        stored_days = map(
            date.fromisoformat, self._warehouse.partition_values(self.name)
        )
        return [
            day
            for day in stored_days
            if self._warehouse.is_finished(self.name, {"partition_date": day})
        ]

    def read(self, days: Iterable[date]) -> DataFrame:
        sketches_df = self._warehouse.read(
            self.name, f"id_kind string, {self.columns}, partition_date date"
        )
        return sketches_df.filter(is_one_of("partition_date", days))


class IdBloomFilters(DailyIdTable):
    """One Bloom filter per day and ID kind."""

    name = "id_filters"
    columns = bloom.BLOCK_SCHEMA

    def describe(self, ids_df: DataFrame, scratch: Warehouse) -> DataFrame:
        hashes_df = ids_df.selectExpr(*DAY_KEY, "xxhash64(id) AS id_hash").distinct()
        return bloom.build_filters(scratch.store("hashes", hashes_df), DAY_KEY)

    def candidates(self, ids_df: DataFrame, condition: str = "TRUE") -> DataFrame:
        """Pair each row with every `partition_date` that may contain its (`id_kind`, `id`) and meets `condition`."""
        probes_df = ids_df.selectExpr("*", "xxhash64(id) AS id_hash")
        return bloom.probe_filters(
            probes_df, self.read(self.days()), ["id_kind"], condition
        ).drop("id_hash")


class IdFrequencySketches(DailyIdTable):
    """One Misra-Gries summary per day and ID kind."""

    name = "id_counters"
    columns = frequent.SUMMARY_SCHEMA

    # Below this threshold, an ID could be reported even though its true frequency is less than half the threshold.
    min_percent = 200 / COUNTERS_PER_DAY

    def describe(self, ids_df: DataFrame, scratch: Warehouse) -> DataFrame:
        return frequent.build_frequency_summaries(ids_df, DAY_KEY, COUNTERS_PER_DAY)

    def hot_ids(self, days: Sequence[date], min_fraction: float) -> list[str]:
        """Return the IDs of either kind that may account for at least `min_fraction` of all rows across `days`."""
        summaries_df = self.read(days)
        percent = max(100 * min_fraction, self.min_percent)
        frequent_df = frequent.find_frequent_ids(
            summaries_df, summaries_df.select(*DAY_KEY), DAY_KEY, ["id_kind"], percent
        )
        return [row.id for row in frequent_df.collect()]


def _to_partition_specs(days: Iterable[date]) -> list[dict[str, date]]:
    return [{"partition_date": day} for day in days]
