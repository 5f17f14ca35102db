"""Semi-join prefiltering that reduces a large table to the rows affected by a small change."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.operators.skew import disable_broadcast
from bidslate.sources.warehouse import Warehouse

MAX_BROADCAST_KEYS = 4_000_000


def key_hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


class KeySet:
    """The distinct keys of `df`, stored in `scratch` as hashes. Key matching is null-safe.

    Hash collisions cause false positives, so use this only where a few extra rows are harmless.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], scratch: Warehouse):
        self.rows = df
        self._columns = columns
        self._scratch = scratch

    def restrict(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Filter `df` to rows whose key is in this set. It is shuffled only if there are too many keys to broadcast."""
        return df.join(
            self._hinted,
            F.expr(f"{key_hash_expr(columns or self._columns)} = key_hash"),
            "left_semi",
        )

    def found_in(self, index_df: DataFrame, column: str) -> set:
        """Collect the distinct values of a low-cardinality `column` from index rows whose `key_hash` is in this set."""
        matched_df = index_df.join(self._hinted, "key_hash", "left_semi")
        return {value for (value,) in matched_df.select(column).distinct().collect()}

    @cached_property
    def _hashes(self) -> DataFrame:
        hashes_df = self.rows.selectExpr(
            f"{key_hash_expr(self._columns)} AS key_hash"
        ).distinct()
        return self._scratch.store(f"keys_{uuid.uuid4().hex}", hashes_df)

    @cached_property
    def _hinted(self) -> DataFrame:
        return (
            F.broadcast
            if self._hashes.count() <= MAX_BROADCAST_KEYS
            else disable_broadcast
        )(self._hashes)
