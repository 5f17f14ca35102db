"""Register tables in the session catalog so they can be queried with SQL. Spark's in-memory catalog is sufficient."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import quote_identifier, is_one_of, literal
from bidslate.operators.skew import PLACEHOLDER_IDS
from bidslate.sources.files import Files
from bidslate.sources.warehouse import Warehouse

_DATABASES_DIR = "databases"
_DEFINITIONS_DIR = "definitions"

ROWS_PER_FILE = 1_000_000


def register_all_tables(warehouse: Warehouse) -> list[str]:
    """Register the tables of every warehouse database in the session catalog, and return their qualified names."""
    database_names = sorted(
        Files(warehouse.spark, warehouse.root).names(warehouse.path(_DATABASES_DIR))
    )
    return [
        f"{name}.{table}"
        for name in database_names
        for table in Database(warehouse, name).attach()
    ]


class Database:
    """The tables for one parameter set, stored in the warehouse under `databases/<name>`.

    The tables are external, so dropping one from the catalog keeps its files. Table definitions are stored alongside
    the data, so that `attach` can register the tables again in a later session.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = re.sub(r"\W", "_", name, flags=re.ASCII).lower()
        self._spark = spark = warehouse.spark
        location = warehouse.path(f"{_DATABASES_DIR}/{self.name}")
        # Qualify the path, since the catalog would resolve a relative path against its own directory.
        self._folder = Warehouse(spark, Files(spark, location).qualified(location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {literal(self._folder.root)}"
        )

    def table(self, name: str) -> DataFrame:
        return self._spark.table(f"{self.name}.{name}")

    def require_unused(self, name: str) -> None:
        """Raise if the table name is in use, reserved or invalid (only lowercase letters, digits and underscores)."""
        if not re.fullmatch("[a-z][a-z0-9_]*", name) or name == _DEFINITIONS_DIR:
            raise ValueError(f"{name!r} cannot name a table")
        if self._folder.exists(name):
            raise FileExistsError(self._folder.path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Save a DataFrame as a new table. Existing tables are never overwritten."""
        self.require_unused(name)
        df.write.saveAsTable(
            f"{self.name}.{name}", "parquet", path=self._folder.path(name)
        )
        self._define(name, df, "")

    def replace_by_date(
        self, name: str, df: DataFrame, is_clustered: bool = False
    ) -> None:
        """Create or replace a table clustered by date, so that a filter on `date` can skip most files.

        Set `is_clustered` if `df` is already clustered by date, to split it into files without a rebalance or sort.
        """
        clustered_df = (
            df
            if is_clustered
            else df.hint("rebalance", "date").sortWithinPartitions("date")
        )
        writer = clustered_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.saveAsTable(
            f"{self.name}.{name}", "parquet", "overwrite", path=self._folder.path(name)
        )
        self._define(name, df, "")

    def replace_by_id(
        self,
        name: str,
        df: DataFrame,
        id_column: str,
        num_buckets: int,
        hot_keys: Sequence[str] = PLACEHOLDER_IDS,
    ) -> None:
        """Create or replace a table bucketed and sorted by `id_column`, so that joins on it avoid a shuffle.

        One task writes each bucket, except that rows with null IDs or `hot_keys` are spread across all tasks to avoid skew.
        """
        row_hash = f"string(xxhash64({', '.join(df.columns)}))"
        shuffle_key = f"IF({id_column} IS NULL OR {is_one_of(id_column, hot_keys)}, {row_hash}, {id_column})"
        writer = (
            df.repartition(num_buckets, F.expr(shuffle_key))
            .write.bucketBy(num_buckets, id_column)
            .sortBy(id_column)
        )
        writer.saveAsTable(
            f"{self.name}.{name}", "parquet", "overwrite", path=self._folder.path(name)
        )
        self._define(
            name,
            df,
            f"CLUSTERED BY ({id_column}) SORTED BY ({id_column}) INTO {num_buckets} BUCKETS",
        )

    def attach(self) -> list[str]:
        """Register the stored tables in the session catalog without scanning their data, and return their names."""
        table_names = self._folder.partition_values(_DEFINITIONS_DIR)
        for name in table_names:
            definition = self._folder.read_note(_DEFINITIONS_DIR, {"table": name})
            self._spark.sql(f"DROP TABLE IF EXISTS {self.name}.{name}")
            self._spark.sql(
                f"CREATE TABLE {self.name}.{name} ({definition['columns']}) USING parquet {definition['layout']}"
                f" LOCATION {literal(self._folder.path(name))}"
            )
        return table_names

    def _define(self, name: str, df: DataFrame, layout: str) -> None:
        schema_ddl = ", ".join(
            f"{quote_identifier(column)} {dtype}" for column, dtype in df.dtypes
        )
        self._folder.write_note(
            _DEFINITIONS_DIR, {"table": name}, {"columns": schema_ddl, "layout": layout}
        )
