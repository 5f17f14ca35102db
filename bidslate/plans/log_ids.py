"""Jobs that maintain compact indexes and sketches of the auction log's ids, to avoid scanning the full log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidslate.functions import money
from bidslate.functions.literals import is_one_of, literal
from bidslate.operators.auctions import parse_auctions
from bidslate.operators.frequent import find_frequent_ids
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    cross_join_params,
    union_all,
)
from bidslate.operators.skew import PLACEHOLDER_IDS, disable_broadcast
from bidslate.session import run_concurrently
from bidslate.settings import Run
from bidslate.sources.daily_ids import (
    DAY_KEY,
    EXPLODE_IDS_EXPR,
    ID_TAGS,
    IdFrequencySketches,
    IdBloomFilters,
)
from bidslate.sources.file_index import FileIndex
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse, materialize

# Maps each id kind to the log and column that reference auctions by that id.
ID_REFERENCES = {
    "auction": ("wins", "auction_id"),
    "session": ("page_hits", "session_id"),
}


def index_log_ids(spark: SparkSession, data_dir: str, *, run: Run = Run()) -> DataFrame:
    """Index the auction log's partitions by session and auction id, and report which ones each delivery may match.

    A delivery is one daily partition of wins or page hits. For each auction partition up to the delivery date,
    `candidate_count` is the number of the delivery's distinct ids that pass that partition's Bloom filter. There are no
    false negatives, so a partition with a count of 0 can be skipped.
    """
    inputs = InputReader(spark, data_dir)
    bloom_filters = IdBloomFilters(Warehouse.open(spark, run))
    references = union_all(
        inputs.log(log).selectExpr(
            f"'{kind}' AS id_kind", "partition_date AS delivery_date", f"{column} AS id"
        )
        for kind, (log, column) in ID_REFERENCES.items()
    )
    ids, _ = run_concurrently(
        spark,
        lambda: materialize(references.dropna().distinct()),
        lambda: bloom_filters.update(inputs),
    )
    delivery_keys = ["id_kind", "delivery_date"]
    date_condition = "partition_date <= delivery_date"
    join_keys = [*delivery_keys, "partition_date"]
    candidate_counts = aggregate(
        bloom_filters.candidates(ids, date_condition), join_keys, "count(*) AS found"
    )
    stored_days_expr = f"explode(CAST({literal(bloom_filters.days())} AS array<date>))"
    date_pairs = with_sql_columns(
        aggregate(ids, delivery_keys, "count(*) AS id_count"),
        partition_date=stored_days_expr,
    )
    return (
        date_pairs.filter(date_condition)
        .join(candidate_counts, join_keys, "left")
        .selectExpr(
            *delivery_keys,
            "partition_date AS stored_date",
            "id_count",
            "coalesce(found, 0) AS candidate_count",
        )
    )


def delivery_impact(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Join the run's wins and page hits to auctions of any age, and report which dates each delivery affects.

    Returns one row per log, `delivery_date` and auction event `date`, with the number of matched auctions, the number
    of joined pairs, and the revenue of those pairs. `needs_refresh` is true if the delivery arrived after the single
    trailing partition read by that date's nightly run. Placeholder ids do not identify an auction and are excluded.

    Only auction log files that are not yet in the warehouse's index or may contain a delivered id are read.
    """
    inputs = InputReader(spark, data_dir)
    join_keys = ["id_kind", "id", "placement_id"]
    references = union_all(
        with_sql_columns(
            inputs.log(log, run.window),
            log_name=literal(log),
            id_kind=literal(kind),
            id=column,
        )
        for kind, (log, column) in ID_REFERENCES.items()
    )
    delivery_keys = [*join_keys, "log_name", "partition_date AS delivery_date"]
    delivery_totals = materialize(
        aggregate(
            _with_join_key(references),
            delivery_keys,
            "count(*) AS deliveries",
            "sum(cpm) AS units",
        )
    )
    auctions = parse_auctions(
        FileIndex(inputs, Warehouse.open(spark, run)).auctions(delivery_totals),
        list(ID_TAGS.values()),
    )
    auction_counts = aggregate(
        _with_join_key(auctions.selectExpr("date", "placement_id", EXPLODE_IDS_EXPR)),
        [*join_keys, "date"],
        "count(*) AS n",
    )
    paired_units_expr = f"coalesce(sum(n * {money.to_wide_decimal('units')}), 0)"
    impact = aggregate(
        auction_counts.join(disable_broadcast(delivery_totals), join_keys),
        ["log_name", "delivery_date", "date"],
        "sum(n) AS auction_count",
        "sum(n * deliveries) AS pair_count",
        f"{money.revenue(paired_units_expr)} AS revenue",
    )
    return with_sql_columns(
        impact, needs_refresh="coalesce(datediff(delivery_date, date) > 1, FALSE)"
    )


def approx_hot_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    run_days: Sequence[int] = (5, 80),
    min_percent: float = 0.1,
) -> DataFrame:
    """Find the session and auction ids that would skew each run window's joins, using stored daily frequency sketches.

    For each length in `run_days`, one window ends on every day of the log. Every id with at least `min_percent` of a
    window's rows is reported, and none with less than half that share. Later runs in the same warehouse use these
    sketches to salt their joins instead of sampling the log.
    """
    if min_percent < IdFrequencySketches.min_percent:
        raise ValueError(
            f"the summaries cannot tell shares below {IdFrequencySketches.min_percent:.3f}%"
        )
    sketch_store = IdFrequencySketches(Warehouse.open(spark, run))
    sketch_store.update(InputReader(spark, data_dir))
    days = sketch_store.days()
    sketches = sketch_store.read(days)
    window_days = with_sql_columns(
        cross_join_params(
            sketches.select(*DAY_KEY),
            [{"run_days": length} for length in sorted(set(run_days))],
        ),
        processing_date="explode(sequence(partition_date, date_add(partition_date, int(run_days))))",
    )
    window_keys = ["id_kind", "processing_date", "run_days"]
    frequent_ids = find_frequent_ids(
        sketches,
        window_days.filter(is_one_of("processing_date", days)),
        DAY_KEY,
        window_keys,
        min_percent,
    )
    return frequent_ids.withColumnsRenamed(
        {"total": "window_total", "estimate": "row_estimate"}
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    """Drop rows with placeholder ids or a null placement key, and normalize `placement_id` for the join.

    A win matches one placement of an auction, whereas a page hit matches every placement in its session.
    """
    valid_df = df.filter(f"NOT {is_one_of('id', PLACEHOLDER_IDS)}")
    return with_sql_columns(
        valid_df, placement_id="IF(id_kind = 'auction', placement_id, '')"
    ).filter("placement_id IS NOT NULL")
