"""Tests for shuffle and storage volume in the statistics pipeline, and that reducing it preserves results."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from bidslate import Run, Strategy
from bidslate.operators import devices, masks
from bidslate.operators.lanes import IdBucketer
from bidslate.plans import backtests, statistics
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse
from tests.awkward_logs import epoch_millis, make_won_session_logs, write_inputs
from tests.compare import assert_same_rows
from tests.plans import get_executed_plan, count_shuffled_rows

DAY = date(2024, 10, 8)
SESSION_COUNT = 600


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write synthetic logs for one domain and day, with one auction, win and page hit per session."""
    logs = make_won_session_logs([(DAY, "birch", 1)] * SESSION_COUNT, "2212221222")
    logs["page_hits"] = [
        (f"s{number}", "desktop", "win", DAY) for number in range(SESSION_COUNT)
    ]
    return write_inputs(tmp_path_factory.mktemp("busy"), logs)


def test_replay_does_not_store_session_ids(spark, busy_dir):
    replay = StrategyReplay(spark, busy_dir, Run(), [Strategy()])
    activity_df = replay.warehouse.read_finished("anonymous_activity")
    assert activity_df.selectExpr("count(*)", "count(fs_session_id)").first() == (
        SESSION_COUNT,
        0,
    )
    assert [row.session_count for row in replay.traffic.collect()] == [SESSION_COUNT]


def test_traffic_aggregation_does_not_shuffle_visit_rows(spark, busy_dir):
    stages = StageBuilder(spark, busy_dir, Run(), with_traffic=True, anonymous=True)
    assert stages.scored_sessions.count() == SESSION_COUNT
    assert count_shuffled_rows(spark, lambda: stages.traffic) < 10


def test_anonymous_activity_preserves_statistics_for_hot_and_regular_keys(
    spark, awkward_dir
):
    baseline_stages = StageBuilder(spark, awkward_dir, Run())
    session_ids = sorted(
        {
            row.fs_session_id
            for row in baseline_stages.sessions.filter(
                "fs_session_id IS NOT NULL"
            ).collect()
        }
    )
    anonymous_stages = StageBuilder(
        spark, awkward_dir, Run(), with_traffic=True, anonymous=True
    )
    anonymous_stages.logs.hot_ids, anonymous_stages.logs.tasks = session_ids[::7], 5
    assert_same_rows(
        anonymous_stages.traffic.collect(), baseline_stages.traffic.collect()
    )
    assert_same_rows(
        anonymous_stages.bidder_stats.collect(), baseline_stages.bidder_stats.collect()
    )


def test_stage_tables_are_compressed_with_zstd(table, spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    df = table("part bigint, mask string", (1, "2212"))
    warehouse.store("whole", df)
    warehouse.store("parted", df, [{"part": 1}])
    warehouse.append("appended", df)
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD"] * 3


def test_wins_are_shuffled_once_with_hot_keys_preaggregated(spark, tmp_path):
    wins = [(f"a{number % 30}", "top", "ash", 3, DAY) for number in range(40)] + [
        ("hot", "top", "ash", 5, DAY)
    ] * 500
    logs = WindowedLogs(InputReader(spark, write_inputs(tmp_path, {"wins": wins})))
    bucketer = IdBucketer(3, ["hot"])
    assert (
        count_shuffled_rows(spark, lambda: logs.dealt_wins(bucketer).collect())
        == 40 + 1 + 3
    )
    totals = [
        (row.win_count, row.revenue_units)
        for row in logs.dealt_wins(bucketer).collect()
    ]
    assert sorted(totals) == [(1, 3)] * 20 + [(2, 6)] * 10 + [(500, 2500)] * 3


def test_page_hits_are_shuffled_once_with_hot_keys_preaggregated(spark, tmp_path):
    hits = [(f"s{number}", "desktop", "win", DAY) for number in range(40)]
    hits += [
        ("hot", "phone", "win", DAY),
        ("hot", "tv", "droid", DAY),
        (None, "tv", "win", DAY),
    ] * 200
    logs = WindowedLogs(InputReader(spark, write_inputs(tmp_path, {"page_hits": hits})))
    bucketer = IdBucketer(3, ["hot"])
    assert (
        count_shuffled_rows(spark, lambda: logs.dealt_devices(bucketer).collect())
        == 40 + 1 + 3
    )
    categories = [row.device_category for row in logs.dealt_devices(bucketer).collect()]
    assert sorted(categories) == ["desktop"] * 40 + ["phone"] * 3


def make_single_session_logs(rtt_mask_pairs) -> dict[str, list[tuple]]:
    """Build synthetic unwon auctions for a single session, one per (round-trip time, mask) pair."""
    common_tags = ["fs_auction_id=a", "fs_session_id=s", "fs_testgroup=experiment"]
    tag_lists = (
        [*common_tags, f"floors_rtt={rtt}", f"fs_clientservermask={mask}"]
        for rtt, mask in rtt_mask_pairs
    )
    return {
        "auctions": [
            (epoch_millis(DAY), "top", "US", "a.example", tags, DAY)
            for tags in tag_lists
        ]
    }


def test_session_auctions_are_aggregated_to_one_row_per_rtt_band(spark, tmp_path):
    bands = [("other", 0, 100, "fast"), ("other", 100, None, "slow")]
    input_tables = {
        **make_single_session_logs((rtt, "222") for rtt in range(300)),
        "rtt_bands": bands,
    }
    logs = WindowedLogs(InputReader(spark, write_inputs(tmp_path, input_tables)))
    pairs_df = logs.pairs(logs.auctions(), keep_unwon=True)
    assert sorted(row.rtt_category for row in pairs_df.collect()) == ["fast", "slow"]


@pytest.mark.parametrize("further_bands", [0, 70])
def test_round_rtt_preserves_rtt_category(spark, table, further_bands):
    edge_case_bands = [
        ("a", None, -3, "low"),
        ("a", 5, 40, "y"),
        ("a", 20, 30, "x"),
        ("b", -(2**63), 7, "x"),
        ("b", 90, None, "z"),
    ]
    narrow_bands = [
        ("b", 10 + offset, 11 + offset, f"n{offset}") for offset in range(further_bands)
    ]
    bands_df = table(
        "device_category string, lo bigint, hi bigint, rtt_category string",
        *edge_case_bands,
        *narrow_bands,
    )
    rtt_df = spark.range(-10, 100).selectExpr(
        "id", "nullif(id, 0) AS rtt", "explode(array('a', 'b')) AS device_category"
    )
    rounded_df, exact_df = (
        devices.classify_rtt(df, bands_df).drop("rtt")
        for df in (devices.round_rtt(rtt_df, bands_df), rtt_df)
    )
    assert_same_rows(rounded_df.collect(), exact_df.collect())


def test_traffic_only_unwon_auctions_are_shuffled_without_masks(spark, tmp_path):
    """The shared auction ID is a hot key, so its rows are salted across all buckets and each bucket emits one row."""
    logs = WindowedLogs(
        InputReader(
            spark,
            write_inputs(
                tmp_path,
                make_single_session_logs((1, f"{number:09b}") for number in range(300)),
            ),
        )
    )
    activity_df = logs.anonymous_activity()
    assert count_shuffled_rows(spark, activity_df.collect) == 300 + logs.lanes.count
    assert activity_df.select("date", "visit_date").collect() == [(None, DAY)]


def test_domain_uplift_hash_partitions_only_by_domain(run_job, awkward_dir):
    plan = get_executed_plan(run_job(backtests.domain_uplift, awkward_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["domain"]


def test_refresh_does_not_shuffle_visit_rows(spark, busy_dir, tmp_path):
    """Each log is shuffled once, then auctions are shuffled again by session, and sessions by cohort."""
    window = Run(days=9).window
    warehouse = Warehouse(spark, tmp_path)
    sampling_shuffle_rows = count_shuffled_rows(
        spark, lambda: WindowedLogs(InputReader(spark, busy_dir), window).hot_ids
    )
    total_shuffle_rows = count_shuffled_rows(
        spark,
        lambda: statistics.refresh_days(
            InputReader(spark, busy_dir), warehouse, window, [DAY]
        ),
    )
    assert total_shuffle_rows - sampling_shuffle_rows < 5 * SESSION_COUNT + 10
    assert [
        row.session_count for row in warehouse.read_finished("traffic_stats").collect()
    ] == [SESSION_COUNT]


def test_mask_is_decoded_once_for_all_winning_bidders(spark, busy_dir, monkeypatch):
    decode_inputs = []
    original_decode = masks.MaskCodebook.decode
    monkeypatch.setattr(
        masks.MaskCodebook,
        "decode",
        lambda codebook, df: decode_inputs.append(df) or original_decode(codebook, df),
    )
    stats_df = StageBuilder(spark, busy_dir, Run()).bidder_stats
    assert stats_df.selectExpr("sum(session_count)", "sum(wins)").first() == (
        10 * SESSION_COUNT,
        SESSION_COUNT,
    )
    assert [input_df.count() for input_df in decode_inputs] == [10 + 1]


def test_merging_masks_preserves_weighted_sums(spark, awkward_dir):
    stages = StageBuilder(
        spark, awkward_dir, Run(), keep={"experiment_sessions_with_unwon"}
    )
    weighted_df = stages.sessions_with_unwon.selectExpr(
        "*", "pmod(hash(fs_session_id), 4) - 1 AS times"
    )
    merged_df, baseline_df = (
        masks.compute_bidder_statistics(
            weighted_df, stages.logs.codebook, weight="times", tasks=n
        )
        for n in (3, None)
    )
    assert_same_rows(merged_df.collect(), baseline_df.collect())
