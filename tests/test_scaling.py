"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, timedelta

import pytest

from bidslate import Run, Scoring, Strategy, Thresholds
from bidslate.operators import auctions, devices, pricing, skew
from bidslate.plans import configs, experiments, learning, reports
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.sources import inputs
from bidslate.sources.inputs import InputReader
from tests.awkward_logs import (
    LOOKUP_ROWS,
    epoch_millis,
    make_won_session_logs,
    write_inputs,
    write_table,
)
from tests.plans import NO_AUTO_BROADCAST, get_executed_plan, override_spark_conf

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
}


@pytest.fixture
def logs(spark, awkward_dir) -> WindowedLogs:
    return WindowedLogs(InputReader(spark, awkward_dir), Run().window)


def test_sessions_and_traffic_share_one_filtered_scan_without_python_udfs(spark, logs):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(logs.session_activity())
    for name in ("auctions", "wins", "page_hits"):
        (scan,) = re.findall(rf"FileScan.*/{name}\.parquet.*", plan)
        assert (
            "GreaterThanOrEqual(partition_date,2024-07-22), LessThanOrEqual(partition_date,2024-10-10)"
            in scan
        )
    assert plan.count("fs_auction_id(=") == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Window", plan
    )


def test_lookup_is_broadcast_only_below_size_limit(spark, awkward_dir, monkeypatch):
    def count_by_domain():
        logs = WindowedLogs(InputReader(spark, awkward_dir))
        return logs.with_domain(logs.read("auctions")).groupBy("domain").count()

    with override_spark_conf(spark, NO_AUTO_BROADCAST):
        broadcast_df = count_by_domain()
        monkeypatch.setattr(inputs, "MAX_BROADCAST_FILE_BYTES", 0)
        shuffled_df = count_by_domain()
        assert "BroadcastHashJoin" in get_executed_plan(
            broadcast_df
        ) and "Broadcast" not in get_executed_plan(shuffled_df)
        assert dict(shuffled_df.collect()) == dict(broadcast_df.collect())


@pytest.mark.parametrize(
    "session_id, splits_at_run_time",
    [
        ("'undefined'", "false"),
        ("NULL", "false"),
        ("'listed'", "false"),
        ("'unlisted'", "true"),
    ],
)
def test_skewed_session_is_spread_across_partitions(
    spark, logs, session_id, splits_at_run_time
):
    skewed_df = spark.range(60_000, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {session_id}, string(id)) AS fs_session_id",
        "md5(string(id)) AS pad",
    )
    hits_df = skewed_df.selectExpr(
        "fs_session_id AS session_id", "'desktop' AS device_class", "'win' AS os"
    )
    devices_df = devices.session_devices(hits_df, logs.device_rules)
    joined_df = devices.attach_device(
        skewed_df, devices_df, logs.device_rules, hot=[*logs.hot_ids, "listed"]
    )
    with override_spark_conf(
        spark,
        {
            **SMALL_PARTITION_CONF,
            "spark.sql.adaptive.skewJoin.enabled": splits_at_run_time,
        },
    ):
        partitions_df = (
            joined_df.selectExpr("*", "spark_partition_id() AS task")
            .groupBy("task")
            .agg({"pad": "max", "*": "count"})
        )
        counts = [row["count(1)"] for row in partitions_df.collect()]
    assert sum(counts) == 60_000 and max(counts) < 12_000


def test_id_duplicated_in_both_logs_is_detected_and_does_not_explode_join(
    spark, tmp_path
):
    day, copies = date(2024, 10, 1), 100_000
    kvps = [
        "fs_auction_id=a",
        "fs_clientservermask=2",
        "fs_testgroup=experiment",
        "floors_rtt=1",
        "fs_session_id=s",
    ]
    data_dir = write_inputs(
        tmp_path / "a folder",
        {
            "auctions": [(epoch_millis(day), "top", "US", "a.example", kvps, day)]
            * copies,
            "wins": [("a", "top", "ash", 3, day)] * copies,
        },
    )
    stages = StageBuilder(spark, data_dir, Run())
    assert stages.logs.hot_ids == ["", "a", "s", "undefined"]
    (session,) = stages.sessions.collect()
    assert session.revenue_units == 3 * copies * copies


def test_short_run_salts_id_skewed_on_one_day_of_long_log(spark, tmp_path):
    for name, rows in {**LOOKUP_ROWS, "page_hits": []}.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    for days_ago in range(190):
        day = date(2024, 10, 9) - timedelta(days_ago)
        session_ids = [
            {2: "crawler", 50: "long-gone"}.get(days_ago, f"{days_ago}-{i}")
            for i in range(30)
        ]
        rows = [
            (
                epoch_millis(day),
                "top",
                "US",
                "a.example",
                [f"fs_session_id={session_id}"],
                day,
            )
            for session_id in session_ids
        ]
        write_table(tmp_path / "auctions.parquet" / f"{day}.parquet", "auctions", rows)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "300"}):
        recent_logs = WindowedLogs(
            InputReader(spark, str(tmp_path)), Run(days=5).window
        )
        assert recent_logs.hot_ids == ["", "crawler", "undefined"]
        assert "SPARK_PARTITION_ID() % 300" in get_executed_plan(
            recent_logs.with_device(recent_logs.auctions())
        )


def test_hot_id_detection_samples_files_from_each_day_of_large_log(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "OPENED_BYTES", 0)
    session_id_expr = "IF(id % 2 = 0, concat('crawler', id % 3), string(id))"
    auctions_df = spark.range(12_000, numPartitions=20).selectExpr(
        f"array(concat('fs_session_id=', {session_id_expr})) AS kvps",
        "date_add(DATE '2024-10-08', int(id % 3)) AS partition_date",
    )
    auctions_df.write.parquet(
        f"{tmp_path}/a folder/auctions.parquet", partitionBy="partition_date"
    )
    logs = WindowedLogs(InputReader(spark, f"{tmp_path}/a folder"), Run(days=1).window)
    sample_df = logs.sample_auctions(logs.days)
    assert len(
        sample_df.inputFiles()
    ) == 3 and "PartitionFilters: [partition_date" in get_executed_plan(sample_df)
    assert logs.hot_ids == ["", "crawler1", "crawler2", "undefined"]


def test_large_cohort_is_spread_across_partitions(spark):
    sessions_df = spark.range(40_000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 1001) AS cohort"
    )
    cohort_sizes_df = (
        sessions_df.groupBy("cohort").count().withColumnRenamed("count", "members")
    )
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.salted_join_by_group_size(
            sessions_df, cohort_sizes_df, ["cohort"], cohort_sizes_df, "id"
        )
        counts = dict(
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ).values()
    assert sum(counts) == 40_000 and max(counts) < 10_000


def test_rule_lookup_shuffles_traffic_once_and_does_not_broadcast_site_rules(
    spark, awkward_dir, shared_run
):
    replay = StrategyReplay(spark, awkward_dir, shared_run(awkward_dir), [Strategy()])
    with override_spark_conf(
        spark, {**NO_AUTO_BROADCAST, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = get_executed_plan(replay.assignments())
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    assert plan.count("SortMergeJoin") == 1 and [
        "domain" in keys for keys in shuffle_keys
    ] == [True, True], shuffle_keys
    scans = re.findall(
        r"FileScan.*DataFilters: \[(.*?)\].*nested_scores.*PartitionFilters: \[(.*?)\]",
        plan,
    )
    assert scans and all(
        "config_level" in partition_filters for _, partition_filters in scans
    )
    assert sum("isnull(domain" not in data_filters for data_filters, _ in scans) == 1


def test_actuals_are_looked_up_once_per_traffic_row(
    spark, awkward_dir, shared_run, monkeypatch
):
    strategies = [
        Strategy(policy, lag=lag) for policy in ("daily", "compact") for lag in range(3)
    ]
    input_dfs, original = [], pricing.attach_actuals
    monkeypatch.setattr(
        pricing,
        "attach_actuals",
        lambda df, *args: input_dfs.append(df) or original(df, *args),
    )
    replay = StrategyReplay(spark, awkward_dir, shared_run(awkward_dir), strategies)
    with override_spark_conf(spark, NO_AUTO_BROADCAST):
        plan = get_executed_plan(replay.cohort_revenue())
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hash")) == (0, 0)
    assert (plan.count("ShuffledHashJoin"), plan.count("- Exchange ")) == (7, 8)
    assert [df.count() for df in input_dfs] == [replay.served_traffic.count()]


@pytest.fixture(scope="module")
def many_bidders_dir(tmp_path_factory) -> str:
    positions = [(position, f"b{position:04}") for position in range(1, 2002)]
    logs = make_won_session_logs(
        [(date(2024, 10, 1), winner, 1) for winner in ("b0001", "b0001", "b2001")],
        mask="2" * 2001,
    )
    return write_inputs(
        tmp_path_factory.mktemp("many_bidders"), {**logs, "bidder_positions": positions}
    )


@pytest.mark.parametrize(
    ("job", "options", "row_count"),
    [
        (reports.rank_share_report, {"scoring": Scoring(10**6, 2)}, 0),
        (reports.bidder_trend_report, {}, 9 * 2001),
        (experiments.mask_balance_check, {}, 2001),
        (experiments.bidder_pair_interaction, {}, 2001 * 1000),
        (
            learning.bootstrap_top_k_stability,
            {"replicates": 5, "thresholds": Thresholds(0, 0)},
            2001,
        ),
        (learning.bidder_choice_strengths, {"iterations": 1}, 2001),
        (learning.bidder_incrementality_model, {}, 0),
        (learning.domain_clusters, {"cluster_count": 1}, 1),
    ],
)
def test_jobs_scale_to_thousands_of_bidders(
    run_job, many_bidders_dir, job, options, row_count
):
    assert run_job(job, many_bidders_dir, **options).count() == row_count


def test_parsing_prunes_unused_columns(logs):
    plan = get_executed_plan(
        auctions.parse_auctions(logs.read("auctions"), ["fs_session_id"]).select(
            "fs_session_id"
        )
    )
    assert (
        "ReadSchema: struct<kvps:array<string>,partition_date:date>" in plan
        and "Exchange" not in plan
    )


def test_scoring_grid_adds_no_shuffles(spark, awkward_dir):
    stages = StageBuilder(spark, awkward_dir, Run(days=9))
    single = [Scoring(days_smoothing=7)]
    grid = [Scoring(1000, 10, days) for days in (1, 3, 7)]
    assert get_executed_plan(stages.scores(grid)).count(
        "Exchange hash"
    ) == get_executed_plan(stages.scores(single)).count("Exchange hash")


def test_top_cohorts_limit_is_applied_before_shuffle(run_job, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(run_job(configs.period_top_cohorts, awkward_dir)),
    )
