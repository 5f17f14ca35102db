"""Unit tests for the operators that transform raw log rows into bidder statistics."""

from datetime import date

import pytest

from bidslate.functions.dates import previous_period_start
from bidslate.functions.literals import literal
from bidslate.functions.tags import try_parse_bigint
from bidslate.operators import auctions, devices, masks, sessions

DAY = date(2024, 9, 1)
COHORT_SCHEMA = (
    "country_code string, domain string, device_category string, rtt_category string"
)
SAMPLE_COHORT = ("US", "a.example", "desktop", "fast")


def collect_as_dict(df, key_expr: str, value_expr: str) -> dict:
    return dict(df.selectExpr(key_expr, value_expr).collect())


def test_literal_round_trips_special_characters(spark):
    texts = ["o'ak", "back\\slash", "${spark.app.name}", "line\nfeed", "élm", "", "%_"]
    assert spark.range(1).selectExpr(literal(texts)).first()[0] == texts


def test_parses_tag_values_and_traffic_gate(table):
    cases = [
        (["xfs_testgroup=a", "fs_testgroup=b"], "a", False),
        (["fs_testgroup="], "", False),
        ([None, "fs_testgroup=a=fs_testgroup=b\r\nc"], "a=fs_testgroup=b\r", False),
        (["fs_testgroup=a"] * 3, "a", True),
        (["fs_testgroup=a\nfloors_rtt=1\nfs_session_id=s"], "a", False),
        (["FS_TESTGROUP=a", "fsXtestgroup=a", "fs_testgroup", "=a"], None, False),
        ([], None, False),
        (None, None, False),
    ]
    raw_df = table(
        "server_time bigint, iso string, kvps array<string>",
        *((0, "US", tags) for tags, _, _ in cases),
    )
    assert (
        auctions.parse_auctions(raw_df)
        .select("kvps", "fs_testgroup", "traffic_gate")
        .collect()
        == cases
    )


def test_event_dates_are_utc_and_null_when_out_of_range(table):
    cases = {
        -1: "1969-12-31",
        86_399_999: "1970-01-01",
        253_402_300_799_999: "9999-12-31",
        253_402_300_800_000: None,
    }
    result_df = auctions.with_event_time(table("server_time bigint", *zip(cases)))
    assert collect_as_dict(result_df, "server_time", "string(date)") == cases


def test_try_parse_bigint_accepts_only_plain_integers(table):
    cases = {
        " +120 ": 120,
        "-1": -1,
        "007": 7,
        "87.5": None,
        "\t5": None,
        "5\n": None,
        "": None,
        str(2**63): None,
    }
    assert (
        collect_as_dict(
            table("text string", *zip(cases)), "text", try_parse_bigint("text")
        )
        == cases
    )


@pytest.mark.parametrize(
    "granularity, day, expected",
    [
        ("week", date(2024, 10, 6), date(2024, 9, 29)),
        ("week", date(2024, 10, 5), date(2024, 9, 22)),
        ("month", date(2024, 3, 31), date(2024, 2, 1)),
        ("quarter", date(2024, 1, 1), date(2023, 10, 1)),
    ],
)
def test_previous_period_start(spark, granularity, day, expected):
    assert (
        spark.range(1)
        .selectExpr(previous_period_start(literal(day), granularity))
        .first()[0]
        == expected
    )


def test_extracts_registered_domains(table):
    rules_df = table(
        "rule string",
        ("example",),
        ("co.example",),
        ("*.zone.test",),
        ("!city.zone.test",),
    )
    cases = {
        "https://WWW.Shop.co.example:80/a": "shop.co.example",
        "shop.example/a@b.example": "shop.example",
        " //me@x@m.shop.example.:?q": "shop.example",
        "http://a.b.west.zone.test": "b.west.zone.test",
        "http://a.b.city.zone.test": "city.zone.test",
        "city.zone.test": "city.zone.test",
        **dict.fromkeys(
            [
                "co.example",
                "west.zone.test",
                "zone.test",
                "a..shop.example",
                "shop.invalid",
                "",
                None,
            ]
        ),
    }
    resolved_df = auctions.SuffixRules(rules_df).with_domain(
        auctions.with_host(table("page_url string", *zip(cases)))
    )
    assert collect_as_dict(resolved_df, "page_url", "domain") == cases


def test_bare_wildcard_treats_every_tld_as_public_suffix(table):
    hosts_df = table("host string", ("a.b.c",), ("c",), ("a.b.co.example",))
    resolved_df = auctions.SuffixRules(
        table("rule string", ("*",), ("co.example",))
    ).with_domain(hosts_df)
    assert collect_as_dict(resolved_df, "host", "domain") == {
        "a.b.c": "b.c",
        "c": None,
        "a.b.co.example": "b.co.example",
    }


def test_device_class_and_os_are_aggregated_independently(table):
    hits_df = table(
        "session_id string, device_class string, os string",
        *[
            ("s", "phone", "droid"),
            ("s", "desktop", "win"),
            ("t", "tv", None),
            (None, "phone", "droid"),
        ],
    )
    rules_df = table(
        "priority bigint, device_class string, os string, device_category string",
        *[(2, "desktop", "droid", "exact"), (1, None, "droid", "first")],
    )
    assert sorted(devices.session_devices(hits_df, rules_df).collect()) == [
        ("s", "desktop", "droid", "first"),
        ("t", "tv", None, "unknown"),
    ]


def test_duplicate_join_keys_on_both_sides_multiply_revenue(table):
    auctions_df = table(
        f"fs_auction_id string, placement_id string, fs_session_id string, fs_clientservermask string, {COHORT_SCHEMA}",
        *[
            (auction_id, "top", "s", "22", *SAMPLE_COHORT)
            for auction_id in ("undefined", "undefined", "x", "unwon", None)
        ],
    ).selectExpr("*", "timestamp_millis(0) AS ts")
    wins_df = table(
        "auction_id string, placement_id string, bidder string, cpm bigint",
        *[("undefined", "top", "a", 5_000)] * 3,
        *[("x", "top", "b", None), (None, "top", "c", 1)],
    )
    sessions_df = sessions.aggregate_sessions(
        auctions.attach_wins(auctions_df, auctions.win_totals(wins_df), keep_unwon=True)
    )
    assert collect_as_dict(sessions_df, "winning_bidder", "revenue") == {
        "a": 0.003,
        "b": 0.0,
        None: 0.0,
    }


@pytest.fixture(scope="module")
def codebook(table) -> masks.MaskCodebook:
    return masks.MaskCodebook(
        table("position bigint, bidder string", (1, "a"), (2, "b"), (3, "c")),
        table(
            "mask_value string, status string",
            ("0", "disabled"),
            ("1", "server"),
            ("2", "client"),
        ),
        table(
            "bidder string, valid_from date, valid_to date, from_status string, to_status string",
            ("a", date(2024, 8, 28), date(2024, 9, 24), "disabled", "server"),
            ("a", date(2024, 9, 10), date(2024, 9, 12), "disabled", "client"),
            ("a", None, None, "server", "throttled"),
        ),
    )


def test_overrides_use_half_open_ranges_pick_min_status_and_do_not_chain(
    table, codebook
):
    cases = {
        (8, 27): "disabled",
        (8, 28): "server",
        (9, 11): "client",
        (9, 12): "server",
        (9, 24): "disabled",
    }
    entries_df = table(
        "position bigint, mask_value string, date date",
        *((1, "0", date(2024, *month_day)) for month_day in cases),
    )
    assert [
        row.status for row in codebook.decode(entries_df).orderBy("date").collect()
    ] == list(cases.values())


def test_session_is_counted_once_per_winning_bidder(table, codebook):
    sessions_df = table(
        f"date date, fs_clientservermask string, winning_bidder string, revenue_units bigint, {COHORT_SCHEMA}",
        *[
            (DAY, "2209", "a", 20_000, *SAMPLE_COHORT),
            (DAY, "2209", "b", 30_000, *SAMPLE_COHORT),
            (DAY, "", "a", 1, *SAMPLE_COHORT),
        ],
    )
    stats_df = masks.compute_bidder_statistics(sessions_df, codebook)
    assert collect_as_dict(
        stats_df, "bidder", "struct(status, session_count, wins, revenue, revenue_sq)"
    ) == {
        "a": ("client", 2, 1, 0.002, 4e-6),
        "b": ("client", 2, 1, 0.003, 9e-6),
        "c": ("disabled", 2, 0, 0.0, 0.0),
        None: (None, 2, 0, 0.0, 0.0),
    }
