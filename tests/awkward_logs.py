"""Small synthetic log and lookup tables that cover as many edge cases as possible.

Traffic is concentrated on a few days and cohorts, so that all eight levels pass the default thresholds.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bidslate.sources.schemas import LOG_SCHEMAS, LOOKUP_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}

DAYS = [
    *(date(2024, 7, day) for day in (21, 22, 23, 29)),
    *(date(2024, 8, day) for day in (30, 31)),
    *(date(2024, 9, day) for day in (1, 25, 28, 30)),
    *(date(2024, 10, day) for day in (1, 2, 4, 5, 6, 7, 8, 9, 10)),
]

# `ash` holds two positions, `Ash` differs from it only in case, `rn` is also a column name, `marnoq` is excluded.
BIDDERS = [
    "ash",
    "Ash",
    "birch",
    "o'ak",
    "rn",
    "élm",
    "marnoq",
    None,
    "fir",
    "ash",
    "yew",
    "9pine",
    "lime",
    "larch",
]
BIDDERS += ["maple", "rowan", "alder"]

LOOKUP_ROWS = {
    "bidder_positions": [
        *enumerate(BIDDERS, start=1),
        (0, "zeroth"),
        (-1, "last"),
        (2**40, "far"),
    ],
    "mask_statuses": [
        *[("0", "disabled"), ("1", "server"), ("2", "client")],
        *[("é", "client"), ("n", None), ("", "client")],
    ],
    "country_map": [
        *[
            ("US", "NA"),
            ("CA", "NA"),
            ("MX", "NA"),
            ("NA", "AF"),
            ("DE", "EU"),
            ("default", "EU"),
        ],
        *[("AQ", None), ("BV", ""), ("", "EU")],
    ],
    "status_overrides": [
        ("birch", date(2024, 8, 31), date(2024, 10, 2), "disabled", "client"),
        ("birch", date(2024, 9, 28), None, "disabled", "server"),
        ("birch", None, None, "client", None),
        ("fir", None, date(2024, 9, 1), "client", "disabled"),
        ("fir", None, None, "disabled", "client"),
        ("fir", None, None, "disabled", "client"),
        ("yew", date(2024, 10, 5), date(2024, 10, 1), "server", "client"),
        ("yew", None, None, None, "client"),
        (None, None, None, "disabled", "client"),
    ],
    "device_rules": [
        (30, "desktop", None, "desktop"),
        (35, "desktop", None, "never"),
        (10, None, "odd", "default"),
        (40, "phone", "droid", "phone"),
        (-(2**63), "watch", None, ""),
        (50, None, None, "other"),
        (60, "tv", None, "never"),
    ],
    "rtt_bands": [
        *[
            ("desktop", 0, 100, "fast"),
            ("desktop", 50, 300, "medium"),
            ("desktop", 300, None, "slow"),
        ],
        *[
            ("phone", 0, 100, "fast"),
            ("phone", 0, 100, "fast"),
            ("phone", 400, None, "slow"),
        ],
        *[("default", -10, None, "default"), ("other", 200, 100, "never")],
    ],
    "public_suffixes": [
        (rule,)
        for rule in (
            "example",
            "example",
            "co.example",
            "*.zone.test",
            "!city.zone.test",
            "büro.example",
            "",
        )
    ],
}

# The username and password in one of these URLs are dummy test values.
_EDGE_CASE_URLS = [
    *(
        None,
        "",
        " ",
        "no url at all",
        "https://",
        "http://10.0.0.1/x",
        "co.example",
        "https://zone.test/",
    ),
    *(
        "https://west.zone.test",
        "//a.west.zone.test?x=//y",
        "https://www.city.zone.test#top",
        "https://a..b.example",
    ),
    *(
        " HTTPS://me:pw@x@WWW.News.Example.:8443/a@b ",
        "news.example:/",
        "news.example..",
        "https://Ü.BÜRO.example/",
    ),
    "https://news.example/" + "x" * 7000,
]
_EDGE_CASE_RTTS = [
    "",
    "NaN",
    "87.5",
    " 120 ",
    "+60",
    "-1",
    "\t5",
    "1e2",
    "٣",
    str(2**63 - 1),
    str(2**63),
    "007",
]
_EDGE_CASE_TAGS = [
    None,
    "",
    "debug",
    "prev_fs_testgroup=control",
    "note=a\nfs_testgroup=experiment",
    "fsXtestgroup=x",
]


def epoch_millis(day: date, hour: float = 12) -> int:
    return int(((day - date(1970, 1, 1)).days * 24 + hour) * 3_600_000)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to Parquet using the declared schema of the named input table."""
    fields = [
        column.split(" ")
        for column in {**LOG_SCHEMAS, **LOOKUP_SCHEMAS}[name].split(", ")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the input tables and return their directory. Omitted lookups use `LOOKUP_ROWS`; omitted logs are empty."""
    for name, rows in {
        **dict.fromkeys(LOG_SCHEMAS, ()),
        **LOOKUP_ROWS,
        **tables,
    }.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_won_session_logs(
    sessions: Iterable[tuple[date, str, int]], mask: str = "222"
) -> dict[str, list[tuple]]:
    """Build well-formed logs with one experiment session per (day, winner, revenue) tuple."""
    logs: dict[str, list[tuple]] = {"auctions": [], "wins": []}
    for index, (day, winner, revenue) in enumerate(sessions):
        tags = [
            f"fs_auction_id=a{index}",
            f"fs_session_id=s{index}",
            f"fs_clientservermask={mask}",
        ]
        tags += ["fs_testgroup=experiment", "floors_rtt=1"]
        logs["auctions"].append(
            (epoch_millis(day), "top", "US", "a.example", tags, day)
        )
        logs["wins"].append((f"a{index}", "top", winner, revenue * 10**7, day))
    return logs


def make_edge_case_logs(num_sessions: int = 1800) -> dict[str, list[tuple]]:
    """Generate the page hit, auction and win logs, including malformed, duplicate and late-arriving rows."""
    rng = random.Random(7)
    logs: dict[str, list[tuple]] = {name: [] for name in LOG_SCHEMAS}

    def maybe_replace(value, edge_cases: Sequence, probability: float = 0.04):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def emit_event(name: str, *row, day: date) -> None:
        for _ in range(maybe_replace(1, [2, 3])):
            logs[name].append(
                (*row, day + timedelta(maybe_replace(0, [-1, 1, 1, 2, 8], 0.08)))
            )

    for session_index in range(num_sessions):
        day, hour = rng.choice(DAYS), maybe_replace(rng.uniform(0, 22), [23.9], 0.1)
        session_id = maybe_replace(f"s{session_index}", ["undefined", "undefined", ""])
        mask = "".join(
            rng.choices(
                "0122222222énx", k=maybe_replace(len(BIDDERS), [0, 3, len(BIDDERS) + 2])
            )
        )
        country = maybe_replace(
            rng.choice(["US"] * 6 + ["DE", "default", "NA"]),
            [None, "", "us", "AQ", "BV", "CA"],
            0.1,
        )
        url = maybe_replace(
            rng.choice(["https://www.news.example/a"] * 3 + ["m.shop.co.example"]),
            _EDGE_CASE_URLS,
            0.1,
        )
        url = maybe_replace(url, [f"https://site{rng.randrange(14)}.example"], 0.12)
        rtt = maybe_replace(
            str(rng.choice([20, 20, 70, 150, 500]) + rng.randrange(25)),
            _EDGE_CASE_RTTS,
            0.08,
        )
        group = maybe_replace(
            rng.choice(["experiment"] * 8 + ["optimised", "control"]),
            ["Experiment", "", "experiment "],
        )
        device = rng.choice(
            [("desktop", "win")] * 4
            + [("phone", "droid"), ("phone", "droid"), ("desktop", "odd")]
        )
        for _ in range(maybe_replace(2, [0])):
            hit_device = maybe_replace(
                device, [(None, None), ("", "droid"), ("watch", None), ("tv", "")]
            )
            emit_event(
                "page_hits", maybe_replace(session_id, [None]), *hit_device, day=day
            )

        for auction_index in range(rng.randint(1, 3)):
            auction_id = maybe_replace(
                f"a{session_index}-{auction_index}", ["undefined", ""], 0.01
            )
            placement = maybe_replace("top", ["rail", "", None])
            values = (auction_id, mask, group, rtt, session_id)
            keys = (
                "fs_auction_id",
                "fs_clientservermask",
                "fs_testgroup",
                "floors_rtt",
                "fs_session_id",
            )
            tags = [
                maybe_replace(f"{key}={value}", ["floors_rtt=1", "x=y"], 0.01)
                for key, value in zip(keys, values)
            ]
            tags += maybe_replace([], [[tag] for tag in _EDGE_CASE_TAGS], 0.1)
            rng.shuffle(tags)
            millis = maybe_replace(
                epoch_millis(day, hour + auction_index / 4),
                [None, 0, -1, 2**63 - 1, -(2**63)],
                0.02,
            )
            emit_event(
                "auctions",
                millis,
                placement,
                country,
                url,
                maybe_replace(tags, [None, []], 0.01),
                day=day,
            )
            for _ in range(maybe_replace(1, [0, 0, 0, 2], 0.3)):
                winner = maybe_replace(
                    rng.choice(BIDDERS[:-1] + BIDDERS[:5]),
                    ["", "stranger", "ash ", "zeroth", "last"],
                )
                cpm = maybe_replace(
                    rng.choice([5_000, 10_000, rng.randrange(2_000, 50_000)]),
                    [None, 0, -700],
                )
                win_auction_id = maybe_replace(auction_id, [None, "lost"])
                emit_event(
                    "wins",
                    win_auction_id,
                    placement,
                    winner,
                    maybe_replace(cpm, [2**33], 0.002),
                    day=day,
                )
    return logs
