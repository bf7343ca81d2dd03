"""Small synthetic input tables covering edge cases: ties, nulls, duplicates and malformed text."""

import json
import random
import urllib.parse

import pyarrow.parquet as pq

from tests.support import (
    DEFAULT_SOURCE_RECORD,
    TABLE_SCHEMAS,
    make_arrow_table,
    day,
    line,
    parse_utc,
)

# The last two brands sort in opposite orders by code point and by UTF-16 code unit.
DIMENSIONS = {
    "campaign_id": ["c1", "c1", "c1", "c2", "C2", "c3", "", " ", "unknown_campaign"],
    "ad_id": ["7", "7", "007", "a1", "a2", "a3", "", "\t", "unknown_ad"],
    "brand": [
        "Brisk",
        "Brisk",
        "brisk",
        "Café",
        "Café",
        " \n",
        "Unknown",
        "Ａ",
        "\U0001f600",
    ],
    "country": ["XA", "XA", "XB", "XA ", "", "Unknown"],
    "state": ["Velquor", "Tarnvesk", "South", " ", "Unknown"],
    "city": ["Harbour", "Hill", 'O\'Ford "x"', "y" * 2000, "", "Unknown"],
    "zipcode": ["00100", "Q1W-1", "100", "\r", "000000"],
}
SPENDS = [
    "0",
    "-3.5",
    " 7.25 ",
    "\t8\n",
    "1e1",
    "+.5",
    "5.",
    "",
    "n/a",
    "$4",
    "12,5",
    "NaN",
    "1e999",
    "1d",
    None,
]
DATES = [
    "2026-03-01",
    "2026-3-1",
    " 2026-03-01T06:30:00Z",
    "2026-02",
    "2026",
    "2026-02-30",
    "",
    "soon",
    None,
]
BATCHES = [
    ("2026-03-01", "22-00"),
    ("2026-03-01", "22-17"),
    ("2026-03-02", "01-00"),
    ("2026-03-02", "02-59"),
    ("2026-03-08", "05-00"),
    ("2026-03-08", "07-30"),
]


def write_tables(output_dir, tables):
    for name, spark_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), spark_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    files = _make_raw_files(rng)
    return {
        "delivery_records": _make_records(rng),
        "delivery_history": _make_history(rng),
        "feed_payloads": _make_payloads(rng),
        "raw_files": files,
        "file_notices": _make_notices(rng, [file["object_key"] for file in files]),
        "campaign_budgets": _make_budgets(rng),
        "monitored_history": _make_history(rng),
    }


def _make_source_record(rng):
    clicks = rng.choice([1, 8, 8, 200, 200, 999, 0, -1, None])
    return {
        **{name: rng.choice([*choices, None]) for name, choices in DIMENSIONS.items()},
        "date": rng.choice(DATES),
        "impressions": rng.choice([999, 1000, 1000, 5999, 5999, 2**33, 0, None]),
        "clicks": clicks,
        "spend": rng.choice([rng.choice(SPENDS), str(rng.randrange(30000) / 100)]),
        "conversions": rng.choice([0, 0, 1, 1, clicks, -2, 9, None]),
    }


def _make_records(rng):
    rows = []
    for (date, time), size in zip(BATCHES, [300, 1, 25, 40, 60, 12], strict=True):
        batch = [_make_source_record(rng) for _ in range(size)] + [
            rng.choice(rows) for _ in range(size // 10) if rows
        ]
        rows += [
            {**row, "partition_date": date, "partition_time": time}
            for row in batch + batch[:2]
        ]
    return [
        *rows,
        {
            **DEFAULT_SOURCE_RECORD,
            "spend": None,
            "partition_date": "2026-03-01",
            "partition_time": "06-00",
        },
    ]


def _make_history(rng):
    rows = []
    for i in range(1500):
        arrival_day = rng.randrange(-24, 0)
        impressions = rng.choice([1, 999, 1000, 5999, 40_000])
        clicks = rng.choice([1, impressions, 1 + impressions // 50])
        row = {
            **{name: rng.choice(choices) for name, choices in DIMENSIONS.items()},
            "date": rng.choice(
                [day(arrival_day)] * 5
                + [day(arrival_day + 1), day(arrival_day - 40), None]
            ),
            "impressions": impressions,
            "clicks": clicks,
            "spend": rng.choice([0.0, -2.5, 1.005, 9.75, 20.0]) if i % 300 else 9000.0,
            "conversions": rng.choice([0, 1, -1, clicks // 10]),
            "partition_date": str(day(arrival_day)),
            "partition_time": rng.choice(["06-00", "22-00"]),
        }
        if i % 25 == 0:
            row |= {
                "campaign_id": rng.choice([f"k{rng.randrange(30)}", ""]),
                "ad_id": f"b{rng.randrange(30)}",
            }
        rows += [row] * rng.choice([1] * 9 + [2]) * {-3: 2, -9: 3}.get(arrival_day, 1)
    return rows


def _make_budgets(rng):
    return [
        {
            "budget_id": budget_id,
            "campaign_id": rng.choice([*DIMENSIONS["campaign_id"][2:], "idle", None]),
            "period_start": rng.choice([day(-28), day(-21), day(-7), day(30), None]),
            "amount": rng.choice([0.0, 1.005, -50.0, 300.0, 2000.0, None]),
        }
        for budget_id in range(60)
    ]


def _make_json_record(rng):
    fields = {
        name: value
        for name, value in _make_source_record(rng).items()
        if rng.random() > 0.03
    }
    overrides = [
        {},
        {},
        {"ad_id": 7},
        {"spend": 12.5},
        {"clicks": "8"},
        {"clicks": 8.0},
        {"slot": {"clicks": 1}},
    ]
    fields |= rng.choice([*overrides, {"tags": ["a},{b"], "Brand": True}])
    return json.dumps(
        dict(rng.sample(list(fields.items()), len(fields))),
        ensure_ascii=rng.random() < 0.5,
    )


def _make_payloads(rng):
    trailing_elements = [
        "null",
        "3",
        json.dumps(line()),
        f"[{line()}]",
        '"two\\nlines"',
    ]
    arrays = [
        "[\n"
        + ",\n".join([*(_make_json_record(rng) for _ in range(30)), element])
        + "]"
        for element in trailing_elements
    ]
    empty_or_malformed = [
        None,
        "",
        " \n",
        "[]",
        "[ ]",
        "null",
        line(),
        "<html>",
        arrays[0][:-9],
        arrays[0] + " x",
    ]
    fetch_times = [
        "2026-03-10 23:59:59.999999",
        "2026-03-10 23:59:00",
        "2026-03-11 00:00:00",
    ]
    bodies = enumerate([*arrays, *empty_or_malformed, *arrays[:2], arrays[0], "[]"])
    return [
        {
            "payload_id": -i,
            "fetched_at": parse_utc(rng.choice(fetch_times)),
            "body": body,
        }
        for i, body in bodies
    ]


def _make_raw_files(rng):
    invalid_lines = [
        "",
        "  ",
        "null",
        '"error"',
        "timed out",
        line()[:-1],
        f"[{line()}]",
        line() + " x",
        "{}",
        "12",
    ]
    file_names = ["a.json", "b c.json", "ré+x.json", "100%25 run=1.json"]
    prefixes = [
        "raw/2026-03-08/05-00",
        "raw/partner/2026-03-08/05-00",
        "raw/2026-03-09/00-07",
    ]
    files = []
    for key in (
        f"{prefix}/{file_name}" for prefix in prefixes for file_name in file_names
    ):
        lines = [
            *(_make_json_record(rng) for _ in range(15)),
            *rng.sample(invalid_lines, 3),
        ]
        body = rng.choice(["\n", "\r\n"]).join(rng.sample(lines, len(lines)))
        files.append(
            {
                "object_key": key,
                "landed_at": parse_utc(f"2026-03-09 00:{len(files):02}:01.5"),
                "body": body,
            }
        )
    return [
        *files,
        {**files[0], "object_key": "raw/2026-03-09/09-00/empty.json", "body": ""},
    ]


def _make_notices(rng, keys):
    encoded_keys = [urllib.parse.quote_plus(key, safe="/") for key in keys[2:]]
    invalid_keys = [
        None,
        "raw/%",
        "raw/%zz",
        "raw/%+1",
        "raw/%FF",
        "short/key",
        "",
        "a/b/c",
        "//",
    ]
    entries = [
        None,
        *(
            {"bucket": "store", "object_key": key}
            for key in [*encoded_keys, *encoded_keys, *invalid_keys]
        ),
    ]
    rng.shuffle(entries)
    entry_lists = [
        None,
        [],
        *(
            entries[start : start + 4] + entries[start : start + 1]
            for start in range(0, 32, 3)
        ),
    ]
    notices = [
        {
            "notice_id": notice_id,
            "sent_at": parse_utc(f"2026-03-09 00:{rng.randrange(20):02}:00.25"),
            "entries": entry_list,
        }
        for notice_id, entry_list in enumerate(entry_lists)
    ]
    return notices + notices[2:5]
