"""Small edge-case versions of every dataset, skewed so that one client and one endpoint each have
about a third of the traffic. All data, including the malformed records, is synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import (
    DELIVERIES,
    UTC_TIMESTAMP,
    LINES_SCHEMA,
    at,
    line,
    object_key,
    make_arrow_table,
)

DATES = [
    date(2024, 2, 28),
    date(2024, 2, 29),
    *(date(2024, 3, day) for day in (2, 4, 5, 11, 16)),
]
INVALID_DATE = date(2024, 3, 13)
HOT_ENDPOINT = "/api/checkout/pay"
ENDPOINTS = [
    HOT_ENDPOINT,
    HOT_ENDPOINT.upper(),
    "/item/17",
    "/item/204/",
    "",
    "/商品/🎁",
    "/\uffee",
]
UTC_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 0, 345, -210, -480)]


def _to_extended_format(text: str) -> str:
    return ' "-" "agent/1.0 (x)" '.join(text.rsplit(" ", 1))


def _generate_traffic_lines(rng: random.Random, day: date, count: int) -> list[str]:
    def generate_line() -> str:
        timestamp = at(10, day=day) + timedelta(seconds=rng.randrange(9_000))
        timestamp -= timedelta(hours=rng.choice([0] * 12 + [11, 24, 48, -13, -30]))
        return line(
            rng.choice(
                ["10.0.0.1", f"10.0.1.{rng.randrange(25)}", f"::{timestamp.second % 4}"]
            ),
            timestamp.astimezone(timezone(rng.choice(UTC_OFFSETS))),
            rng.choice(["GET", "GET", "POST", "get"]),
            rng.choice(ENDPOINTS + ENDPOINTS[:1] * 2) + rng.choice(["?", "?a=1?b"]),
            rng.choice([200, 200, 200, 101, 304, 404, 500]),
            rng.choice([0, 7, 2**33]),
            rng.choice(["0.000005", "0.000015", "0.010", f"{rng.random():.6f}"]),
        )

    return [generate_line() for _ in range(count)]


def _generate_edge_case_lines(day: date) -> list[str | None]:
    noon = at(12, day=day)
    edge_times = [
        "01/Jan/1970:00:00:05 +0100",
        "01/Jan/0001:00:00:00 +0000",
        "1/mAr/2024:1:2:3\tZ",
    ]
    return [
        *(
            None,
            "",
            " ",
            "  ",
            "\u00a0\t",
            "garbage",
            "garbage",
            "\ufeffgarbage",
            "a'b\"c\\d\x00",
        ),
        *("x" * 500 + "a", "x" * 500 + "b", "🎁" * 600),
        *(
            line(time=noon, target="/" + "p" * 600, status=status)
            for status in (999, 600, 200)
        ),
        *(line(time=noon, target="/" + "🎁" * length) for length in (199, 200)),
        *(
            line(time=noon, target="/slow", seconds=s)
            for s in ("99999.99999", "100000", "1.2.3")
        ),
        line(time=noon, target="/limit", seconds="99999.99999"),
        *(
            line(time=time)
            for time in (*edge_times, "unset " * 40, "30/Feb/2024:00:00:00 Z")
        ),
        line(time=noon, size=2**63),
        "\ufeff" + line(time=at(3, day=day)),
        "\u3000" + line(time=noon).replace(" ", "\u00a0\t") + "\u2028",
        _to_extended_format(line(time=noon)),
        *[line("1" * 46, noon)] * 30,
        *(
            line("burst", at(day=day) + timedelta(seconds=3 * step - 30))
            for step in range(21)
        ),
        *(
            line("pause", noon + timedelta(seconds=gap))
            for gap in (0, 1800, 3601, 3601)
        ),
        *(
            line(
                f"scan-{7 * (step + offset) % 23}",
                noon,
                target=f"/gone/{step}",
                status=404,
            )
            for step in range(day.day % 5, 18, 5)
            for offset in (0, 1)
        ),
    ]


def _generate_mixed_format_lines(rng: random.Random, day: date) -> list[str | None]:
    timed_lines = _generate_traffic_lines(rng, day, 40)
    common_lines = [
        text.rsplit(" ", 1)[0].replace(" - - ", " - ann ") for text in timed_lines[:15]
    ]
    record = {
        "time": f"{day}T10:15:00+05:30",
        "client": "10.0.0.1",
        "request": {"method": "GET", "target": "/ä b?c"},
        "status": 200,
        "bytes": 5,
        "seconds": 0.000015,
    }
    overrides = [
        *(
            {},
            {"extra": [1, {"a": None}]},
            {"seconds": 2},
            {"bytes": -1},
            {"status": 503},
        ),
        *({"time": time} for time in (f"{day}T10:15:00.75Z", f"{day}T10:15:00")),
        {"time": "2024-02-30T00:00:00Z"},
        *({"status": status} for status in ("200", 200.0, 99)),
        *({"seconds": "0.5"}, {"seconds": -1}),
        *(
            {"client": 7},
            {"client": None},
            {"request": "GET /"},
            {"bytes": 2**63},
            {"bytes": True},
        ),
    ]
    json_lines = [
        json.dumps(dict(reversed((record | override).items())))
        for override in overrides
    ]
    return [
        *timed_lines,
        *map(_to_extended_format, timed_lines[:10]),
        *common_lines,
        *(text.rsplit(" ", 1)[0] + ' - "-" "agent"' for text in common_lines),
        *json_lines,
        *(
            json_lines[0] * 2,
            json_lines[0][:-9],
            json_lines[0].replace('"', "'"),
            "{}",
            "{",
            None,
            "\t",
        ),
        *(line(status="OK"), line(status="+200"), line(size="-5"), line(size="4k")),
        *(
            line(seconds=s)
            for s in ("2.5e-2", "-1", "-0.0", "nan", "1e30", "12ms", "+.5")
        ),
    ]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    first, second, third = (
        "\n".join(_generate_traffic_lines(rng, DATES[0], 6)).encode() for _ in range(3)
    )
    valid = [
        first,
        second + b"\n",
        third.replace(b"\n", b"\r\n"),
        third.replace(b"\n", b"\r"),
    ]
    bodies = [
        *valid,
        *[first] * 8,
        *(None, b"", b"\xef\xbb\xbf", b"\n", b"\r\n\r\n", b"not a log"),
        *(b"\xff\xfe", b"\xed\xa0\x80"),
        *(
            b"\xef\xbb\xbf" + first,
            b"\xef\xbb\xbf" * 2 + first,
            first + b"\n\n\x0c\xe2\x80\xa8x",
        ),
    ]
    valid_keys = [object_key(day, name) for day in DATES[:3] for name in "abc"]
    invalid_keys = [
        *(object_key(name=name) for name in ("", "a/b")),
        *(object_key().replace("month=01", month) for month in ("month=1", "month=13")),
        object_key() + "\n",
    ]
    files = [(rng.choice(valid_keys), body) for body in bodies] + list(
        zip(invalid_keys, valid * 2)
    )
    file_ids = rng.sample(range(-50, 50), len(files))
    return [
        (file_id, key, at(day=DATES[0]) + rng.randrange(4) * timedelta(1, 0.7), body)
        for file_id, (key, body) in zip(file_ids, files)
    ]


def _generate_stored_metrics(rng: random.Random) -> list[tuple]:
    window_starts = [
        datetime(2024, month, day, tzinfo=UTC) + timedelta(minutes=30 * step)
        for month, day in ((1, 31), (2, 5), (2, 12), (2, 28))
        for step in range(60)
    ]
    rows = []
    for start in window_starts:
        for endpoint in ENDPOINTS[: rng.choice([1, 1, 2, 7])]:
            for category in rng.sample(["2xx", "4xx", "5xx", "1xx", "other"], 3):
                latency = (
                    Decimal(rng.choice([1001] * 9 + [2 ** rng.randrange(30)])) / 100
                )
                count = rng.choice([0, 1, 4, 16, 20])
                measures = (count, Decimal("33.33"), latency, latency, 2**33)
                loaded_at = rng.choice([None, start])
                rows.append(
                    (start, endpoint, category, *measures, start.date(), loaded_at)
                )
    idle_values = (0, Decimal(0), Decimal(5), Decimal(5), 0, date(2024, 1, 2), None)
    return [*rows, (datetime(2024, 1, 2, 5, tzinfo=UTC), "/idle", "2xx", *idle_values)]


def write_edge_case_datasets(output_dir: Path) -> None:
    """Write all datasets as Parquet files."""
    rng = random.Random(7)

    def write_dataset(name: str, rows, schema) -> None:
        pq.write_table(
            make_arrow_table(rows, pa.schema(schema)), output_dir / f"{name}.parquet"
        )

    def write_lines(name: str, files: dict[date, list]) -> None:
        rows = [
            (day, rng.choice("abc"), text)
            for day in sorted(files)
            for text in files[day]
        ]
        rows_with_ids = [(2**40 + i, *row) for i, row in enumerate(rows)]
        write_dataset(name, rng.sample(rows_with_ids, len(rows_with_ids)), LINES_SCHEMA)

    lines_by_date = {
        day: _generate_traffic_lines(rng, day, 250) + _generate_edge_case_lines(day)
        for day in DATES
    }
    invalid_lines = [
        *map(_to_extended_format, _generate_traffic_lines(rng, INVALID_DATE, 9)),
        line(time="?" * 300),
    ]
    write_lines("access_lines", lines_by_date | {INVALID_DATE: invalid_lines})
    resent_dates = (DATES[1], INVALID_DATE, date(2024, 3, 1))
    write_lines(
        "resent_lines",
        {day: _generate_traffic_lines(rng, day, 40) + ["new"] for day in resent_dates},
    )
    write_lines(
        "mixed_lines",
        {day: _generate_mixed_format_lines(rng, day) for day in DATES[:2]},
    )
    write_dataset("log_files", _generate_deliveries(rng), DELIVERIES)

    decimal = pa.decimal128(10, 2)
    int64 = pa.int64()
    string = pa.string()
    date32 = pa.date32()
    write_dataset(
        "stored_metrics",
        _generate_stored_metrics(rng),
        {"window_start": UTC_TIMESTAMP, "endpoint": string, "status_category": string}
        | {
            "request_count": int64,
            "error_rate": pa.decimal128(5, 2),
            "avg_response_ms": decimal,
        }
        | {
            "p95_response_ms": decimal,
            "total_bytes": int64,
            "log_date": date32,
            "loaded_at": UTC_TIMESTAMP,
        },
    )
    raw_lines = ["garbage", _to_extended_format(line())] * 2 + [
        " ",
        "x" * 500,
        line(),
        line().ljust(500),
    ]
    rejects = enumerate(
        product([date(2024, 1, 30), date(2024, 1, 31), DATES[1]], raw_lines)
    )
    write_dataset(
        "stored_rejects",
        [
            (i - 5, raw, f"reason {i % 5}", d, at() if i % 2 else None)
            for i, (d, raw) in rejects
        ],
        {"id": int64, "raw_line": string, "rejection_reason": string}
        | {"log_date": date32, "rejected_at": UTC_TIMESTAMP},
    )
    top_ips = [
        (ip, d) for d in (date(2024, 1, 1), DATES[1], INVALID_DATE) for ip in "aab"
    ]
    write_dataset(
        "stored_top_ips",
        [(i, ip, 9, i, Decimal("1.25"), d, None) for i, (ip, d) in enumerate(top_ips)],
        {"id": int64, "ip": string, "request_count": int64, "unique_endpoints": int64}
        | {"avg_response_ms": decimal, "log_date": date32, "loaded_at": UTC_TIMESTAMP},
    )
    start = at(10, 30, day=DATES[1])
    noon = at(12, day=DATES[1])
    incidents = [
        *[(ENDPOINTS[0], start, noon)] * 2,
        *(
            (None, start, None),
            ("", start, None),
            (None, noon, start),
            (None, noon, noon),
        ),
        *(("/unknown", start, noon), (None, noon, noon + timedelta(microseconds=1))),
        (
            None,
            datetime(1969, 12, 31, 22, tzinfo=UTC),
            datetime(1970, 1, 2, tzinfo=UTC),
        ),
    ]
    write_dataset(
        "incidents",
        [(i, *incident) for i, incident in enumerate(incidents)],
        {
            "incident_id": int64,
            "endpoint": string,
            "started_at": UTC_TIMESTAMP,
            "ended_at": UTC_TIMESTAMP,
        },
    )
    labels = [rng.choice([True, False, None]) for _ in range(40)]
    review_times = [None, at(day=date(2024, 4, 2)), at(day=date(2024, 4, 15))]
    write_dataset(
        "ip_labels",
        [
            (f"10.0.1.{i % 30}", is_bot, review_times[i % 3])
            for i, is_bot in enumerate(labels)
        ],
        {"ip": string, "is_bot": pa.bool_(), "reviewed_at": UTC_TIMESTAMP},
    )
