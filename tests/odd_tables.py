"""A small dataset of edge cases: nulls, duplicates, ties, extremes and malformed values.

All of it, including the corrupted text and bytes, is synthetic test data.
"""

import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorcast import schema

NAN, INF = float("nan"), float("inf")

_ORDERS_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz"
_STATES = [
    ("CA", "California", True),
    ("NV", "Nevada", True),
    ("WA", "Washington", True),
    ("DC", "Washington", False),
    ("AK", "Alaska", False),
]
_AREAS = ["CA", "CA-1", "CA-2", "NV", "NV-1", "AK"]
_EDGE_CASE_AREAS = [
    None,
    "",
    "ca",
    " CA",
    "-",
    "CA-1#2",
    "CA-\u00c9",
    "ZZ-\U0001f30b",
    "ZZ-\uff21",
]
_EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "NaN",
        "Infinity",
        "4,5",
        "1d",
        "0x10",
        "\uff14",
        "4.5\x00",
        "1e",
        ".",
        "--1",
    ),
    *("\t4.5\n", " 4. ", ".5", "+4E0", "-0.0", "3.9999999999999999999", "1e30", "-3.7"),
]


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write all input tables to `folder`. If `empty` is set, only `us_states` has rows."""
    rng = random.Random(7)
    tables = {
        "areas": (schema.AREAS, _make_areas()),
        "feed_lines": (schema.FEED_LINES, _make_feed_lines(rng)),
        "quake_reports": (schema.QUAKE_REPORTS, _make_reports(rng)),
        "area_months": (schema.AREA_MONTHS, _make_history(rng)),
        "scored_months": (schema.SCORED_MONTHS, _make_scored_rows(rng)),
        "serving_cells": (schema.SERVING_CELLS, _cells(rng)),
        "search_requests": (schema.SEARCH_REQUESTS, _make_requests(rng)),
        "orders": (_ORDERS_SCHEMA, _make_orders(rng)),
    }
    write_table(folder, "us_states", schema.US_STATES, _STATES)
    for name, (schema_ddl, rows) in tables.items():
        write_table(folder, name, schema_ddl, [] if empty else rows)
    return str(folder)


def write_table(folder: Path, name: str, schema_ddl: str, rows) -> None:
    """Write one table as a Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at or near a month boundary or the Pacific daylight saving time gap."""
    boundary = rng.choice(
        [datetime(2024, 12, 1), datetime(2025, 1, 1), datetime(2025, 3, 9, 2, 30)]
    )
    return boundary + timedelta(
        microseconds=rng.choice([-1, 0, 1]), minutes=rng.choice([0, 30, 999])
    )


def _make_areas() -> list:
    def make_polygon(*vertices):
        return [vertex and {"lon": vertex[0], "lat": vertex[1]} for vertex in vertices]

    square = make_polygon((0, 0), (2, 0), (2, 2), (0, 2))
    return [
        ("CA", "square", square),
        ("CA-1", "concave", make_polygon((2, 0), (6, 0), (6, 4), (4, 1), (2, 4))),
        ("CA-2", None, make_polygon((6, 4), (7, 4), (NAN, 5))),
        ("NV", "overlapping", make_polygon((1, 1), (3, 1), (3, 3), (1, 3))),
        ("NV-1", "none", None),
        ("AK", "a line", make_polygon((-0.0, 0), (9, 9))),
        ("WA", "vast", make_polygon((-500, 3.5), (500, 3.5), (0, 900))),
        ("WA-1", "copy", square),
        ("WA-2", "holed", make_polygon((0, 0), None, (5, None), (5, 5))),
        ("WA-3", "bow tie", make_polygon((-1, -1), (0, 3), (0, -1), (-1, 3))),
    ]


def _make_feed_lines(rng: random.Random) -> list:
    edge_case_times = [
        "",
        "2015-02-30T04:05:06.780Z",
        "2015-03-09T24:05:06.780Z",
        "2015-03-09T04:05:06Z",
    ]
    places = [
        '"N of A, CA"',
        '"""Old"" B,  nevada "',
        '"C, Washington"',
        "Alaska",
        '"D, Peru"',
    ]
    edge_case_places = [
        "",
        '""',
        '"open',
        'mid"quote',
        '"a"b',
        '"' + 'x"",' * 20_000 + ' CA"',
        "a,b",
    ]
    lines = [
        None,
        "",
        " ",
        "time,latitude",
        "timeout",
        ",,,,,,,",
        '"","","","","","","",""',
    ]
    for _ in range(300):
        time = f"2015-{rng.randint(1, 12):02d}-01T00:00:00.000Z"
        fields = [
            _maybe_edge_case(rng, time, [*edge_case_times, f'"{time}"', f" {time}"]),
            *(
                _maybe_edge_case(
                    rng, f"{rng.uniform(2, 5):.1f}", _EDGE_CASE_NUMBERS, 0.2
                )
                for _ in range(4)
            ),
            _maybe_edge_case(rng, f"q{rng.randrange(150)}", ["", '""', " ", '"q,1"']),
            _maybe_edge_case(rng, rng.choice(places), edge_case_places, 0.2),
            _maybe_edge_case(rng, "reviewed", ["", " x "]),
        ]
        lines.append(",".join(fields))
    return [
        (index, f"file{index // 100}.csv", line) for index, line in enumerate(lines)
    ]


def _make_reports(rng: random.Random) -> list:
    rows = [
        (
            report_id,
            rng.randrange(200),
            _maybe_edge_case(
                rng, rng.choice(_AREAS), [*_EDGE_CASE_AREAS, *[None] * 20], 0.4
            ),
            _maybe_edge_case(
                rng, _random_timestamp(rng), [None, datetime(1899, 12, 31)]
            ),
            _maybe_edge_case(
                rng, rng.choice([2.5, 3.0, 3.99, 4.0, 6.1]), [None, NAN, -1.0, 0.0]
            ),
            _maybe_edge_case(rng, rng.uniform(-1, 5), [None, NAN, INF, 1e300]),
            _maybe_edge_case(rng, rng.uniform(-1, 7), [None, NAN, -INF]),
            10.0,
            _maybe_edge_case(
                rng, "reviewed", [None, "deleted", "deleted", "Deleted"], 0.3
            ),
            _random_timestamp(rng),
            None,
        )
        for report_id in range(-5, 500)
    ]
    return _with_duplicates(rng, rows)


def _make_history(rng: random.Random) -> list:
    rows = []
    for area in _AREAS:
        for month_index in rng.sample(range(2017 * 12, 2024 * 12 + 9), 80):
            magnitude = rng.choice(
                [0.0, 3.1, 3.99, 4.0] if area[0] == "N" else [3.1, 4.0, 5.2]
            )
            rows.append(
                (
                    _maybe_edge_case(rng, area, _EDGE_CASE_AREAS, 0.05),
                    _maybe_edge_case(rng, month_index // 12, [None, 1899, 2010], 0.02),
                    _maybe_edge_case(
                        rng, month_index % 12 + 1, [None, 0, 13, 123, -1], 0.04
                    ),
                    _maybe_edge_case(rng, rng.randrange(9), [None, -2], 0.04),
                    _maybe_edge_case(rng, str(magnitude), [None, *_EDGE_CASE_NUMBERS]),
                    _maybe_edge_case(
                        rng, int(magnitude >= 4), [None, 0, 1, 2, -1], 0.05
                    ),
                )
            )
    late_start_rows = [("VT", 2023, 1, 1, "4.5", 1), ("OR", 2026, 5, 1, None, 0)]
    return _with_duplicates(rng, rows + late_start_rows)


def _make_scored_rows(rng: random.Random) -> list:
    edge_case_probabilities = [None, NAN, 0.0, 1.0, -1.0, 1.5, 0.00125, 1e-5, 0.123456]
    rows = [
        (
            _maybe_edge_case(rng, area, _EDGE_CASE_AREAS, 0.05),
            _maybe_edge_case(rng, month_index // 12, [None, 15, 2040, 2041], 0.04),
            _maybe_edge_case(rng, month_index % 12 + 1, [None, 0, 13, 123, 1], 0.05),
            _maybe_edge_case(rng, 3, [None, -1, 2**53 + 1]),
            _maybe_edge_case(
                rng, 4.5, [None, NAN, 0.125, 2.675, -1.375, 1234.567, 1e22]
            ),
            _maybe_edge_case(rng, rng.randrange(2), [None, 2, 1000, -100]),
            _maybe_edge_case(
                rng, rng.randrange(1, 20) / 20, edge_case_probabilities, 0.2
            ),
        )
        for area in _AREAS
        for month_index in rng.sample(range(2019 * 12, 2026 * 12), 75)
    ]
    null_tiebreak_rows = [("WA", 2025, 3, 1, mag, 0, 0.5) for mag in (None, 1.0)]
    return _with_duplicates(
        rng, [*rows, *null_tiebreak_rows, ("CA", 2030, 3, None, NAN, 0, 0.5)]
    )


def _cells(rng: random.Random) -> list:
    edge_case_keys = [
        *(
            "",
            "CA",
            "CA#2025#03#",
            "ca#2025#03",
            " CA#2025#03",
            "CA#2025#3",
            "CA#2025#003",
        ),
        *(
            "CA#+2025#03",
            "CA#2041#01",
            "CA#2025#13",
            "CA#2025#-1",
            "#2025#03",
            "CA#2025#3.0",
        ),
    ]
    edge_case_values = [
        *(
            text.encode()
            for text in [*_EDGE_CASE_NUMBERS, "12345678", "1.00", "9007199254740993"]
        ),
        *(
            b"\xff\xfe\x80",
            b"\xa01\xa0",
            b"\xff" * 4,
            b"\xff" * 8,
            b"\x00" * 9,
            b"-1e300",
        ),
        struct.pack(">d", 4.5),
    ]
    rows = []
    for seq in range(0, 2400, 3):
        measure = rng.choice(schema.MEASURES)
        valid_value = (
            struct.pack(">q", seq)
            if measure == schema.COUNT
            else rng.choice([b"1", b"0.125"])
        )
        key = f"{rng.choice(_AREAS)}#{rng.randint(2024, 2025)}#{rng.randint(1, 12):02d}"
        rows.append(
            (
                seq,
                _maybe_edge_case(rng, key, edge_case_keys),
                _maybe_edge_case(rng, f"s:{measure}", ["", "s:note", "S:MAX_MAG"]),
                _maybe_edge_case(rng, valid_value, edge_case_values, 0.5),
                _random_timestamp(rng),
            )
        )
    return _with_duplicates(rng, rows)


def _make_requests(rng: random.Random) -> list:
    edge_case_years = [
        None,
        "",
        "+2025",
        "02025",
        "\xa02025",
        "2e3",
        "2040",
        "2041",
        "1900",
        "9" * 12,
    ]
    edge_case_months = [
        None,
        " ",
        "0",
        "003",
        "3.0",
        "\uff13",
        "\t3\v",
        "-1",
        "123",
        "13",
        "3\x00",
    ]
    return [
        (
            request_id,
            _random_timestamp(rng),
            _maybe_edge_case(rng, rng.randrange(30), [None]),
            _maybe_edge_case(
                rng,
                rng.choice(_AREAS),
                [*_EDGE_CASE_AREAS, "\u3000ca-1\n", "WA", "CA"],
                0.3,
            ),
            _maybe_edge_case(rng, str(rng.randint(2024, 2025)), edge_case_years, 0.2),
            _maybe_edge_case(rng, str(rng.randint(1, 12)), edge_case_months, 0.25),
        )
        for request_id in range(900)
    ]


def _make_orders(rng: random.Random) -> list:
    return [
        (
            order_key,
            _maybe_edge_case(rng, rng.randrange(5), [None]),
            rng.choice([None, NAN, -5.0, 0.0, 479_999.99, 480_000.0]),
            _maybe_edge_case(rng, _random_timestamp(rng), [None]),
        )
        for order_key in range(80)
    ]
