"""Synthetic input tables covering the edge cases that the schemas allow.

They include integer boundary values, stations at the poles and on the date line, text with line
breaks and non-BMP characters, many ties, nulls in every nullable column, and deliberately
malformed CSV lines.
"""

import math
import random
from datetime import date, timedelta

from tests.samples import change, date_range, make_reading, station

LARGEST, SMALLEST = 2**31 - 1, -(2**31)
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
STATION_IDS = [
    *(f"AA{n:09}" for n in range(9)),
    "BB1",
    "BB1 ",
    "bb1",
    "",
    "C",
    "ZZ9",
    "AA￿",
    "AA😀",
]
COORDINATES = [
    (10.0, 20.0),
    (10.0, 20.0),
    (10.004, 20.004),
    (10.2, 20.1),
    (-0.0, 180.0),
    (0.0, -180.0),
    (-0.1, 179.9),
    (90.0, 5.0),
    (89.8, -170.0),
    (-90.0, 0.0),
    (-35.0, 5.0),
    (math.nan, 1.0),
    (91.0, 0.0),
    (None, 3.0),
    (45.0, math.inf),
    (10.1, 20.0),
    (10.1, 20.0),
]
STATION_NAMES = [
    "PLAIN",
    "",
    None,
    " edge ",
    'say "x", y',
    "two\nlines",
    "a\r\nb",
    "back\\",
    "観測😀",
]
INVALID_DATE_KEYS = [
    None,
    0,
    -20200101,
    20200230,
    19000229,
    20201301,
    17491231,
    20231018,
    LARGEST,
    SMALLEST,
]
BOUNDARY_DATE_KEYS = [17500101, 20000229, 20231017, 19691231, 20111230]
RAINFALL = [0, 0, 0, 0, 9, 10, 55, -1]
VALID_LINE_FIELDS = ["AA000000001", "20200101", "TMAX", "5", "", "", "S", "0700"]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        '" "',
        '""""',
        '","',
        '"',
        "x" * 12,
        "é",
        "😀",
        "AB  ",
        " A",
        '"A"',
    ),
    *(
        "+7",
        " -8 ",
        '"9"',
        "007",
        "1.0",
        "1e3",
        "-",
        "2147483648",
        "-2147483648",
        "\t1",
        "1 2",
    ),
    *(".5", "5.", "1e999", "NaN", "Infinity", "1d", "0x10", "１"),
]


def make_edge_case_tables():
    rng = random.Random(7)
    observations = _make_observations(rng)
    return {
        "observations": observations,
        "stations": _make_stations(rng),
        "inventory": [
            {
                "id": rng.choice([*STATION_IDS[2:], None, "QQ1"]),
                "element": rng.choice(["TMAX", "TMIN", "PRCP", "TMAXX", None]),
                "firstyear": rng.choice(
                    [None, 1600, 1990, 2001, 2011, 2018, 2021, 9999]
                ),
                "lastyear": rng.choice([None, 1700, 2000, 2009, 2021, LARGEST]),
            }
            for _ in range(150)
        ],
        "countries": _codes(
            AA=["Alpha ", "Alpha ", None], BB=['Be"ta, X'], C=["n" * 51], ABC=["x"]
        ),
        "states": _codes(N1=["North", "Nord", None], S1=[None], n1=["lower"]),
        "observation_changes": _make_changes(rng, observations),
        "station_changes": _make_station_changes(rng),
        "observation_lines": _make_csv_lines(
            rng, VALID_LINE_FIELDS, ["2020.csv", "1763.csv", "1755.csv", "a b%.txt"]
        ),
        "metadata_lines": [
            *_make_csv_lines(
                rng,
                ["AA1", "1.5", "2", "3", "N1", "HILL ", "", "", "00123"],
                ["stations.csv"],
            ),
            *_make_csv_lines(
                rng,
                ["AA1", "1.5", "2", "TMAX", "1990", "2000"],
                ["inventory.csv", "x.csv"],
            ),
        ],
        "code_lines": _make_csv_lines(
            rng, ["AA", "Alpha" + " " * 60], ["countries.csv", "states.csv"]
        ),
    }


def _make_observations(rng):
    rows = []
    for index, station_id in enumerate(STATION_IDS):
        years = (1990, 2018, 2019, 2020, 2021) if index < 3 else (2019, 2020)
        days = [day for year in years for day in date_range(date(year, 1, 1), 366)]
        for day in days if index < 9 or index > 14 else days[::2] + days[360:430]:
            base_temp = round(-80 * math.cos(day.timetuple().tm_yday / 58)) + 9 * index
            base_temp += (
                10 * rng.randrange(4)
                + 150 * (rng.random() < 0.01)
                + 40 * (day.year > 2019)
            )
            values = {
                "TMIN": base_temp - 31,
                "TMAX": base_temp + 30,
                "PRCP": rng.choice(RAINFALL),
            }
            if rng.random() < 0.3:
                values["TAVG"] = base_temp - 4
            readings = [
                (element, value)
                for element, value in values.items()
                if rng.random() < 0.92
            ]
            obs_time = rng.choice(["0700", "1700", "2400", "0760", None])
            rows += [
                make_reading(station_id, day, *reading, s_flag="S", obs_time=obs_time)
                for reading in readings
            ]

    edge_values = {
        "id": [None, "AA00000000012"],
        "date": INVALID_DATE_KEYS + BOUNDARY_DATE_KEYS,
        "element": [None, "tmax", "TMAX ", "SNOW", "SNWD", "TMAXX"],
        "value": [None, -9999, 99999, 32767, 32768, -32768, -32769, 601, 600, 77],
        "q_flag": ["", " ", "X", "XX", "😀"],
        "m_flag": ["\n", '"', ",", "ab"],
        "s_flag": [None, "", "￿", "😀"],
        "file_year": [1750, 1755, 2021, 9999],
    }
    for original in rng.sample(rows, 1200):
        overrides = {
            column: rng.choice(edge_values[column])
            for column in rng.sample(sorted(edge_values), 2)
        }
        rows.append(original | overrides)

    for day in date_range(date(1999, 12, 27), 9):
        rows += [
            make_reading("BB1", day, "TMAX", LARGEST),
            make_reading("BB1", day, "TMIN", LARGEST - 1),
        ]
        rows += [
            make_reading(STATION_IDS[0], day, "TMAX", LARGEST),
            make_reading(STATION_IDS[0], day, "TMIN", SMALLEST),
        ]
        rows += [
            make_reading(station_id, day, "TMIN", rng.choice([LARGEST, SMALLEST]))
            for station_id in STATION_IDS[1:4]
        ]
        rows += [
            make_reading("C", day, "PRCP", LARGEST),
            make_reading("C", day, "TAVG", None),
        ]
    for station_id, start_date in [
        ("AA😀", date(1950, 1, 1)),
        (STATION_IDS[15], date(1950, 1, 1)),
        ("C", date(1951, 3, 1)),
    ]:
        rows += [
            make_reading(station_id, day, "TMIN", -(day.day % 3))
            for day in date_range(start_date, 20)
        ]
    rows += [
        make_reading(STATION_IDS[1], date(2020, 6, 1), "TMAX", 100 + n % 50)
        for n in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _make_station_attributes(rng):
    return {
        "elevation": rng.choice(
            [None, -999.9, -500.0, -0.5, 120.0, 499.9, 1500.0, 9000.0]
        ),
        "state": rng.choice([None, "N1", "N1", "S1", "", "XX"]),
        "name": rng.choice(STATION_NAMES),
        "wmo_id": rng.choice([None, None, None, "", "00001", "00002"]),
    }


def _make_stations(rng):
    rows = [
        station(station_id, *coords, **_make_station_attributes(rng))
        for station_id, coords in zip(STATION_IDS, COORDINATES)
    ]
    del rows[3]
    return [
        *rows,
        rows[0],
        station(STATION_IDS[1], 10.0, 21.0, **_make_station_attributes(rng)),
        station(STATION_IDS[4], 50.0, 0.0, name="n" * 250 + " " * 10),
        station(STATION_IDS[5], 50.0, 0.0, name="n" * 256),
        station(STATION_IDS[6], math.nan, -math.inf, elevation=math.inf),
        station(None, **_make_station_attributes(rng)),
        *(
            station(f"BB{n}0", 90.0, 30.0 * n, **_make_station_attributes(rng))
            for n in range(7)
        ),
    ]


def _codes(**names_by_code):
    rows = [
        {"code": code, "name": name}
        for code, names in names_by_code.items()
        for name in names
    ]
    return [*rows, {"code": None, "name": "Nowhere"}]


def _make_changes(rng, observations):
    targets = [
        *rng.sample(observations, 40),
        *(row for row in observations if row["file_year"] == 1951),
        *(
            make_reading(station_id, day, "TMAX", 0)
            for station_id in STATION_IDS[:3]
            for day in date_range(date(2021, 12, 1), 8)
        ),
        *(make_reading(STATION_IDS[0], day, "TMIN", 0) for day in INVALID_DATE_KEYS),
        make_reading(None, 20200101, "TMAX", 0),
    ]
    changes = [
        change(
            index * 7919 % 1000,
            rng.choice([0, 6, 5.999, 54, 102.001, 103, 400, 449, -500_000]),
            (
                "delete"
                if row["file_year"] == 1951
                else rng.choice(["insert", "update", "delete", "X"])
            ),
            row
            | {
                "value": rng.choice([None, -5000, 0, 500_000]),
                "s_flag": rng.choice([None, "S"]),
            },
        )
        for index, row in enumerate(targets * 4)
    ]
    changes += rng.sample(changes, 60)
    rng.shuffle(changes)
    return changes


def _make_station_changes(rng):
    days = [date(1700, 1, 1), date(1700, 1, 2), date(2199, 12, 31), date(2200, 1, 1)]
    days += [date(2019, 1, 1) + timedelta(90 * step) for step in range(6)]
    versions = [
        station(None, *rng.choice(COORDINATES), **_make_station_attributes(rng))
        for _ in range(4)
    ]
    versions.append(station(None, None, None))
    changes = [
        rng.choice(versions)
        | {"id": rng.choice([*STATION_IDS[:6], "ZZ1", None])}
        | {"change_id": index * 37 % 101, "effective_date": rng.choice(days)}
        for index in range(90)
    ]
    return changes + changes[:10]


def _make_csv_lines(rng, valid_fields, file_names):
    lines = [
        "",
        ",".join(valid_fields[:-1]),
        ",".join([*valid_fields, ""]),
        ";".join(valid_fields),
        *[",".join(valid_fields)] * 3,
    ]
    for index in range(len(valid_fields)):
        lines += [
            ",".join([*valid_fields[:index], field, *valid_fields[index + 1 :]])
            for field in EDGE_CASE_FIELDS
        ]
    return [{"file_name": rng.choice(file_names), "line": line} for line in lines]
