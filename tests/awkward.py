"""Small synthetic input tables that cover edge cases.

The observations include a pole, the 180th meridian, signed zeros, NaN and infinities, timestamps
not aligned to the hour, and a daylight saving transition. Files and messages are deliberately
malformed.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from skyledger.schemas import MEASURES, SYMBOL_COLUMN
from tests.support import to_naive_datetime

START = datetime(2025, 1, 30, tzinfo=UTC)
CLOCK_CHANGE = datetime(2024, 3, 10, tzinfo=UTC)

COORDINATE_CLUSTERS = [
    [(10.0, 179.99), (10.05, -179.95), (10.1, 180.0), (10.1, -180.0), (9.95, 179.9)],
    [(90.0, 0.0), (90.0, 45.0), (89.95, 120.0), (89.9, -60.0)],
    [(0.0, 0.0), (0.01, 0.01), (-0.1, 0.1), (0.3, 0.1)],
]
COORDINATES = [coordinate for cluster in COORDINATE_CLUSTERS for coordinate in cluster]
UNMATCHED_COORDINATES = [
    (95.0, 10.0),
    (10.0, 200.0),
    (None, 5.0),
    (5.0, None),
    (None, None),
    (-45.0, 60.0),
]

EDGE_CASE_VALUES = [None, -999.0, math.nan, math.inf, -math.inf, 0.0, -0.0, 5000.0]
EDGE_CASE_UNITS = [None, "", "F", "K", "Pa", "ms", "kn", "octas", "c", "C "]
HEADER = "lat,lon,validdate,t_2m:C,weather_symbol_1h:idx"
TIME = "2025-02-03T05:00:00Z"


def tables():
    rng = random.Random(7)
    return {
        "weather_raw": _load_rows(rng),
        "weather_pending": _staging_rows(rng),
        "provider_values": _provider_value_rows(rng),
        "landed_files": _files(),
        "landed_records": _record_rows(rng),
        "location_parameters": _location_rows(),
        "location_edits": _location_change_rows(),
        "run_triggers": _trigger_rows(),
        "configuration_parameters": [
            (1, "default_time_interval_hours", "2", "Yes"),
            (2, "default_time_interval_hours", "30", "Yes"),
            (3, "default_time_interval_hours", "9", "yes"),
            (4, "start_datetime_UTC", "2025-02-02 04:00:00", "Yes"),
            (5, None, None, "Yes"),
        ],
        "data_parameters": [
            (1, "t", "2m", "C", "Celsius", "Yes"),
            (2, "t", "2m", "F", "Fahrenheit", "Yes"),
            (3, "precip", "1h", "mm", "millimetres", "Yes"),
            (4, None, "msl_pressure", "hPa", None, "Yes"),
            (5, "wind_speed", "2m", "kmh", "km per hour", "Yes "),
            (6, "weather_symbol", "1h", "idx", "", "Yes"),
            (7, "dew_point", "2m", "C", "Centigrade", "Yes"),
            (200_008, "dew_point", "2m", None, "undecided", "Yes"),
            (300_009, "pollen", None, "p", "percent", "Yes"),
        ],
        "weather_conditions": [
            (0, None, None),
            (1, "Clear", "Day"),
            (2, "Rain", "Day"),
            (3, "rain", "day"),
            (101, "Clear", "Night"),
        ],
    }


def _hours_after_start(hours, start=START):
    return start + timedelta(hours=hours)


def _make_observation(rng, coordinate, event_time, load_time):
    row = {"lat": coordinate[0], "lon": coordinate[1], "validdate": event_time}
    baselines = (rng.gauss(10, 5), max(rng.gauss(-0.3, 1), 0), 60, 1010, 3, 35, 50)
    for measure, baseline in zip(MEASURES, baselines):
        value = round(baseline * rng.uniform(0.9, 1.2 if baseline < 100 else 1.0), 1)
        row[measure.column] = (
            rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.04 else value
        )
        use_edge_case_unit = rng.random() < 0.04
        row[measure.unit_column] = (
            rng.choice(EDGE_CASE_UNITS) if use_edge_case_unit else measure.unit
        )
    row[SYMBOL_COLUMN] = rng.choice([0, 1, 1, 2, 2, 3, 101, 77, -999, None])
    return {**row, "load_timestamp": to_naive_datetime(load_time)}


def _load_rows(rng):
    rows = []
    for coordinate in COORDINATES + UNMATCHED_COORDINATES:
        for hours in range(96 if coordinate in COORDINATES else 5):
            if rng.random() < 0.05:
                continue
            load_time = _hours_after_start(hours // 24 * 24 + 22.5)
            versions = [
                _make_observation(rng, coordinate, _hours_after_start(hours), load_time)
            ]
            for days in range(1, rng.choice([1, 1, 1, 2, 4])):
                revised_row = _make_observation(
                    rng, coordinate, _hours_after_start(hours), load_time
                )
                reload_time = to_naive_datetime(load_time + timedelta(days=days))
                versions.append(
                    {
                        **rng.choice([*versions, revised_row]),
                        "load_timestamp": reload_time,
                    }
                )
            rows += versions * (5 if coordinate == COORDINATES[0] else 1)
        edge_case_times = [
            None,
            _hours_after_start(3.5),
            _hours_after_start(4.5),
            _hours_after_start(24) - timedelta(microseconds=1),
        ]
        rows += [
            _make_observation(rng, coordinate, event_time, _hours_after_start(46.5))
            for event_time in edge_case_times
        ]

    # The same location as (0, 0), written with a negative zero.
    rows += [
        _make_observation(
            rng, (-0.0, 0.0), _hours_after_start(hours), _hours_after_start(200)
        )
        for hours in range(3)
    ]
    for hours in range(12):
        row = _make_observation(
            rng,
            (0.3, 0.1),
            _hours_after_start(hours, CLOCK_CHANGE),
            _hours_after_start(2.5, CLOCK_CHANGE),
        )
        rows.append({**row, "t_2m": 4.2 if hours < 7 else 4.3, "t_2m_unit": "C"})
    for day in range(-16, 0):
        row = _make_observation(
            rng, (0.4, 0.4), _hours_after_start(day * 24), _hours_after_start(22.5)
        )
        rows.append({**row, "t_2m": 40.0 if day == -5 else 0.1, "t_2m_unit": "C"})
    rng.shuffle(rows)
    return rows


def _staging_rows(rng):
    # The first load is older than the existing rows but must still replace them.
    loads = {
        _hours_after_start(1): [10, 11],
        _hours_after_start(99): [90, 96, 97],
        _hours_after_start(101): [97, 98.5],
    }
    rows = [
        _make_observation(rng, coordinate, _hours_after_start(hours), load_time)
        for coordinate in COORDINATES[::2] + UNMATCHED_COORDINATES
        for load_time, hour_offsets in loads.items()
        for hours in hour_offsets
    ]
    return (
        rows
        + rows[:5]
        + [_make_observation(rng, COORDINATES[0], None, _hours_after_start(99))]
    )


def _provider_value_rows(rng):
    codes = [*(m.code for m in MEASURES), "t_2m:F", "weather_symbol_1h:idx", "pollen:p"]
    rows = [
        (
            *coordinate,
            _hours_after_start(hours),
            code,
            rng.choice([1.0, 2.0, 2.5, 60.0, 1e30, *EDGE_CASE_VALUES]),
        )
        for coordinate in [*COORDINATES[:6], (0.0, 0.0), (33.0, 33.0), (-45.0, 60.0)]
        for hours in [*range(62, 115), 100.5]
        for code in codes
        if rng.random() < 0.4
    ]
    return rows + rows[::7]


def _location_rows():
    names = [
        'a "b", c',
        " padded ",
        "",
        None,
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "Ørø 雨",
    ]
    countries = ["Aland", "aland", None, "Aland"]
    flags = ["Yes", "Yes", "Yes", "yes", "Yes", None]
    coordinates = [
        *COORDINATES[:4],
        *COORDINATES[5:8],
        *COORDINATES[9:12],
        *UNMATCHED_COORDINATES[:5],
    ]
    coordinates += [
        COORDINATES[0],
        (-0.0, 0.0),
        (33.0, 33.0),
        (0.02, 0.02),
        (0.03, 0.03),
        (None, None),
    ]
    return [
        (
            100 - i,
            names[i % len(names)],
            countries[i % 4],
            *coordinate,
            flags[i % len(flags)],
        )
        for i, coordinate in enumerate(coordinates)
    ]


def _location_change_rows():
    earlier_time = to_naive_datetime(_hours_after_start(1))
    later_time = to_naive_datetime(_hours_after_start(2))
    null_fields = (None,) * 5
    return [
        (1, 99, later_time, True, *null_fields),
        (2, 99, earlier_time, False, "Back", "Aland", 1.0, 1.0, "Yes"),
        (3, 98, earlier_time, True, *null_fields),
        (4, 98, earlier_time, False, "Moved", None, 2.0, 2.0, "Yes"),
        (5, 100, earlier_time, True, *null_fields),
        (6, 97, earlier_time, False, *_location_rows()[3][1:]),
        (7, 500, earlier_time, False, "New", "Aland", *COORDINATES[2], "No"),
        (8, 501, earlier_time, True, *null_fields),
        (9, 502, earlier_time, False, *null_fields),
    ]


def _trigger_rows():
    bounds = [
        (None, None),
        ("2025-01-30 04:45:00", None),
        ("2025-01-30 04:45:00", "2025-01-30 04:10:00"),
        ("2025-01-30 06:00:00", "2025-01-30 04:00:00"),
        ("2025-01-30 06:00:00", "2025-03-30 04:00:00"),
        ("2024-03-10 02:30:00", "2024-03-10 03:00:00"),
        ("2025-1-30 06:00:00", "2025-01-30 08:00:00"),
        ("2025-01-30 06:00:00", "2025-02-30 08:00:00"),
        ("2025-01-30 06:00:00\n", ""),
    ]
    trigger_times = [
        _hours_after_start(2.5, CLOCK_CHANGE),
        _hours_after_start(22.5),
        _hours_after_start(22.6),
        _hours_after_start(50),
        _hours_after_start(500),
    ]
    cases = [
        (trigger_time, *window, "24")
        for trigger_time in trigger_times
        for window in bounds
    ]
    default_intervals = [
        None,
        "0",
        "007",
        "-3",
        "24.0",
        " 24",
        "999999",
        "1000000",
        "24\n",
    ]
    cases += [
        (trigger_times[0], None, None, interval) for interval in default_intervals
    ]
    return [
        (i, to_naive_datetime(trigger_time), *settings)
        for i, (trigger_time, *settings) in enumerate(cases)
    ]


def _files():
    lines = [
        f"1.50,-2,{TIME},3.0,23.0",
        "",
        "1,2,2025-02-03T10:30:00+05:30,,",
        f"1,2,{TIME},3,23.5",
        f"1,2,{TIME},n/a,1",
        f"1,2,{TIME},1e3,1",
        f"1,2,{TIME},.5,1",
        f"1,2,{TIME}, 3,1",
        f",2,{TIME},3,1",
        f"1,2,{TIME},3",
        f"1,2,{TIME},3,1,",
        "1,2,2025-02-30T05:00:00Z,3,1",
        "1,2,2025-02-03T24:00:00Z,3,1",
        "1,2,2025-02-03T05:00:00,3,1",
        " ",
        f"-0.0,2,{TIME},-999,-999",
    ]
    file_contents = [
        "\n".join([HEADER, *lines]),
        "\r\n".join([HEADER.upper(), *lines, ""]),
        "\n".join([HEADER, *lines * 150]),
        "\n".join([HEADER, *lines]),
        f"validdate,wind_speed_2m:kn,LON,lat\n{TIME},7,2,1\n{TIME},7,2,1\r",
        f"lat,lon,validdate\n1,2,{TIME}",
        f"lat,lon,validdate,x,t_2m:C:max\n1,2,{TIME},3,4",
        f"lat,lon,validdate,t_2m:C,T_2M:F\n1,2,{TIME},3,4",
        f"lat:deg,lon,validdate,t_2m\n1,2,{TIME},3",
        "lat,lon,t_2m:C\n1,2,3",
        f"\n{HEADER}",
        HEADER,
        "Service unavailable",
        "",
        "",
        None,
    ]
    return [
        (i, f"batch-{i}.csv", to_naive_datetime(_hours_after_start(i)), content)
        for i, content in enumerate(file_contents)
    ]


def _record_rows(rng):
    key_fields = f'"lat": 1, "lon": 2.5, "validdate": "{TIME}"'
    members = [
        '"t_2m:C": 1e1, "weather_symbol_1h:idx": 23.0',
        '"t_2m:C": null',
        '"t_2m\\u003a\\u00b0C": -0.0',
        '"t_2m:C": "5"',
        '"t_2m:C": "null"',
        '"t_2m:C": true',
        '"t_2m:C": [1]',
        '"t_2m:C": 1, "t_2m:C": 1',
        '"t_2m:C": 1, "t_2m:F": 34',
        '"T_2M:C": 1',
        '"t_2m": 1',
        '"t_2m:C:max": 1',
        '"weather_symbol_1h:idx": 2.5',
        '"note": {"lat": 7, "text": "}"}',
        '"note": {"a": 1, "a": 2}',
    ]
    payloads = [f"{{{key_fields}, {member}}}" for member in members]
    payloads += [
        f" {{\n{key_fields}\t}} ",
        f"{{{key_fields}}} trailing",
        f"{{{key_fields}}}, {{}}",
        f"{{{key_fields}}}]",
        f"[{{{key_fields}}}]",
        f"{{{key_fields}",
        f"{{{key_fields}}}".replace('"', "'"),
        '{"lat": "1", "lon": 2, "validdate": "2025-02-03T10:30:00+05:30"}',
        '{"lat": 1, "lon": 2.5, "validdate": "2025-02-03T10:30:00+05:30"}',
        '{"lat": 3, "lon": 3, "validdate": "2025-02-30T05:00:00Z"}',
        '{"lat": null, "lon": 3, "validdate": 5}',
        "{}",
        "null",
        "",
        None,
    ]
    arrivals = [
        (_hours_after_start(101 + i % 3), payload) for i, payload in enumerate(payloads)
    ]
    for hours in [0, 2, 4.001, 5, 9, 20, 30, 31]:
        for lat in range(4, 8):
            message = {"lat": lat, "lon": 0, "validdate": TIME, "t_2m:C": rng.random()}
            if lat == 4 or rng.random() < 0.7:
                arrivals.append((_hours_after_start(80 + hours), json.dumps(message)))
    arrivals.append((_hours_after_start(2.5, CLOCK_CHANGE), f"{{{key_fields}}}"))
    rows = [
        (i, to_naive_datetime(arrival_time), payload)
        for i, (arrival_time, payload) in enumerate(arrivals)
    ]
    return rows + rows[::3]
