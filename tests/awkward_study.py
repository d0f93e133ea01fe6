"""A small synthetic study dataset. All edge cases, including the corrupted text, are intentional."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from dustline.schema import FIELDS
from tests.support import parse_ts, write_study

EDGE_CASE_IDS = [
    "007",
    "7",
    "Lab",
    "lab",
    "",
    "None",
    " café ",
    'a,"b"',
    "50%=x/#1",
    "書斎😀",
    "書斎￮",
    "88439-b7",
]

# Segments start near both DST transitions and the boundaries of every standard run's time range.
_START_TIMES = (
    "2024-03-06T04:00",
    "2024-03-09T22:00",
    "2024-07-10T12:00",
    "2024-09-30T23:00",
    "2024-10-05T23:00",
    "2024-10-06T23:00",
    "2024-10-21T22:59:59",
    "2024-10-24T12:00",
    "2024-11-03T03:00",
    "2024-11-08T04:00",
    "2024-11-09T23:00",
    "2024-11-10T23:00",
)
_TIME_STEPS = [
    timedelta(minutes=minutes)
    for minutes in (1, 15, 15, 30, 30, 60, 60, 60, 60, 60, 61, 1440)
]
_SUBSECOND_STEPS = [timedelta(microseconds=1), timedelta(milliseconds=250)]
_LEVELS = [
    -1.0,
    0.0,
    4.0,
    4.25,
    8.0,
    12.0,
    20.0,
    35.25,
    35.5,
    40.0,
    60.0,
    160.0,
    1000.0,
]
_MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
_LANDED_AT = parse_ts("2024-11-11T00:00")


def write_edge_case_study(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_study(
        data_dir,
        stored_readings=_generate_readings(rng),
        sensor_points=_generate_points(rng),
        node_export_files=_assign_landing_times(NODE_FILES),
        outdoor_export_files=_assign_landing_times(OUTDOOR_FILES),
        room_export_files=_assign_landing_times(ROOM_FILES),
        legacy_device_files=_assign_landing_times(LEGACY_FILES),
        query_responses=_assign_landing_times(RESPONSES),
        report_requests=_generate_report_requests(rng),
        extract_requests=[
            (i, parse_ts("2024-11-10T00:00"), *row)
            for i, row in enumerate(_EXTRACT_SETTINGS)
        ],
    )


def _generate_time_series(
    rng: random.Random, max_segment_length: int
) -> list[tuple[datetime, float]]:
    """Generate (timestamp, level) pairs where the level randomly stays constant, decays or jumps."""
    series, level = {}, 4.0
    for start in _START_TIMES:
        ts = parse_ts(start)
        repeat_probability = rng.choice([0.1, 0.9])
        for i in range(rng.randint(2, max_segment_length)):
            if rng.random() > repeat_probability:
                level = (
                    float(level // 2)
                    if level > 2 and rng.random() < 0.7
                    else rng.choice(_LEVELS)
                )
            series[ts] = level
            steps = _SUBSECOND_STEPS if rng.random() < 0.05 else _TIME_STEPS
            ts += timedelta(hours=1) if i == 0 else rng.choice(steps)
    return list(series.items())


def _maybe_missing(rng: random.Random, value: float) -> float | None:
    return rng.choice(_MISSING_VALUES) if rng.random() < 0.08 else float(value)


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = [
        ("lone", parse_ts("2024-10-07T04:00"), 35.4),
        ("no dust", parse_ts("2024-10-07T04:00"), math.nan, None, 90.0, 60.0),
        ("old clock", parse_ts("1969-12-31T23:59:59.999999"), 1.0),
        ("old clock", parse_ts("1970-01-01T00:00"), 2.0),
    ]
    rows += [
        ("flat", parse_ts("2024-07-10T12:00") + timedelta(hours=hour), 3.0)
        for hour in range(60)
    ]
    for device in ["88439", "node-000000", *EDGE_CASE_IDS]:
        for ts, level in _generate_time_series(rng, 60 if device == "88439" else 24):
            temp_and_humidity = rng.choice([70, 79.5, 80, 87, 88, 100]), rng.choice(
                [10, 39.5, 40, 85, 90]
            )
            rows.append(
                (
                    device,
                    ts,
                    *(
                        _maybe_missing(rng, value)
                        for value in (level, 9, *temp_and_humidity, 50)
                    ),
                )
            )
    return rows


def _generate_points(rng: random.Random) -> list[dict]:
    rows = []
    for device in [None, "node-000000", "88439", *EDGE_CASE_IDS]:
        boot, display_name = 255, None
        for ts, level in _generate_time_series(rng, 12):
            if rng.random() < 0.1:
                boot = rng.choice([0, 1, 255])
            if rng.random() < 0.04:
                display_name = rng.choice(
                    [None, "", "007", "Hall", "hall", *(f"room {i}" for i in range(60))]
                )
            for _ in range(rng.choice([1, 1, 1, 2])):
                values = {field: rng.randint(0, 40) + level for field in FIELDS}
                values.update(
                    pm_2_5=level, boot=boot, v_bat=rng.choice([3.25, 3.4, 4.0])
                )
                values = {
                    field: _maybe_missing(rng, value) for field, value in values.items()
                }
                delay = timedelta(hours=rng.choice([-1, 0, 0, 0, 2, 24, 3000]))
                tags = {
                    "device": device,
                    "display_name": display_name,
                    "ts": ts,
                    "received_at": ts + delay,
                }
                rows.append(tags if rng.random() < 0.03 else {**tags, **values})
    rng.shuffle(rows)
    rows = [{**row, "point_id": point_id} for point_id, row in enumerate(rows)]
    return rows + rng.choices(rows, k=60)


def _generate_report_requests(rng: random.Random) -> list[tuple]:
    valid_dates = [start[:10] for start in _START_TIMES] + [
        "2024-10-07",
        "0001-01-01",
        "9999-12-31",
    ]
    invalid_dates = [
        None,
        "",
        "2024-02-30",
        "2024-3-06",
        " 2024-03-06",
        "2024-03-06\n",
        "2024-03-06T00:00",
    ]
    metrics = ["summary"] * 4 + [
        "pm.2.5",
        "pm.10",
        "tempF",
        "rh",
        "aqi",
        "heat_index",
        "RH",
        "pm_2_5",
        None,
    ]
    rows = [
        ("lone", "2024-10-07", "2024-10-07", "summary"),
        ("no dust", "2024-10-06", "2024-10-07", "rh"),
    ] * 2
    rows += [("", "2024-01-01", "2025-01-01", metric) for metric in ("summary", "rh")]
    for _ in range(150):
        date_range = sorted(rng.choices(valid_dates, k=2), reverse=rng.random() < 0.1)
        if rng.random() < 0.2:
            date_range[rng.randrange(2)] = rng.choice(invalid_dates)
        rows.append(
            (
                rng.choice([None, "unknown", "88439", *EDGE_CASE_IDS]),
                *date_range,
                rng.choice(metrics),
            )
        )
    return [(request_id, _LANDED_AT, *row) for request_id, row in enumerate(rows)]


def _assign_landing_times(files: dict[str, str]) -> list[tuple]:
    """Assign landing times in descending order, with each pair of files sharing a timestamp."""
    return [
        (name, _LANDED_AT - timedelta(hours=i // 2), text)
        for i, (name, text) in enumerate(files.items())
    ]


_EXTRACT_SETTINGS = [
    *(
        (lookback,)
        for lookback in (
            "1h",
            "1",
            "24h",
            "9999d",
            "0d",
            "00",
            "10000",
            "2H",
            "2h\n",
            "٣",
            "",
            None,
        )
    ),
    ("0", "2024-03-10T00:00-05:00", "11/3/2024 6:00"),
    ("0", "0001-01-01 00:00", "9999-12-31 23:59"),
    ("0", "2020-01-01 00:00", "2020-01-02 00:00"),
    ("0", "2024-10-07 00:00", "2024-10-07 00:00"),
    ("0", "2024-10-07", "2024-10-08"),
    ("0", None, "2024-10-08 00:00"),
]

NODE_FILES = {
    "b.csv": (
        "device,time,pm.2.5,tempC,rh,tempF,TVOC,\n"
        "007,2024-03-06T04:00:00Z,None,20,45,1,3,\n"
        "007,2024-03-05T23:00-05:00,99,30,50,1,4,\n"
        "7,2023-01-01 00:00:00.1234567,1e2,ERR, 5 ,1,,\n"
        "device,time,pm.2.5,tempC,rh,tempF,TVOC,\n"
        ",2024-10-07T00:06:00Z,1,20,45\n"
        "None,2024-10-07T00:06:00Z,1,20,45\n"
        " None,2024-10-07T00:06:00Z,1d,0x10,.5\n"
        "room,2024-10-07T00:06:00Z,1e999,inf,5.,,,,,,surplus\n"
        "88439,2024-10-07T00:06:00Z,+1,-40\n"
        "7,junk\n7\n \n,,,\n"
        "7,2024-02-30 00:00\n7,2024-01-01 24:00\n7,2024-01-01\n7,12:30\n7,1730000000\n7,2024-01-01  00:00"
    ),
    "a.csv": (
        '\N{BYTE ORDER MARK}\r\n\r\n"note",rh,rh,,time,device,tempF\r\n'
        '"open, ""wide""",1,2,3, 3/6/2024 4:00 ,007,70.5\r\n\r\n'
        '"",1,2,3,12/31/2024 23:59,"a,""b""","71"\r\n'
        "None,1,2,3,13/1/2024 0:00,7,70\r\n"
    ),
    "B.csv": "time,device,aqi\n2023-01-01T00:00:00.123456Z,7,8\n",
    "no device.csv": "time,rh\n2024-10-07T00:00:00Z,4\njunk,5\n",
    "no time.csv": "device,rh\n7,4\n",
    "nameless.csv": ",,\n1,2,3\n",
    "header.csv": "device,time,unheard of\n",
    "blank.csv": "\n\r\n",
    "empty.csv": "",
    "UP.CSV": "device,time\n7,2020-01-01 00:00\n",
}

OUTDOOR_FILES = {
    "roof 2.csv": (
        "time_stamp,humidity,temperature,pm2.5_alt,aqi,pressure\n"
        "2024-11-03T01:30:00-04:00,55,50,6.1,9,1000\n"
        "2024-11-03T01:30:00-05:00,56,49,6.4,9,n/a\n"
        "2024-11-03T05:30:00+00:00,99,99,99\n"
        "2024-11-03T08:30+05:30,90,70,4\n"
    ),
    "roof 1.csv": "pm2.5_alt,time_stamp\n7,2024-11-03 06:30\n8,1730615400\n",
    "roof.csv.bak": "time_stamp\n2020-01-01 00:00\n",
}

_ROOM_HEADER = "timestamp(America/New_York),score,temp(°F),humid,pm25,pm10,co2\n"
ROOM_FILES = {
    "room.csv": (
        f"{_ROOM_HEADER}"
        "2024-03-10 01:59:59,90,70,40,3,4,600\n"
        "2024-03-10 02:30:00.5,89,71,41,4,5,600\n"
        "2024-03-10 03:00:00,88,72,42,5,6,600\n"
        "2024-11-03 00:59:59.999999,87,73,43,6,7,600\n"
        "2024-11-03 01:00:00,86,74,44,7,8,600\n"
        "11/3/2024 1:59,86,74,44,7,8,600\n"
        "2024-11-03 02:00:00,85,75,45,8,9,600\n"
        "2024-07-01 12:00:00-04:00,1\n2024-07-01T12:00Z,1\n2025-03-09 02:00,2\n"
    ),
    "room (1)(22).csv": "temp(°C),timestamp(America/New_York),note\n20,2024-11-03 02:00, as is \n",
    "007(2).csv": f"{_ROOM_HEADER}2024-03-05 23:00,50,70,40,4,9\n2024-03-06 00:00,1,1,1,1,1\n2024-05-01 00:00\n",
    "lab(east).csv.csv": f"{_ROOM_HEADER}2024-07-01 12:00,1\n",
    "Lab.csv": f"{_ROOM_HEADER}2024-11-03 01:30,1\n",
    "(3).csv": f"{_ROOM_HEADER}2024-07-01 12:00,1\n",
    "7.csv": _ROOM_HEADER,
}

LEGACY_FILES = {
    "007.csv": (
        "device,time,pm.2.5,tempF,co2\n"
        "wrong,2024-03-05 23:00:00-05:00,1,70,500\nwrong,junk,2,70\n"
        "wrong,2022-01-01 00:00,3,70\nwrong,2022-01-01 00:00,4,nan\n"
    ),
    " unit (2) .csv": "aqi,time\n5,1/2/2023 3:04",
    "timeless.csv": "pm.2.5\n1\n",
    "empty.csv": "",
    "old.csv.old": "time\n2022-01-01 00:00\n",
}


def _make_response_json(*series: dict, **extra_fields: object) -> str:
    return json.dumps(
        {"results": [{"statement_id": 0, "series": list(series), **extra_fields}]}
    )


def make_series(
    device: str | None,
    *values: list,
    columns: tuple[str, ...] = ("time", "pm.2.5", "tempC"),
) -> dict:
    return {
        "name": "air",
        "tags": {"devID": device},
        "columns": columns,
        "values": values,
    }


_VALID_SERIES = make_series("7", ["2022-05-05T00:00:00Z", 1, 10])
RESPONSES = {
    "a.json": _make_response_json(
        make_series(
            "007",
            ["2024-03-06T04:00:00Z", 99, 99],
            ["2022-05-05T00:00:00Z", "8.5", None],
            [],
            ["None", 1],
        ),
        make_series(
            "7",
            [20, "5/5/2022 0:00", 3.5, "x", 7],
            columns=("tempC", "time", "vBat", "rh", "tempC"),
        ),
        make_series("", ["2022-05-05T00:00:00Z", 1e-7]),
        make_series("None", ["2022-05-05T00:00:00Z", "ERR"]),
        make_series(None, [1730000000, 2]),
        {"columns": ["rh"], "values": [[1]]},
        {"values": [[1]]},
        {},
    ),
    "b.json": _make_response_json(_VALID_SERIES, _VALID_SERIES),
    "c.json": json.dumps(
        json.loads(
            _make_response_json(make_series("007", ["2022-05-04T20:00-04:00", 5, 5]))
        ),
        indent=2,
    ),
    "second.json": json.dumps(
        {"error": None, "results": [{}, {"error": "late", "series": [_VALID_SERIES]}]}
    ),
    "failed.json": _make_response_json(_VALID_SERIES, error="too many buckets"),
    "refused.json": json.dumps({"error": "", "results": [{"error": "inner"}]}),
    "no rows.json": _make_response_json(make_series("7")),
    "bare.json": "{}",
    "cut.json": _make_response_json(_VALID_SERIES)[:-2],
    "twice.json": _make_response_json(_VALID_SERIES) * 2,
    "listed.json": f"[{_make_response_json(_VALID_SERIES)}]",
    "trailing.json": _make_response_json(_VALID_SERIES) + "]}",
    "quotes.json": "{'results': []}",
    "shape.json": '{"results": 5}',
    "null.json": "null",
    "page.json": "<html></html>",
    "empty.json": "",
}
