"""Generate small tables with many edge cases. All data, including malformed text, is synthetic.

Values are sampled from short lists to produce frequent ties, duplicates and hot keys. Usage
values are multiples of 1/64, so floating-point sums are exact regardless of order.
"""

import json
from random import Random

from millrace.functions.clock import DAY, HOUR
from millrace.plans.defaults import CHART_CITY, CHART_METER, USAGE_CITY
from tests.building import (
    T0,
    make_message,
    make_poll,
    make_reading,
    make_weather_response,
    view,
)

# Boundary values for the jobs' thresholds, on days spanning a month boundary.
_SECONDS = [
    0,
    0,
    0,
    1,
    299,
    300,
    301,
    1800,
    1801,
    3600,
    3601,
    7200,
    7201,
    21600,
    21601,
    86399,
]
_SECONDS += [7 * HOUR + 1800, 8 * HOUR + 1800, 13 * HOUR]
_DAYS = [0, 0, 0, 1, 1, 2, 7, 8, 16, 24, 25]
_DELAYS = [0, 0, 0.5, 1, -40, 600.9, 601, 3600.9, 3601, 21600.9, 21601, 3 * DAY]

_METERS = [CHART_METER] * 4 + ["7", "7", "007", "7 ", "61050032088", "", None]
_USAGES = [1 / 64] * 9 + [0.0, 0.0, 2 / 64, 5 / 64, -1 / 64, 3.0, None]
_LOCATIONS = ["Veltara"] * 4 + [
    "Oskemund",
    "Oskemund",
    "veltara",
    "Brénholt",
    "Nowhere",
    "",
    None,
]
_CITIES = [
    *[(USAGE_CITY, "Veltara", "Asia/Kathmandu")] * 3,
    *[(CHART_CITY, "Oskemund", "America/Denver")] * 2,
    (USAGE_CITY + " ", "Veltara", "Asia/Colombo"),
    ("Brénholt K", "Brénholt", "Mars/Olympus"),
    ("", "", None),
    (None, None, "Africa/Nairobi"),
]
_TEMPERATURES = [-7.5, -5.0, 0.0, 40.25, 64.5, 65.0, 70.0, 70.0, 91.75, None]

_VIEWERS = ["bot"] * 5 + ["1", "2", "3", "4", "10", "1 ", "", None]
_CATEGORIES = ["Pottery"] * 3 + [
    "pottery",
    "Café",
    "Café",
    "折り紙",
    "🪢",
    "Ａ",
    "",
    None,
]
_WATCH_TIMES = [
    0,
    4.999,
    5,
    12,
    29,
    30,
    1e3,
    -1,
    " 9 ",
    "1e1",
    "7sec",
    "NaN",
    "1d",
    "",
    None,
]
_LIKES = ["1", "1", "1", "0", "0", "01", "+1", "1 ", "1.0", "true", "", None]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = Random(seed)
    return {
        "watch_events": _add_duplicates(rng, [_random_view(rng) for _ in range(500)]),
        "energy_readings": _add_duplicates(
            rng, [_random_reading(rng) for _ in range(900)]
        ),
        "weather_readings": _add_duplicates(
            rng, [_random_poll(rng) for _ in range(300)]
        ),
        "watch_messages": _make_topic_messages(
            rng, [_random_watch_message(rng) for _ in range(400)]
        ),
        "energy_messages": _make_topic_messages(
            rng, [_random_energy_message(rng) for _ in range(500)]
        ),
        "weather_messages": _make_topic_messages(
            rng, [_random_weather_message(rng) for _ in range(300)]
        ),
        "energy_lines": [
            {
                "file_name": f"part-{n % 11}.json",
                "line_no": n // 11 + 1,
                "line_text": _random_json_line(rng),
            }
            for n in range(300)
        ],
        "meters": [
            {"user_id": user_id, "meter_location": rng.choice(_LOCATIONS)}
            for user_id in (7, 8, 9, int(CHART_METER))
        ],
    }


def _random_time(rng: Random) -> int:
    return T0 + rng.choice(_DAYS) * DAY + rng.choice(_SECONDS)


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return default if rng.random() < 0.88 else rng.choice(edge_cases)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=40), *[rows[0]] * 60, {}, {}]
    return rng.sample(rows, len(rows))


def _make_topic_messages(rng: Random, records: list[tuple]) -> list[dict]:
    """Build messages from (key, value, event time) tuples, adding duplicates and offset gaps."""
    offsets = {0: 0, 1: 2**22 - 70, 5: 2**33}
    messages = []
    for key, value, timestamp in [*records, *rng.choices(records, k=60)]:
        partition = rng.choice([0, 1, 1, 1, 5])
        gap = rng.choice([1, 2, 63, 64, 200]) if rng.random() < 0.02 else 0
        offsets[partition] += 1 + gap
        arrival_time = timestamp + rng.choice(_DELAYS)
        messages.append(
            make_message(key, value, offsets[partition], arrival_time, partition)
        )
    return rng.sample(messages, len(messages))


def _random_csv_payload(rng: Random, *values: object) -> str | None:
    fields = ["" if value is None else str(value) for value in values]
    payload = ",".join(fields)
    return _maybe_edge_case(
        rng,
        payload,
        None,
        "",
        ",".join(fields[:3]),
        fields[0],
        payload + ",more",
        ",,,",
    )


def _random_event_time(rng: Random, timestamp: int) -> object:
    valid_time = timestamp + rng.choice([0, 0, 0.25, 0.999])
    return _maybe_edge_case(
        rng,
        valid_time,
        None,
        "",
        "just now",
        timestamp * 1000,
        -1,
        0,
        2**31,
        f" {timestamp} ",
    )


def _random_view(rng: Random) -> dict:
    category = _maybe_edge_case(rng, rng.choice(_CATEGORIES), "Bread, slow")
    event_time = _random_event_time(rng, _random_time(rng))
    return view(
        rng.choice(_VIEWERS),
        event_time,
        category,
        rng.choice(_WATCH_TIMES),
        rng.choice(_LIKES),
    )


def _random_watch_message(rng: Random) -> tuple:
    timestamp = _random_time(rng)
    other_fields = (
        rng.choice(values) for values in (_CATEGORIES, _WATCH_TIMES, _LIKES)
    )
    return (
        rng.choice(_VIEWERS),
        _random_csv_payload(rng, _random_event_time(rng, timestamp), *other_fields),
        timestamp,
    )


def _random_reading(rng: Random) -> dict:
    timestamp = _maybe_edge_case(rng, _random_time(rng), None, -1, -DAY)
    location = _maybe_edge_case(rng, rng.choice(_LOCATIONS), "Veltara, Ward 4")
    user_id = rng.choice([7, 7, 9, 61050032088, int(CHART_METER), None])
    return make_reading(
        timestamp, rng.choice(_USAGES), rng.choice(_METERS), location, user_id
    )


def _random_energy_message(rng: Random) -> tuple:
    timestamp = _random_time(rng)
    meter_key = rng.choice(_METERS)
    payload = _random_csv_payload(
        rng,
        _maybe_edge_case(
            rng,
            timestamp,
            f" +{timestamp} ",
            f"{timestamp}.5",
            timestamp * 1000,
            "time",
            None,
            2**31 - 1,
        ),
        _maybe_edge_case(rng, meter_key, "unknown", 2**63, "7.0"),
        _maybe_edge_case(
            rng,
            rng.choice(_USAGES),
            "Null",
            "NaN",
            "1e39",
            " 6.25e-2 ",
            "-0.0",
            "0x1p3",
        ),
        rng.choice(_LOCATIONS),
    )
    return meter_key, payload, timestamp


def _random_poll(rng: Random) -> dict:
    city_key, city_name, tz_id = rng.choice(_CITIES)
    return make_poll(
        _maybe_edge_case(rng, _random_time(rng), None),
        rng.choice(_TEMPERATURES),
        city_key=city_key,
        city_name=city_name,
        tz_id=_maybe_edge_case(rng, tz_id, None, "Europe/Oslo"),
        local_time=rng.choice(["2022-11-06 1:30", "2022-11-06 10:00", None]),
        temp_c=rng.choice([21.0, 18.0, None]),
        humidity=rng.choice([0.0, 35.0, 80.0, 100.0, 101.0, None]),
        cloud=rng.choice([50.0, 50.0, -1.0, None]),
        wind_mph=rng.choice([10.0, None]),
        wind_kph=rng.choice([16.0, 10.0, 3.0, None]),
        wind_degree=rng.choice([360.0, 361.0, None]),
        wind_dir=rng.choice(["N", "S", "", None]),
        pressure_in=rng.choice([29.5, 29.5, None]),
        pressure_mb=rng.choice([999.0, 29.5, None]),
        precip_mm=rng.choice([0.0, 0.5, None]),
    )


def _random_weather_message(rng: Random) -> tuple:
    city_key, city_name, _ = rng.choice(_CITIES)
    timestamp = _random_time(rng)
    valid_json = make_weather_response(
        _maybe_edge_case(rng, timestamp, str(timestamp), float(timestamp), 2**31, None),
        _maybe_edge_case(rng, rng.choice(_TEMPERATURES), "70", "NaN", 70, True),
        _maybe_edge_case(rng, city_name, "None of 'these'", 12),
        humidity=rng.choice([35, 80.5, "damp", [1], None]),
        wind_dir=rng.choice(["N", 'a "True" north', "\\"]),
    )
    parsed = json.loads(valid_json)
    invalid_payloads = [
        *(
            None,
            "",
            "<html>",
            "{}",
            "[]",
            valid_json[:-1],
            valid_json + " x",
            f"[{valid_json}]",
        ),
        '{"error": {"code": 9}}',
        json.dumps({**parsed, "location": "here"}),
        repr({**parsed, "alerts": None}),
        repr({"alerts": [False], **parsed}),
        repr({**parsed, "alerts": None})[:-1],
    ]
    payload = rng.choice(
        [valid_json, valid_json, repr(parsed), repr(dict(reversed(parsed.items())))]
    )
    return (
        city_key,
        payload if rng.random() < 0.75 else rng.choice(invalid_payloads),
        timestamp,
    )


def _random_json_line(rng: Random) -> str:
    timestamp = _random_time(rng)
    record = {
        "key": _maybe_edge_case(rng, rng.choice(_METERS), int(CHART_METER)),
        "time": _maybe_edge_case(
            rng, timestamp, str(timestamp), float(timestamp), timestamp * 1000, None, -1
        ),
        "usage": _maybe_edge_case(
            rng, rng.choice(_USAGES), "Null", "NULL", " 0.5", 2, True, {"usage": 1}
        ),
        "userId": _maybe_edge_case(rng, int(CHART_METER), "unknown", 2**63),
        "location": _maybe_edge_case(rng, rng.choice(_LOCATIONS), ["a"], False),
        "Usage": 9,
    }
    text = json.dumps(
        dict(rng.sample(sorted(record.items()), rng.choice([4, 5, 6, 6])))
    )
    return _maybe_edge_case(
        rng, text, "", "  ", "{}", "7", "null", text[:-4], text + "}", f"[{text}]"
    )
