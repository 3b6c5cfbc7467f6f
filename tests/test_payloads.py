"""Test parsing messages into rows and publishing rows as messages. Malformed payloads are synthetic."""

import json

import pytest

from millrace.analytics.topic_health import (
    validate_energy_messages,
    validate_weather_messages,
)
from millrace.maintenance import publishing
from millrace.plans import upkeep
from millrace.schemas import PARSED_ENERGY, WEATHER_READINGS, get_weather_column_name
from millrace.sources import payloads
from millrace.sources.tables import read_table
from millrace.sources.topics import FolderTopic
from tests.building import make_message, get_physical_plan, make_weather_response, table
from tests.comparing import assert_same_rows, connect_duckdb


def parse_messages(spark, parse, values, *columns):
    """Return a mapping from each message value to the selected columns of its parsed row."""
    messages_df = table(
        spark, "watch_messages", (make_message("k", v, n) for n, v in enumerate(values))
    )
    rows = (
        parse(messages_df, "msg_offset")
        .orderBy("msg_offset")
        .select(*columns)
        .collect()
    )
    return dict(zip(values, map(tuple, rows), strict=True))


def test_parse_watch_preserves_raw_fields(spark):
    expected = {
        "1.5, Café ,7sec,1 ": ("1.5", " Café ", "7sec", "1 "),
        '1,"a,b",3,4': ("1", '"a', 'b"', "3"),
        "1,,": ("1", "", "", None),
        "": ("", None, None, None),
        None: (None, None, None, None),
    }
    columns = ("event_time", "category", "watch_time", "liked")
    assert parse_messages(spark, payloads.parse_watch, expected, *columns) == expected


def test_invalid_energy_field_does_not_affect_other_fields(spark):
    expected = {
        " 1667, 61050032088 ,5e-1, Pine ,x": (1667, 0.5, 61050032088, " Pine "),
        "1667.9,5,0.5,": (None, 0.5, 5, ""),
        "1667000000000,x,1e39,A": (None, None, None, "A"),
        "1667,5": (1667, None, 5, None),
    }
    assert (
        parse_messages(spark, payloads.parse_energy, expected, *PARSED_ENERGY.names[1:])
        == expected
    )


def test_parse_weather_stops_at_first_bare_literal(spark):
    location = "'location': {'name': 'X'}"
    current = "'current': {'temp_f': 70.5}"
    expected = {
        f"{{{location}, {current}}}": ("X", 70.5),
        f"{{{location}, {current}, 'alerts': None}}": ("X", 70.5),
        f"{{{location}, 'alerts': [False], {current}}}": ("X", None),
        f"{{{location}, 'current': {{'temp_f': 70.5, 'sky': {{'day': True}}}}}}": (
            "X",
            None,
        ),
        f"{{{location}, 'current': None}}": ("X", None),
        f"{{{current}, 'location': {{'name': 'X', 'region': None}}}}": (None, 70.5),
        f"{{'location': {{'name': 'X', 'region': None}}, {current}}}": (None, None),
        f"{{'location': {{'name': \"None o' True\"}}, {current}}}": (
            "None o' True",
            70.5,
        ),
        f"{{{location}, 'current': {{'cloud': None, 'temp_f'": (None, None),
        f"{{{location}, 'current': {{'cloud': Nonsense}}}}": (None, None),
        f"{{{location}, None: 1}}": (None, None),
        f"{{{location}, 'current': {{'temp_f': 1e60}}}}": ("X", None),
        f"{{{location}, 'current': 'none'}}": ("X", None),
        f"{{{location}, {current}, 'location': 5}}": (None, 70.5),
        f"{{'location': 5, {current}, {location}}}": ("X", 70.5),
        f"{{'note': ['__bare_literal__', [0], 'None'], {location}, {current}}}": (
            "X",
            70.5,
        ),
        f"{{{location}, {current}}}],'x':[1": (None, None),
    }
    assert (
        parse_messages(spark, payloads.parse_weather, expected, "city_name", "temp_f")
        == expected
    )


def test_usage_is_validated_before_rounding(spark):
    invalid = ["-1e-50", " -.001e-999 ", "1e39"]
    valid = ["-0", "-0.0e5", "1e-50", "3e38"]
    messages = [
        make_message("7", f"5,7,{usage},A", n)
        for n, usage in enumerate(invalid + valid)
    ]
    result_df = validate_energy_messages(
        table(spark, "energy_messages", messages)
    ).select("msg_offset", "verdict")
    assert_same_rows(
        result_df, enumerate(["bad_usage"] * len(invalid) + ["ok"] * len(valid))
    )


def test_weather_validation_checks_entire_payload(spark):
    response = make_weather_response(5, 70)
    expected = {
        response: ("ok",),
        response + '],"x":[1': ("malformed",),
        response[:-1] + ', "location": 5}': ("service_error",),
    }
    assert (
        parse_messages(
            spark, lambda df, _: validate_weather_messages(df), expected, "verdict"
        )
        == expected
    )


@pytest.mark.parametrize(
    "parse, column, costly",
    [
        (payloads.parse_energy, "read_time", "split("),
        (payloads.parse_polls, "temp_f", "from_json"),
    ],
)
def test_filter_does_not_reparse_payload(spark, odd_dir, parse, column, costly):
    df = parse(read_table(spark, odd_dir, "energy_messages")).filter(f"{column} > 0")
    filters = [line for line in get_physical_plan(df).splitlines() if "Filter" in line]
    assert filters and costly in get_physical_plan(df)
    assert not any(costly in line for line in filters)


def test_publish_views_round_trips_valid_rows_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    views_df = read_table(spark, odd_dir, "watch_events")
    topic = FolderTopic(str(tmp_path / "topic"))
    rejects_dir = str(tmp_path / "rejects")
    publishing.publish_views(views_df, topic, rejects_dir)
    rows = views_df.collect()
    valid_rows = [row for row in rows if row.category != "Bread, slow"]
    assert 0 < len(valid_rows) < len(rows)
    expected = [
        (key, *(field or "" for field in fields)) for key, *fields in valid_rows
    ]
    assert_same_rows(payloads.parse_watch(topic.read(spark)), expected)
    assert_same_rows(
        spark.read.parquet(rejects_dir), [row for row in rows if row not in valid_rows]
    )


def test_published_readings_round_trip_exactly(spark, data_dir):
    actual = []
    for key, value in upkeep.energy_messages_publish(spark, data_dir).collect():
        read_time, user_id, usage, location = value.split(",")
        assert key == (user_id or None)
        actual.append(
            (read_time, user_id, float(usage).hex() if usage else None, location)
        )
    stored = connect_duckdb(data_dir).sql("""
        SELECT concat(read_time), concat(user_id), usage_kwh, concat(meter_location) AS location
        FROM energy_readings WHERE NOT contains(location, ',')
    """)
    expected = [
        (*ids, None if kwh is None else kwh.hex(), loc)
        for *ids, kwh, loc in stored.fetchall()
    ]
    assert_same_rows(actual, expected)


def test_published_polls_round_trip_exactly(spark, data_dir):
    actual = []
    for key, value in upkeep.weather_messages_publish(spark, data_dir).collect():
        response = json.loads(value)
        assert list(response) == ["location", "current"]
        fields = {
            get_weather_column_name(name): v
            for part in response.values()
            for name, v in part.items()
        }
        actual.append([repr((key, *map(fields.get, WEATHER_READINGS.names[1:])))])
    stored = connect_duckdb(data_dir).sql("FROM weather_readings").fetchall()
    assert_same_rows(actual, [[repr(row)] for row in stored])
