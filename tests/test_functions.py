"""Tests for the number parsing, timestamp and JSON parsing column functions."""

from datetime import UTC, date, datetime
from random import Random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.functions.json_text import member_kinds, parse_object, shape
from millrace.functions.numbers import floor_to, to_decimal, to_integer
from millrace.schemas import DOUBLE, INT, TEXT, make_struct_type
from tests.building import T0, make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    df = make_df(spark, f"x {data_type}", [[value] for value in inputs])
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def test_parses_integers(spark):
    valid_cases = {
        "7": 7,
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        "",
        " ",
        "+",
        "7.0",
        "7.",
        "1e3",
        "2147483648",
        "1 2",
        "7\n",
        "\t7",
        "٧",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, to_integer, expected) == expected


def test_parses_decimals(spark):
    valid_cases = {
        "7": 7.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "5E-2": 0.05,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "e3",
        "1e",
        "1d",
        "2f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1_0",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, to_decimal, expected) == expected


def test_floor_to_rounds_toward_negative_infinity(spark):
    expected = {-5.0: -5, -0.1: -5, 0.0: 0, 4.999: 0, 5.0: 5}
    assert evaluate(spark, lambda x: floor_to(x, 5), expected, "double") == expected


def test_labels_use_utc_regardless_of_session_timezone(spark):
    denver_dst_gap_time = int(datetime(2023, 3, 12, 2, 30, tzinfo=UTC).timestamp())
    timestamps = [-1, 0, T0, T0 + 3909, T0 + 43200, T0 + 47109, denver_dst_gap_time]
    formatters = {
        "%Y-%m-%d %I-%M-%S": lambda x: clock.time_label(x, twelve_hour=True),
        "%Y-%m-%d %H-%M-%S": lambda x: clock.time_label(x, twelve_hour=False),
        "%m-%d": clock.day_label,
    }
    for pattern, formatter in formatters.items():
        expected = {
            ts: datetime.fromtimestamp(ts, UTC).strftime(pattern) for ts in timestamps
        }
        assert evaluate(spark, formatter, timestamps, "long") == expected


def test_is_on_day_includes_start_and_excludes_end(spark):
    expected = {T0 - 1: False, T0: True, T0 + 86399: True, T0 + 86400: False}
    actual = evaluate(
        spark, lambda x: clock.is_on_day(x, date(2022, 11, 6)), expected, "long"
    )
    assert actual == expected


def test_local_time_conversion_across_dst_end(spark):
    timestamps = range(T0 - clock.DAY, T0 + 2 * clock.DAY, 899)
    for tz_id in ("America/Halifax", "Asia/Kathmandu"):

        def get_local_time_fields(x, tz_id=tz_id):
            local_seconds = clock.to_local_seconds(x, F.lit(tz_id))
            return F.struct(
                clock.hour_of_day(local_seconds), clock.is_weekend(local_seconds)
            )

        local_times = {
            ts: datetime.fromtimestamp(ts, ZoneInfo(tz_id)) for ts in timestamps
        }
        expected = {
            ts: (dt.hour, dt.isoweekday() > 5) for ts, dt in local_times.items()
        }
        assert evaluate(spark, get_local_time_fields, timestamps, "long") == expected


def test_parse_object(spark):
    # The malformed JSON is synthetic test data.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        "{},{}",
        '{"n": 1,}',
        '{"d": NaN}',
        '{"n": 01}',
    ]
    malformed += [
        '{"n": 1}],"x":[1',
        '1],"values":[{"n": 1}',
        '{"n": 1}],"closed":true}',
        '{},"x":[]',
    ]
    expected = dict.fromkeys(
        [*malformed, "", " ", "null", "7", '"{}"', '[{"n": 1}]', None]
    ) | {
        "{}": (None, None, None),
        ' {"n": 1, "d": 2, "s": "x", "other": [{"n": 9}]}\r': (1, 2.0, "x"),
        "{'s': 'it\\'s \"so\"', 'd': 1e-2}": (None, 0.01, 'it\'s "so"'),
        '{"n": 1.0, "d": "2", "s": "\\u00e9"}': (None, None, "é"),
        '{"n": "", "d": "NaN", "s": 7}': (None, None, "7"),
        '{"n": 2147483648, "d": -0.5, "s": {"a": true}}': (None, -0.5, '{"a":true}'),
        '{"n": [1], "d": 3, "s": "\'"}': (None, 3.0, "'"),
        '{"N": 1}': (None, None, None),
        '{"n": 1, "n": 2, "d": "x", "d": 4}': (2, 4.0, None),
        '{"n": 1, "\\u006e": "Null"}': (None, None, None),
        '{"n": 1, "n": "Null", "s": "a", "s": null}': (None, None, None),
    }
    schema = make_struct_type(n=INT, d=DOUBLE, s=TEXT)
    assert evaluate(spark, lambda x: parse_object(x, schema), expected) == expected


def test_parses_long_strings_without_truncation(spark):
    text = '{"n": "x", "s": "' + '\\"a' * 200_000 + '"}'
    parsed = evaluate(
        spark, lambda x: parse_object(x, make_struct_type(n=INT, s=TEXT)), [text]
    )
    assert parsed[text] == (None, '"a' * 200_000)


def test_member_kinds_infers_field_types(spark):
    text = (
        '{"a": 1, "b": 1.0, "c": 1e999, "d": "1", "e": false, "f": null, "g": {"x": 1, "x": 2},'
        f' "": [], "s": -{"9" * 50}, \'a\': "{{"}}'
    )
    field_types = evaluate(spark, member_kinds, [text, "{}", "[1]", text[:-1]])
    assert sorted(map(tuple, field_types.pop(text))) == [
        ("", "array"),
        ("a", "string"),
        ("b", "decimal"),
        ("c", "decimal"),
        ("d", "string"),
        ("e", "boolean"),
        ("f", "null"),
        ("g", "object"),
        ("s", "integer"),
    ]
    assert not any(field_types.values())


def test_shape_is_equal_for_lines_differing_only_in_values(spark):
    lines = ['{"n1": 1667, "s": "a:1", "d": 0.25}', '{"n1": 10, "s": "", "d": 0.2}']
    assert set(evaluate(spark, shape, lines).values()) == {
        '{"n1": 1, "s": "", "d": 0.2}'
    }


def test_shape_preserves_field_names_and_types_for_fuzzed_json(spark):
    # The corrupted inputs are synthetic test data.
    base_json = r"""{"a12" : 105, 'b':"x'9", "c":[0.050, "y"], "d":'"34', "\u0031":-20e10, "e":"\""}"""
    rng, texts = Random(7), [base_json]
    for _ in range(3000):
        text, position = rng.choice([base_json, texts[-1]]), rng.randrange(
            len(base_json)
        )
        replacement = rng.choice([*"\"'\\:,.01e\t}", ""])
        texts.append(
            text[:position] + replacement + text[position + rng.randrange(3) :]
        )
    field_types = evaluate(spark, member_kinds, texts)
    assert 200 < sum(map(bool, field_types.values())) < len(field_types) - 200
    assert evaluate(spark, lambda text: member_kinds(shape(text)), texts) == field_types
