"""Tests for archive and table maintenance jobs. The malformed lines are synthetic test data."""

from datetime import date

import pytest
from millrace.functions.clock import DAY
from millrace.maintenance import history, hourly, merging, quarantine
from millrace.maintenance.external_table import ExternalReadingsTable
from millrace.models.meter_features import build_meter_features
from millrace.sources import files
from millrace.sources.versioned import IdempotencyKey
from tests.building import (
    T0,
    make_message,
    make_poll,
    make_reading,
    make_weather_response,
    table,
)
from tests.comparing import assert_same_rows

SUNDAY = date(2022, 11, 6)
MONDAY = date(2022, 11, 7)
MALFORMED_LINES = ['{"key":"9","time":', " not json\t", "[]"]


@pytest.fixture
def archive(tmp_path):
    archive_path = tmp_path / "archive"
    archive_path.mkdir()
    lines_by_file = {
        "a.json": [
            *MALFORMED_LINES,
            "",
            "  ",
            "{}",
            f'{{"key":"1","time":{T0},"usage":1,"userId":1}}',
        ],
        "b.json": [
            f'{{"key":"2","time":{T0 * 1000},"usage":"Null","location":"Brénholt"}}\r',
            *[f'{{"time":{T0 + DAY},"usage":0.5,"key":"2"}}'] * 1000,
        ],
    }
    for file_name, lines in lines_by_file.items():
        (archive_path / file_name).write_bytes("\n".join(lines).encode())
    return archive_path


def test_builds_features_for_meter_in_second_record(spark, archive, caplog):
    with caplog.at_level("INFO", "millrace"):
        rows = build_meter_features(spark, str(archive), SUNDAY).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            ("2", T0 * 1000, None, T0, None),
            *[("2", T0 + DAY, 0.5, T0, [float(T0), 0.5])] * 1000,
        ],
    )
    train_count = sum(row.is_train for row in rows)
    assert 750 < train_count < 850
    assert (
        f"{train_count} training rows and {1001 - train_count} test rows" in caplog.text
    )
    assert_same_rows(build_meter_features(spark, str(archive), SUNDAY), rows)


def test_features_are_empty_without_second_record(spark, archive):
    assert build_meter_features(spark, str(archive / "a.json"), SUNDAY).isEmpty()


def test_expiry_is_atomic_deletes_raw_files_and_rolls_up_late_rows(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    history_table = history.open_history_table(spark, str(tmp_path))
    initial_rows = [
        make_reading(T0, 1.0),
        make_reading(T0 + 5, None),
        make_reading(T0 + DAY, 4.0),
        make_reading(None, 8.0),
    ]
    history.load_history(
        history_table,
        table(spark, "energy_readings", initial_rows),
        IdempotencyKey("load", 0),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", fail_commit)
        history.expire_history(history_table, MONDAY)
    assert_same_rows(
        history_table.read().select("tier", "reading_count"), [("raw", 1)] * 4
    )

    history.expire_history(history_table, MONDAY)
    late_df = table(spark, "energy_readings", [make_reading(T0 + 9, 2.0)])
    history.load_history(history_table, late_df, IdempotencyKey("load", 1))
    for _ in range(2):
        history.expire_history(history_table, MONDAY)
    assert_same_rows(
        history_table.read().select("tier", "read_time", "usage_kwh", "reading_count"),
        [("daily", T0, 3.0, 3), ("raw", T0 + DAY, 4.0, 1), ("raw", None, 8.0, 1)],
    )
    assert not list(tmp_path.glob(f"data/raw-{SUNDAY}/*/*"))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    existing_rows = [
        make_reading(T0, 1.0),
        make_reading(T0, 2.0),
        make_reading(T0, 3.0, None),
        make_reading(T0 + DAY, 4.0),
    ]
    messages = [
        make_message("7", f"{T0},8,5,last to arrive", offset=0, arrival=T0 + 9),
        make_message("7", f"{T0},8,6,earlier", offset=1, arrival=T0 + 8),
        make_message("7", f"{T0},8,Null,no usage", offset=2, arrival=T0 + 10),
        make_message("7", f"{T0 + 1},,7", offset=3),
    ]
    target = merging.get_readings_table(spark, str(tmp_path))
    merging.load_readings(target, table(spark, "energy_readings", existing_rows))
    monday_files = target.read([MONDAY]).inputFiles()
    for _ in range(2):
        merging.merge_messages(target, table(spark, "energy_messages", messages))
        assert_same_rows(
            target.read().drop("origin"),
            [
                ("7", T0, 5.0, 8, "last to arrive"),
                ("7", T0 + 1, 7.0, None, None),
                (None, T0, 3.0, 7, "Veltara"),
                ("7", T0 + DAY, 4.0, 7, "Veltara"),
            ],
        )
    assert target.read([MONDAY]).inputFiles() == monday_files


def test_hourly_rebuild_overwrites_only_requested_day(spark, tmp_path):
    target = hourly.get_hourly_table(spark, str(tmp_path))
    polls_df = table(spark, "weather_readings", [make_poll(T0, 50.0)])
    for usage, day in [(1.0, None), (2.0, None), (3.0, MONDAY)]:
        readings_df = table(
            spark,
            "energy_readings",
            [make_reading(T0, usage), make_reading(T0 + DAY, usage)],
        )
        hourly.rebuild_hourly_table(target, readings_df, polls_df, day)
    assert_same_rows(
        target.read().select("hour_start", "total_usage", "poll_count"),
        [(T0, 2.0, 1), (T0 + DAY, 3.0, 0)],
    )


def test_external_table_records_stats_in_history(spark, tmp_path):
    external_table = ExternalReadingsTable(spark, "looked_after", str(tmp_path))
    (tmp_path / "first.json").write_text('{"meter_key": "7", "read_time": 5}\n')
    external_table.create()
    (tmp_path / "second.json").write_text('{"read_time": 9}\n{}\n')
    external_table.refresh()
    external_table.drop()
    assert not spark.catalog.tableExists("looked_after")
    external_table.create()
    assert_same_rows(
        external_table.history(),
        [("created", 1, 1, 5), ("refreshed", 3, 1, 9), ("recreated", 3, 1, 9)],
    )


def test_failed_polls_are_quarantined_with_raw_payload(spark, tmp_path):
    verdict_by_payload = {
        "{'a': None}": "malformed",
        "{}": "service_error",
        make_weather_response(T0, "warm"): "incomplete",
    }
    messages = [
        make_message("city", value, n)
        for n, value in enumerate([*verdict_by_payload, make_weather_response(T0, 50)])
    ]
    target = quarantine.get_failed_polls_table(spark, str(tmp_path))
    quarantine.validate_polls(table(spark, "weather_messages", messages), target)
    assert_same_rows(
        target.read().select("msg_key", "msg_value", "verdict"),
        [
            (b"city", value.encode(), verdict)
            for value, verdict in verdict_by_payload.items()
        ],
    )
