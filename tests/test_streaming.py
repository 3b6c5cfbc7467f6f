"""Test that streaming results do not depend on micro-batch boundaries or restarts."""

import re
import time
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.clock import DAY, HOUR
from millrace.models.usage_line import UsageLine
from millrace.plans.defaults import USAGE_CITY
from millrace.plans.ingestion import energy_topic_to_features
from millrace.plans.inputs import FEEDS, get_stored_topic
from millrace.plans.listing import PLANS
from millrace.plans.statements import load_statement, list_statement_names
from millrace.schemas import MESSAGES
from millrace.sources.topics import FolderTopic
from millrace.streaming import cleaning, enrichment, scoring
from millrace.streaming.consumers import (
    live_views,
    run_energy_consumer,
    run_watch_consumer,
)
from millrace.streaming.live_join import read_pairs, start_live_join
from millrace.streaming.replay import Replay, replay_days, start_archiving
from millrace.streaming.runtime import StreamGroup, for_each_batch, await_termination
from millrace.streaming.usage_windows import start_usage_windows
from millrace.streaming.viewer_metrics import read_metrics, start_metrics
from tests.building import (
    T0,
    make_df,
    make_message,
    make_weather_response,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.odd_rows import generate_edge_case_tables

STREAMING_PLANS = [
    name
    for name in list_statement_names()
    if PLANS[name].__module__.endswith((".ingestion", ".live"))
]


def remove_last_checkpoint_commits(work_dir):
    """Simulate every query crashing after writing its output but before committing its checkpoint."""
    offset_logs = list(work_dir.glob("progress/**/offsets"))
    assert offset_logs
    for offsets_dir in offset_logs:
        commits_dir = offsets_dir.parent / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_plan_recovers_from_crash_with_out_of_order_messages(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=1)
    topics = {f"{feed}_messages": tables.pop(f"{feed}_messages") for feed in FEEDS}
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"

    write_tables(
        data_dir, **tables, **{topic: rows[::2] for topic, rows in topics.items()}
    )
    PLANS[name](spark, str(data_dir), work_dir=str(work_dir))
    remove_last_checkpoint_commits(work_dir)
    write_tables(data_dir, **{topic: rows[1::2] for topic, rows in topics.items()})
    result_df = PLANS[name](spark, str(data_dir), work_dir=str(work_dir))

    assert_matches_sql(result_df, load_statement(name), str(data_dir))
    assert not spark.streams.active


def test_callback_receives_complete_sorted_metrics_after_each_batch(spark, tmp_path):
    for key, value in [("9", "0,b,2,1"), ("10", "0,a,x,0"), ("9", "0,b,4,01")]:
        write_tables(tmp_path, watch_messages=[make_message(key, value)])
        time.sleep(0.01)
    topic = FolderTopic(str(tmp_path / "watch_messages.parquet"), batch_size=1)
    dirs = (str(tmp_path / "metrics"), str(tmp_path / "progress"))
    snapshots = []
    await_termination(
        start_metrics(
            spark, topic, *dirs, on_batch=lambda df: snapshots.append(df.collect())
        )
    )
    assert snapshots == [
        [("9", "b", 2.0, 1, 1)],
        [("10", "a", None, 1, 0), ("9", "b", 2.0, 1, 1)],
        [("10", "a", None, 1, 0), ("9", "b", 3.0, 2, 1)],
    ]


def test_energy_consumer_logs_row_counts(spark, odd_dir, tmp_path, caplog):
    topics = [get_stored_topic(odd_dir, feed) for feed in ("energy", "weather")]
    with caplog.at_level("INFO", "millrace"):
        run_energy_consumer(spark, *topics, str(tmp_path))
    assert "560 readings and 360 polls" in caplog.text
    assert list(tmp_path.glob("energy/*.json")) and list(
        tmp_path.glob("weather/*.json")
    )


def test_live_views_update_while_streams_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", watch_messages=[], weather_messages=[])
    topics = [get_stored_topic(data_dir, feed) for feed in ("weather", "watch")]
    with live_views(
        spark, *topics, str(tmp_path / "views"), every="100 milliseconds"
    ) as views:
        for sent_count in (1, 2):
            write_tables(
                tmp_path / "data",
                watch_messages=[make_message("viewer", "0,a,3,1", sent_count)],
                weather_messages=[
                    make_message("city", make_weather_response(T0, 50), sent_count)
                ],
            )
            views.streams.catch_up()
            assert_same_rows(
                views.metrics(), [("viewer", "a", 3.0, sent_count, sent_count)]
            )
            assert views.weather().count() == sent_count
            assert len(spark.streams.active) == 2
    assert not spark.streams.active


def test_query_failure_stops_stream_group(spark, odd_dir, tmp_path):
    def fail(*_):
        raise ValueError("broken sink")

    messages_df = get_stored_topic(odd_dir, "watch").subscribe(spark, str(tmp_path))
    with pytest.raises(
        StreamingQueryException, match="broken sink"
    ), StreamGroup() as group:
        group.add(
            for_each_batch(
                messages_df, lambda *_: None, str(tmp_path / "a"), "1 second"
            )
        )
        group.add(for_each_batch(messages_df, fail, str(tmp_path / "b"), "1 second"))
        group.wait()
    assert not spark.streams.active


def test_every_message_is_accepted_or_quarantined_unchanged(spark, tmp_path):
    # The invalid messages are synthetic.
    messages = [
        ("7", " 5, 7,0.5,,extra"),
        ("07", "5,7,0.5,A"),
        ("7", "5,7,-1,A"),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path, energy_messages=[make_message(*m, n) for n, m in enumerate(messages)]
    )
    output_dir = str(tmp_path / "judged")
    checkpoint = str(tmp_path / "progress")
    await_termination(
        cleaning.start_validation(
            spark, get_stored_topic(data_dir, "energy"), output_dir, checkpoint
        )
    )
    assert_same_rows(
        cleaning.read_accepted(spark, output_dir), [(0, 0, "7", 5, 0.5, 7, "")]
    )
    assert_same_rows(
        cleaning.read_quarantine(spark, output_dir).select(
            "msg_key", "msg_value", "verdict"
        ),
        [
            (b"07", b"5,7,0.5,A", "key_mismatch"),
            (b"7", b"5,7,-1,A", "bad_usage"),
            (None, None, "no_value"),
        ],
    )


def test_deduplication_quarantines_late_and_undated_messages(spark, odd_dir, tmp_path):
    dirs = [str(tmp_path / name) for name in ("kept", "aside", "progress")]
    cleaning.run_deduplication(spark, get_stored_topic(odd_dir, "energy"), *dirs)
    expected = connect_duckdb(odd_dir).sql(f"""
        SELECT msg_partition, msg_offset, encode(payload) FROM ({load_statement("shared/energy_rows")})
        WHERE read_time IS NULL OR arrival - read_time > 21600
    """)
    quarantined_df = spark.read.parquet(dirs[1]).select(
        "msg_partition", "msg_offset", "msg_value"
    )
    assert_same_rows(quarantined_df, expected.fetchall())


def make_meter_message(read_time, arrival_time):
    return make_message(
        "7", f"{read_time},7,0.5,Veltara", offset=arrival_time, arrival=arrival_time
    )


def test_deduplication_loses_no_rows_with_partition_lag_or_clock_skew(spark, tmp_path):
    topic = get_stored_topic(str(tmp_path), "energy")
    dirs = [str(tmp_path / name) for name in ("kept", "aside", "progress")]
    future_ts, late_ts = T0 + 400 * DAY, T0 - 3 * DAY
    for batch_times in ([T0, future_ts], [T0 + 1], [late_ts, T0], [late_ts, future_ts]):
        write_tables(
            tmp_path, energy_messages=[make_meter_message(ts, ts) for ts in batch_times]
        )
        deduplicated_df = cleaning.run_deduplication(spark, topic, *dirs)
    assert_same_rows(
        deduplicated_df.select("read_time"), zip([late_ts, T0, T0 + 1, future_ts])
    )


def test_live_join_loses_no_rows_with_partition_lag_or_clock_skew(spark, tmp_path):
    energy, weather = (
        get_stored_topic(str(tmp_path), feed) for feed in ("energy", "weather")
    )
    output_dir = str(tmp_path / "pairs")
    checkpoint = str(tmp_path / "progress")
    future_ts, late_ts = T0 + 400 * DAY, T0 - 3 * DAY
    for read_times, poll_times in (
        ([T0, future_ts], [future_ts, late_ts]),
        ([late_ts], []),
        ([], [T0, late_ts]),
    ):
        write_tables(
            tmp_path,
            energy_messages=[make_meter_message(ts, ts) for ts in read_times],
            weather_messages=[
                make_message("city", make_weather_response(ts, 50), ts, ts)
                for ts in poll_times
            ],
        )
        await_termination(
            start_live_join(spark, energy, weather, "city", output_dir, checkpoint)
        )
    joined_times_df = read_pairs(spark, output_dir).select("read_time")
    assert_same_rows(joined_times_df, zip([late_ts, late_ts, T0, future_ts]))


def test_multi_batch_replay_matches_reference_sql(spark, sample_dir, tmp_path):
    def make_arrival_ordered_topic(feed):
        name = f"{feed}_messages"
        messages = pq.read_table(f"{sample_dir}/{name}.parquet").sort_by(
            "msg_timestamp"
        )
        for batch in messages.combine_chunks().to_batches(len(messages) // 4):
            write_tables(tmp_path, **{name: batch.to_pylist()})
            time.sleep(0.01)
        return FolderTopic(str(tmp_path / f"{name}.parquet"), batch_size=1)

    energy, weather = map(make_arrival_ordered_topic, ("energy", "weather"))
    deduplicated_dir, quarantine_dir, pairs_dir, checkpoint = (
        str(tmp_path / name) for name in "abcd"
    )
    deduplicated_df = cleaning.run_deduplication(
        spark, energy, deduplicated_dir, quarantine_dir, checkpoint
    )
    assert_matches_sql(
        deduplicated_df, load_statement("stream_energy_dedup"), sample_dir
    )

    await_termination(
        start_live_join(
            spark, energy, weather, USAGE_CITY, pairs_dir, f"{checkpoint}/join"
        )
    )
    joined_df = read_pairs(spark, pairs_dir)
    assert_matches_sql(
        joined_df, load_statement("stream_energy_weather_join"), sample_dir
    )


def test_bytes_written_per_batch_do_not_grow_over_time(spark, tmp_path):
    topic = get_stored_topic(write_tables(tmp_path, energy_messages=[]), "energy")
    output_dir = tmp_path / "windows"
    table_sizes = [0]
    with StreamGroup() as group:
        group.add(
            start_usage_windows(
                spark, topic, str(output_dir), f"{output_dir}-p", "0 seconds"
            )
        )
        for hour in range(12):
            read_times = range(T0 + hour * HOUR, T0 + (hour + 1) * HOUR, 60)
            write_tables(
                tmp_path,
                energy_messages=[make_meter_message(ts, ts) for ts in read_times],
            )
            group.catch_up()
            table_sizes.append(
                sum(file.stat().st_size for file in output_dir.rglob("*.parquet"))
            )
    bytes_written = [after - before for before, after in pairwise(table_sizes)]
    assert 0 < max(bytes_written) < 1.05 * min(bytes_written)


def test_late_poll_reprocesses_only_readings_in_its_time_slots(
    spark, tmp_path, monkeypatch
):
    def spy_on_improved(stored, polls):
        reprocessed_rows.extend(stored.select("meter_location", "read_time").collect())
        scanned_partitions.update(
            re.findall(r"/data/([^/]+)/", " ".join(stored.inputFiles()))
        )
        return original_improved(stored, polls)

    original_improved = enrichment._improved
    reprocessed_rows = []
    scanned_partitions = set()
    monkeypatch.setattr(enrichment, "_improved", spy_on_improved)
    topics = [get_stored_topic(str(tmp_path), feed) for feed in ("energy", "weather")]
    dirs = str(tmp_path / "enriched"), str(tmp_path / "progress")
    day_readings = [make_meter_message(ts, ts) for ts in range(T0, T0 + DAY, 300)]
    poll_times = [T0 + HOUR + 10, T0 + 20 * HOUR + 10]
    for readings, polls in (
        ([*day_readings, make_message("8", f"{poll_times[0]},8,1,Elsewhere")], []),
        ([], poll_times),
    ):
        responses = [
            make_message("city", make_weather_response(ts, 50), ts) for ts in polls
        ]
        write_tables(tmp_path, energy_messages=readings, weather_messages=responses)
        await_termination(enrichment.start_enrichment(spark, *topics, *dirs))
    assert_same_rows(
        reprocessed_rows,
        [("Veltara", ts + delta) for ts in poll_times for delta in (-10, 290)],
    )
    assert scanned_partitions == {"2022-11-06T01", "2022-11-06T20"}


def test_restarted_stream_scores_with_original_model(spark, tmp_path):
    topic = get_stored_topic(str(tmp_path), "weather")
    model_dir, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("model", "scored", "progress")
    )
    for slope in (1.0, 2.0):
        UsageLine(9, slope, 0.0).save(spark, model_dir)
        write_tables(
            tmp_path,
            weather_messages=[make_message("city", make_weather_response(T0, 50))],
        )
        await_termination(
            scoring.start_usage_scoring(
                spark, topic, "city", model_dir, output_dir, checkpoint
            )
        )
    predictions_df = scoring.read_predictions(spark, output_dir)
    assert_same_rows(predictions_df.select("predicted_usage"), [(50.0,), (50.0,)])


def test_archive_replay_emits_one_day_per_batch_and_resumes(spark, tmp_path):
    def record_batch_days(batch_df, _):
        assert batch_df.schema == MESSAGES
        batches.append({row.msg_offset // 10 for row in batch_df.collect()})

    archive_dir = str(tmp_path / "archive")
    checkpoint = str(tmp_path / "progress")
    replay = Replay(spark, archive_dir, FolderTopic(str(tmp_path / "replay")))
    (tmp_path / "replay").mkdir()
    for offsets, expected_days in (
        ([20, 0, 10, 1, 21], [0, 1, 2]),
        ([30, 2], [0, 3]),
        ([], []),
    ):
        messages = [
            make_message("k", "v", offset, T0 + offset // 10 * DAY)
            for offset in offsets
        ]
        source, batches = (
            get_stored_topic(write_tables(tmp_path, watch_messages=messages), "watch"),
            [],
        )
        await_termination(
            start_archiving(spark, source, archive_dir, f"{checkpoint}/archive")
        )
        with StreamGroup() as consumers:
            messages_df = replay.topic.subscribe(spark, f"{checkpoint}/consumer")
            consumers.add(
                for_each_batch(
                    messages_df,
                    record_batch_days,
                    f"{checkpoint}/consumer",
                    "0 seconds",
                )
            )
            replay_days(consumers, replay)
        assert [batch for batch, _ in groupby(filter(None, batches))] == [
            {day} for day in expected_days
        ]
    assert_same_rows(
        replay.topic.read(spark).select("msg_offset"), zip([0, 1, 2, 10, 20, 21, 30])
    )


def test_energy_topic_to_features_recovers_from_crash(spark, tmp_path, caplog):
    messages = generate_edge_case_tables(seed=1)["energy_messages"]
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    write_tables(data_dir, energy_messages=messages[::2])
    energy_topic_to_features(spark, str(data_dir), work_dir=str(work_dir))
    remove_last_checkpoint_commits(work_dir)
    write_tables(data_dir, energy_messages=messages[1::2])
    with caplog.at_level("INFO", "millrace"):
        features_df = energy_topic_to_features(
            spark, str(data_dir), work_dir=str(work_dir)
        )

    assert_matches_sql(
        features_df.drop("is_train"),
        load_statement("shared/message_features"),
        str(data_dir),
    )
    train_count = features_df.filter("is_train").count()
    assert 400 < train_count < 496
    assert (
        f"560 rows landed and 560 scanned: {train_count} training rows" in caplog.text
    )
    assert_same_rows(
        energy_topic_to_features(spark, str(data_dir)), features_df.collect()
    )


def test_restarted_alert_stream_uses_original_limits(spark, tmp_path):
    topic = get_stored_topic(str(tmp_path), "energy")
    output_dir = str(tmp_path / "alerts")
    checkpoint = str(tmp_path / "progress")
    for ts, limit in [(T0, 0.25), (T0 + 1, 9.0)]:
        write_tables(tmp_path, energy_messages=[make_meter_message(ts, ts)])
        limits_df = make_df(
            spark, "meter_key string, usage_limit double", [("7", limit)]
        )
        await_termination(
            scoring.start_alerts(spark, topic, limits_df, output_dir, checkpoint)
        )
    alerts_df = scoring.alerts_table(spark, output_dir).read()
    assert_same_rows(
        alerts_df.select("read_time", "usage_limit"), [(T0, 0.25), (T0 + 1, 0.25)]
    )
