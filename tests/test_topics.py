"""Test broker configuration and folder topics. The broker address and credentials are fake."""

import os
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from millrace.schemas import MESSAGES
from millrace.sources.topics import (
    Broker,
    BrokerTopic,
    FolderTopic,
    get_configured_topic,
    from_kafka,
)
from millrace.streaming.recording import read_runs, start_recording
from millrace.streaming.runtime import await_termination
from tests.building import make_df, make_message, write_tables

BROKER_SETTINGS = {
    "spark.millrace.broker.servers": "broker.example:9092",
    "spark.millrace.broker.username": "reader",
    "spark.millrace.broker.password": 'not"a\\secret',
    "spark.millrace.broker.topic.energy": "meters",
}


def test_subscription_uses_session_config(spark, configure):
    assert get_configured_topic(spark, "energy") is None
    configure(BROKER_SETTINGS)
    topic = get_configured_topic(spark, "energy")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule "
        'required username="reader" password="not\\"a\\\\secret";',
        "kafka.ssl.endpoint.identification.algorithm": "https",
        "subscribe": "meters",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
    }
    assert get_configured_topic(spark, "watch").name == "watch"
    assert "secret" not in repr(topic)


def test_missing_credentials_error_lists_config_keys(spark, configure):
    configure({"spark.millrace.broker.servers": "broker.example:9092"})
    with pytest.raises(
        ValueError, match="broker.username, spark.millrace.broker.password"
    ):
        Broker.from_session(spark)


def test_starting_offsets_and_batch_size_options():
    broker = Broker("broker.example:9092", "reader", "none")
    options = BrokerTopic(broker, "t", "earliest", batch_size=500).read_options()
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "500",
    )
    with pytest.raises(ValueError, match="start must be"):
        BrokerTopic(broker, "t", "middle")


def test_from_kafka_returns_message_schema(spark):
    schema = """
        key binary, value binary, topic string, partition int, offset long,
        timestamp timestamp, timestampType int
    """
    kafka_df = make_df(spark, schema, [(b"k", b"v", "t", 1, 2, datetime.now(UTC), 0)])
    assert from_kafka(kafka_df).schema == MESSAGES


@pytest.mark.parametrize("start, first_run", [("earliest", [0]), ("latest", [])])
def test_checkpoint_overrides_starting_offsets(spark, tmp_path, start, first_run):
    archive = FolderTopic(str(tmp_path / "archive"))

    def publish_and_record(offset, start):
        write_tables(tmp_path, energy_messages=[make_message("k", "v", offset)])
        topic = FolderTopic(str(tmp_path / "energy_messages.parquet"), start)
        await_termination(
            start_recording(spark, topic, archive.path, str(tmp_path / "progress"))
        )
        return sorted(row.msg_offset for row in archive.read(spark).collect())

    assert publish_and_record(0, start) == first_run
    assert publish_and_record(1, "latest") == [*first_run, 1]
    assert publish_and_record(2, "earliest") == [*first_run, 1, 2]
    expected_runs = [
        (offset + 1, 0, 1, offset, offset) for offset in [*first_run, 1, 2]
    ]
    assert sorted(read_runs(spark, archive.path).collect()) == expected_runs


def test_late_arriving_file_is_consumed_regardless_of_mtime(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "a b" / "energy_messages.parquet"), "latest")
    archive = FolderTopic(str(tmp_path / "archive"))
    for offset, mtime in [(7, 2_000_000), (3, 1_000_000)]:
        existing_files = set(tmp_path.glob("a b/*/*"))
        write_tables(tmp_path / "a b", energy_messages=[make_message("k", "v", offset)])
        (new_file,) = set(tmp_path.glob("a b/*/*")) - existing_files
        os.utime(new_file, (mtime, mtime))
        await_termination(
            start_recording(spark, topic, archive.path, str(tmp_path / "progress"))
        )
    assert [row.msg_offset for row in archive.read(spark).collect()] == [3]


def test_broker_topic_calls_kafka_connector():
    topic = BrokerTopic(Broker("broker.example:9092", "reader", "none"), "meters")
    session, messages_df = Mock(), Mock()
    stream = topic.subscribe(session, "progress")
    session.readStream.format.assert_called_once_with("kafka")
    options = session.readStream.format.return_value.options
    options.assert_called_once_with(**topic.read_options())
    assert stream is options.return_value.load.return_value.selectExpr.return_value

    topic.publish(messages_df)
    messages_df.selectExpr.assert_called_once_with(
        "msg_key AS key", "msg_value AS value"
    )
    writer = messages_df.selectExpr.return_value.write
    writer.format.assert_called_once_with("kafka")
    options = writer.format.return_value.options
    options.assert_called_once_with(topic="meters", **topic.broker.options())
    options.return_value.save.assert_called_once_with()


def test_archive_replay_skips_files_from_uncommitted_batches(spark, tmp_path):
    write_tables(tmp_path, watch_messages=[make_message("k", "finished")])
    source = FolderTopic(str(tmp_path / "watch_messages.parquet"))
    archive = FolderTopic(str(tmp_path / "archive" / "watch_messages.parquet"))
    await_termination(
        start_recording(spark, source, archive.path, str(tmp_path / "progress"))
    )
    write_tables(tmp_path / "archive", watch_messages=[make_message("k", "unfinished")])

    replay = FolderTopic(str(tmp_path / "replay"))
    await_termination(
        start_recording(spark, archive, replay.path, str(tmp_path / "replay progress"))
    )
    assert [row.msg_value for row in replay.read(spark).collect()] == [b"finished"]


def test_published_messages_have_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = make_df(
        spark, "msg_key binary, msg_value binary", [(b"k", b"v")] * 9
    ).repartition(3)
    topic.publish(messages_df)
    topic.publish(messages_df)
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 18
    )
