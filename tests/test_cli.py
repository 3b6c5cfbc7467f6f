"""Tests for the command-line interface."""

import pytest

from millrace import cli
from millrace.functions.clock import DAY
from millrace.plans.defaults import USAGE_CITY
from millrace.plans.statements import load_statement
from millrace.sources.topics import FolderTopic
from millrace.streaming import scoring
from millrace.streaming.activity import read_sessions
from millrace.streaming.live_join import read_pairs
from tests.building import T0, make_message, write_tables
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def folders(tmp_path):
    return {"folder": str(tmp_path / "output"), "progress": str(tmp_path / "progress")}


def run(job, **options):
    """Run a job such as ``"land energy"``, passing keyword arguments as CLI options."""
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([*job.split(), *flags])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_lists_and_describes_every_job(capsys, command):
    def get_help_text(*args):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
        return capsys.readouterr().out

    assert set(cli.COMMANDS[command]) <= set(get_help_text(command).split())
    for job in cli.COMMANDS[command]:
        assert "--spark" not in get_help_text(command, job)


def test_run_passes_settings_and_writes_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    settings = {"city": "Oskemund UV", "day": "2022-11-07"}
    run("run city_usage_day_series", data_dir=odd_dir, output=output_path, **settings)
    assert {
        row.time_label[:10] for row in spark.read.parquet(output_path).collect()
    } == {"2022-11-07"}


def test_topic_ingestion_is_idempotent_and_table_can_be_published(
    spark, odd_dir, folders, tmp_path
):
    source = f"{odd_dir}/weather_messages.parquet"
    target = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        run("land weather", topic=source, table="from_cli", **folders)
        assert spark.table("from_cli").count() == 360
    run("publish weather", polls="from_cli", topic=target.path)
    assert target.read(spark).count() == 360


def test_stream_sessions_matches_reference_sql(spark, odd_dir, folders):
    run("stream sessions", topic=f"{odd_dir}/watch_messages.parquet", **folders)
    sessions_df = read_sessions(spark, folders["folder"])
    assert_matches_sql(sessions_df, load_statement("stream_viewer_sessions"), odd_dir)


def test_show_exports_single_day_of_streaming_output(spark, odd_dir, folders, tmp_path):
    output_path = str(tmp_path / "sunday")
    run("stream trending", topic=f"{odd_dir}/watch_messages.parquet", **folders)
    run("show trending", folder=folders["folder"], day="2022-11-06", output=output_path)
    all_days_sql = load_statement("stream_trending_categories")
    sunday_sql = (
        f"FROM ({all_days_sql}) WHERE window_start BETWEEN {T0} AND {T0 + DAY - 1}"
    )
    assert_matches_sql(spark.read.parquet(output_path), sunday_sql, odd_dir)


def test_stream_joins_two_topics(spark, odd_dir, folders):
    topics = {
        feed: f"{odd_dir}/{feed}_messages.parquet" for feed in ("energy", "weather")
    }
    run("stream join", city_key=USAGE_CITY, **topics, **folders)
    joined_df = read_pairs(spark, folders["folder"])
    assert_matches_sql(joined_df, load_statement("stream_energy_weather_join"), odd_dir)


def test_stream_alerts_uses_limits_from_batch_job(spark, odd_dir, folders, tmp_path):
    limits_path = tmp_path / "limits"
    run("run meter_usage_limits", data_dir=odd_dir, output=limits_path)
    run(
        "stream alerts",
        topic=f"{odd_dir}/energy_messages.parquet",
        limits=limits_path,
        **folders,
    )
    alerts_df = scoring.alerts_table(spark, folders["folder"]).read()
    assert_matches_sql(alerts_df, load_statement("stream_usage_alerts"), odd_dir)


def test_stream_scoring_uses_pretrained_linear_model(
    spark, odd_dir, folders, tmp_path, capsys
):
    model_options = {"city_key": USAGE_CITY, "model_folder": tmp_path / "model"}
    readings_path, polls_path = (
        f"{odd_dir}/{feed}_readings.parquet" for feed in ("energy", "weather")
    )
    run("train from-tables", readings=readings_path, polls=polls_path, **model_options)
    assert "slope=" in capsys.readouterr().out
    run(
        "stream scoring",
        topic=f"{odd_dir}/weather_messages.parquet",
        **model_options,
        **folders,
    )
    predictions_df = scoring.read_predictions(spark, folders["folder"])
    assert_matches_sql(predictions_df, load_statement("stream_usage_scoring"), odd_dir)


def test_table_create_refresh_show_untruncated_and_drop(spark, tmp_path, capsys):
    (tmp_path / "first.json").write_text('{"key": "old style"}')
    run("table create-weather", folder=tmp_path, table="taken_over")
    assert spark.table("taken_over").count() == 1
    (tmp_path / "second.json").write_text(f'{{"city_key": "{"long " * 40}"}}')
    run("table refresh", table="taken_over")
    stdout = capsys.readouterr().out
    assert "old style" in stdout and "long " * 40 in stdout
    run("table refresh", table="taken_over", width=10)
    assert "long long" not in capsys.readouterr().out
    run("table drop", table="taken_over")
    assert (
        not spark.catalog.tableExists("taken_over")
        and len(list(tmp_path.iterdir())) == 2
    )


def test_lists_malformed_lines_and_superseded_directories(tmp_path, capsys):
    # The truncated line is synthetic test data.
    source = tmp_path / "views.json"
    target = tmp_path / "scanned"
    source.write_text('{"key": "7"}\n{"key": "cut')
    for _ in range(2):
        run("scan watch", source=source, target=target)
    run("damaged watch", target=target)
    assert '{"key": "cut' in capsys.readouterr().out
    run("table unused-folders", folder=target)
    assert len(capsys.readouterr().out.split()) == 2


def test_view_prints_results_and_stops_streams(spark, odd_dir, tmp_path, capsys):
    topics = {
        feed: f"{odd_dir}/{feed}_messages.parquet" for feed in ("weather", "watch")
    }
    run(
        "view weather",
        topic=topics["weather"],
        folder=tmp_path / "a",
        seconds=1,
        refreshes=2,
    )
    stdout = capsys.readouterr().out
    assert stdout.count("feelslike_f") == 2 and "Veltara" in stdout
    run(
        "view weather-and-metrics",
        **topics,
        folder=tmp_path / "b",
        seconds=1,
        refreshes=1,
    )
    assert "total_viewed" in capsys.readouterr().out and not spark.streams.active


def test_consumer_reads_replayed_archive_as_topic(spark, odd_dir, folders, tmp_path):
    archive_path = tmp_path / "archive"
    replay_path = tmp_path / "replayed"
    source = f"{odd_dir}/watch_messages.parquet"
    run(
        "archive watch",
        topic=source,
        folder=archive_path,
        progress=tmp_path / "archiving",
    )
    run("replay archive", archive=archive_path, folder=replay_path)
    run("stream sessions", topic=replay_path, **folders)
    sessions_df = read_sessions(spark, folders["folder"])
    assert_matches_sql(sessions_df, load_statement("stream_viewer_sessions"), odd_dir)


def test_topic_options_are_passed_to_source(spark, folders, tmp_path):
    for offset in range(2):
        write_tables(tmp_path, watch_messages=[make_message("k", "v", offset)])
    topic = tmp_path / "watch_messages.parquet"
    run("record watch", topic=topic, start="latest", batch_size=1, **folders)
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 2
    assert FolderTopic(folders["folder"]).read(spark).isEmpty()


def test_console_metrics_are_printed(odd_dir, folders, capsys):
    run("stream console-metrics", topic=f"{odd_dir}/watch_messages.parquet", **folders)
    assert "total_viewed" in capsys.readouterr().out


def test_stream_requires_source_or_broker(folders):
    with pytest.raises(SystemExit, match="no source for the watch feed"):
        run("stream trending", **folders)
