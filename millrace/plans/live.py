"""Streaming jobs. Each returns its results after a full replay of its input topics."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.meters import compute_usage_thresholds
from millrace.models.usage_line import UsageLine
from millrace.plans.defaults import USAGE_CITY
from millrace.plans.inputs import (
    get_output_and_checkpoint_dirs,
    load_readings_and_polls,
    get_stored_topic,
    resolve_work_dir,
)
from millrace.sources.tables import read_table
from millrace.streaming import activity, scoring, viewer_metrics
from millrace.streaming.current_weather import (
    read_current_weather,
    start_current_weather,
)
from millrace.streaming.enrichment import enriched_table, start_enrichment
from millrace.streaming.live_join import read_pairs, start_live_join
from millrace.streaming.monitor import monitor_table, start_model_monitor
from millrace.streaming.runtime import await_termination
from millrace.streaming.trending import read_trending, start_trending
from millrace.streaming.usage_windows import start_usage_windows, windows_table


def watch_stream_metrics(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute mean watch time, views and likes per viewer and category from the watch topic."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        viewer_metrics.start_metrics(
            spark, get_stored_topic(data_dir, "watch"), output_dir, checkpoint_dir
        )
    )
    return viewer_metrics.read_metrics(spark, output_dir)


def watch_metrics_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Seed viewer metrics from the landing table, then upsert updates from the watch topic."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    topic = get_stored_topic(data_dir, "watch")
    history = read_table(spark, data_dir, "watch_events")
    await_termination(
        viewer_metrics.start_lifetime_metrics(
            spark, topic, history, output_dir, checkpoint_dir
        )
    )
    return viewer_metrics.read_lifetime_metrics(spark, output_dir)


def stream_trending_categories(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Find the three most viewed categories per one-hour window, sliding every 15 minutes."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        start_trending(
            spark, get_stored_topic(data_dir, "watch"), output_dir, checkpoint_dir
        )
    )
    return read_trending(spark, output_dir)


def stream_viewer_sessions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each viewer's events, ending a session at a gap of more than 30 minutes."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        activity.start_sessions(
            spark, get_stored_topic(data_dir, "watch"), output_dir, checkpoint_dir
        )
    )
    return activity.read_sessions(spark, output_dir)


def stream_location_usage_windows(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Aggregate usage per location and five-minute window, allowing ten minutes of lateness."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        start_usage_windows(
            spark, get_stored_topic(data_dir, "energy"), output_dir, checkpoint_dir
        )
    )
    return windows_table(spark, output_dir).read()


def stream_meter_outages(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Detect past and ongoing meter outages: gaps of more than six hours without a reading."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        activity.start_outage_watch(
            spark, get_stored_topic(data_dir, "energy"), output_dir, checkpoint_dir
        )
    )
    return activity.read_outages(spark, output_dir)


def stream_usage_alerts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Alert on readings more than four standard deviations above the meter's historical mean."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    topic = get_stored_topic(data_dir, "energy")
    thresholds = compute_usage_thresholds(
        read_table(spark, data_dir, "energy_readings")
    )
    await_termination(
        scoring.start_alerts(spark, topic, thresholds, output_dir, checkpoint_dir)
    )
    return scoring.alerts_table(spark, output_dir).read()


def stream_current_weather(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return each city's latest valid poll, regardless of arrival order."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        start_current_weather(
            spark, get_stored_topic(data_dir, "weather"), output_dir, checkpoint_dir
        )
    )
    return read_current_weather(spark, output_dir)


def stream_energy_weather_join(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = USAGE_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Join the meter stream to one city's weather stream on epoch second."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    energy_topic = get_stored_topic(data_dir, "energy")
    weather_topic = get_stored_topic(data_dir, "weather")
    await_termination(
        start_live_join(
            spark, energy_topic, weather_topic, city, output_dir, checkpoint_dir
        )
    )
    return read_pairs(spark, output_dir)


def stream_weather_enrichment(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Enrich each reading with its city's weather from the preceding five minutes, if any."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    energy_topic = get_stored_topic(data_dir, "energy")
    weather_topic = get_stored_topic(data_dir, "weather")
    await_termination(
        start_enrichment(spark, energy_topic, weather_topic, output_dir, checkpoint_dir)
    )
    return enriched_table(spark, output_dir).read()


def stream_usage_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = USAGE_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Predict usage for a city's streaming polls with a linear model fitted on historical data."""
    root = resolve_work_dir(spark, work_dir)
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, root)
    topic = get_stored_topic(data_dir, "weather")
    model_dir = _train_if_missing(spark, data_dir, city, root)
    await_termination(
        scoring.start_usage_scoring(
            spark, topic, city, model_dir, output_dir, checkpoint_dir
        )
    )
    return scoring.read_predictions(spark, output_dir)


def usage_model_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = USAGE_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Compare the usage model's daily live error with its training error on historical data."""
    root = resolve_work_dir(spark, work_dir)
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, root)
    energy_topic = get_stored_topic(data_dir, "energy")
    weather_topic = get_stored_topic(data_dir, "weather")
    model_dir = _train_if_missing(spark, data_dir, city, root)
    await_termination(
        start_model_monitor(
            spark,
            energy_topic,
            weather_topic,
            city,
            model_dir,
            output_dir,
            checkpoint_dir,
        )
    )
    return monitor_table(spark, output_dir).read()


def _train_if_missing(spark: SparkSession, data_dir: str, city: str, root: str) -> str:
    """Return the usage model's directory, training the model first if none is saved there."""
    model_dir = f"{root}/model"
    if UsageLine.load(spark, model_dir) is None:
        scoring.train_usage_line(
            *load_readings_and_polls(spark, data_dir), city, model_dir
        )
    return model_dir
