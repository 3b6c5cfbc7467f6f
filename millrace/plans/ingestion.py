"""Topic ingestion jobs and the consumers built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.defaults import RUN_DATE, USAGE_CITY
from millrace.plans.inputs import (
    FEEDS,
    get_output_and_checkpoint_dirs,
    get_stored_topic,
    resolve_work_dir,
)
from millrace.sources.topics import get_configured_topic
from millrace.streaming import cleaning, consumers
from millrace.streaming.landing import Landing
from millrace.streaming.replay import archive_and_replay
from millrace.streaming.runtime import await_termination
from millrace.streaming.subscription import read_subscription, start_subscription


def watch_stream_landing(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest each watch message as a row of string columns."""
    return _land_feed(spark, data_dir, "watch", work_dir)


def energy_stream_landing(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest each meter message as a typed reading."""
    return _land_feed(spark, data_dir, "energy", work_dir)


def weather_stream_landing(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest each weather response as a flattened row of 24 columns."""
    return _land_feed(spark, data_dir, "weather", work_dir)


def watch_consumer_job(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stream the watch topic to live metrics and a landing table, then rank categories by likes."""
    topic = get_stored_topic(data_dir, "watch")
    return consumers.run_watch_consumer(spark, topic, resolve_work_dir(spark, work_dir))


def energy_weather_consumer_job(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest the meter and weather topics, then list locations matching a poll on epoch second."""
    energy_topic = get_stored_topic(data_dir, "energy")
    weather_topic = get_stored_topic(data_dir, "weather")
    return consumers.run_energy_consumer(
        spark, energy_topic, weather_topic, resolve_work_dir(spark, work_dir)
    )


def topics_to_usage_model(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = USAGE_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest the meter and weather topics, then regress usage on one city's temperature."""
    energy_topic = get_stored_topic(data_dir, "energy")
    weather_topic = get_stored_topic(data_dir, "weather")
    model = consumers.fit_from_topics(
        spark, energy_topic, weather_topic, resolve_work_dir(spark, work_dir), city
    )
    return model.to_frame(spark)


def energy_topic_to_features(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest, scan and compact the meter topic, then build feature vectors with an 80/20 split."""
    topic = get_stored_topic(data_dir, "energy")
    root = resolve_work_dir(spark, work_dir)
    return consumers.features_from_topic(spark, topic, root, run_date)


def topic_archive_replay(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Archive all three topics by arrival date, replay them day by day and count the messages."""
    topics = {feed: get_stored_topic(data_dir, feed) for feed in FEEDS}
    return archive_and_replay(spark, topics, resolve_work_dir(spark, work_dir))


def broker_subscription(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Subscribe to all three feeds and count delivered and lost messages per partition.

    Reads from the session's broker if one is configured, otherwise from the stored topics.
    """
    topics = {
        feed: get_configured_topic(spark, feed, start="earliest")
        or get_stored_topic(data_dir, feed)
        for feed in FEEDS
    }
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(start_subscription(spark, topics, output_dir, checkpoint_dir))
    return read_subscription(spark, output_dir)


def energy_message_validation(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Parse valid meter messages, quarantine the rest and return each validation result."""
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, work_dir)
    await_termination(
        cleaning.start_validation(
            spark, get_stored_topic(data_dir, "energy"), output_dir, checkpoint_dir
        )
    )
    return cleaning.read_verdicts(spark, output_dir)


def stream_energy_dedup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated meter readings, routing those over six hours late to a side output."""
    root = resolve_work_dir(spark, work_dir)
    output_dir, checkpoint_dir = get_output_and_checkpoint_dirs(spark, root)
    topic = get_stored_topic(data_dir, "energy")
    return cleaning.run_deduplication(
        spark, topic, output_dir, f"{root}/set_aside", checkpoint_dir
    )


def stream_live_views(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return the union of the live weather and viewer-metrics views once they have caught up."""
    weather_topic = get_stored_topic(data_dir, "weather")
    watch_topic = get_stored_topic(data_dir, "watch")
    root = resolve_work_dir(spark, work_dir)
    with consumers.live_views(
        spark, weather_topic, watch_topic, root, every="0 seconds"
    ) as views:
        views.streams.catch_up()
        polls = views.weather().select(F.lit("weather").alias("view_name"), "*")
        metrics = views.metrics().select(
            F.lit("viewer_metrics").alias("view_name"), "*"
        )
    return polls.unionByName(metrics, allowMissingColumns=True)


def _land_feed(
    spark: SparkSession, data_dir: str, feed: str, work_dir: str | None
) -> DataFrame:
    landing = Landing.below(resolve_work_dir(spark, work_dir), feed)
    return landing.run(spark, get_stored_topic(data_dir, feed))
