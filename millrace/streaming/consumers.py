"""End-to-end consumers: groups of streaming queries that share a lifecycle and a root directory."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.analytics.engagement import rank_categories_by_likes
from millrace.analytics.same_second import count_matched_readings_by_location
from millrace.maintenance.intake import Intake
from millrace.models.meter_features import build_features, get_split_sizes
from millrace.models.usage_line import UsageLine
from millrace.sources.topics import Topic
from millrace.sources.versioned import VersionedTable
from millrace.streaming.landing import Landing
from millrace.streaming.runtime import StreamGroup
from millrace.streaming.viewer_metrics import read_metrics, start_metrics

logger = logging.getLogger(__name__)


def run_watch_consumer(
    spark: SparkSession, topic: Topic, folder: str, every: str | None = None
) -> DataFrame:
    """Update the viewer metrics and a landing table, then rank the table's categories by likes.

    Each sink has its own checkpoint, so they can resume independently.
    """
    landing = Landing.below(folder, "watch")
    with StreamGroup() as group:
        group.add(start_metrics(spark, topic, *_get_metrics_dirs(folder), every))
        group.add(landing.start(spark, topic, every))
        group.wait()
    views = landing.read(spark)
    keyed_row_count = views.agg(F.count("user_key")).scalar()
    return rank_categories_by_likes(views).withColumn("keyed_rows", keyed_row_count)


def land_feeds(
    spark: SparkSession, topics: Mapping[str, Topic], folder: str
) -> list[DataFrame]:
    """Ingest the topics, keyed by feed name, concurrently and return their tables in input order."""
    landings = [Landing.below(folder, feed) for feed in topics]
    with StreamGroup() as group:
        for landing in landings:
            group.add(landing.start(spark, topics[landing.feed]))
        group.wait()
    return [landing.read(spark) for landing in landings]


def run_energy_consumer(
    spark: SparkSession, energy: Topic, weather: Topic, folder: str
) -> DataFrame:
    """Ingest both topics, log row counts and count readings with same-second weather by location."""
    readings, polls = land_feeds(spark, {"energy": energy, "weather": weather}, folder)
    logger.info(
        "the tables hold %d readings and %d polls", readings.count(), polls.count()
    )
    return count_matched_readings_by_location(readings, polls)


def fit_from_topics(
    spark: SparkSession, energy: Topic, weather: Topic, folder: str, city_key: str
) -> UsageLine:
    """Ingest both topics and regress usage on the city's temperature from well-formed responses."""
    readings, polls = land_feeds(
        spark, {"energy": energy, "strict_weather": weather}, folder
    )
    return UsageLine.fit(readings, polls, city_key)


def features_from_topic(
    spark: SparkSession, topic: Topic, folder: str, run_date: date
) -> DataFrame:
    """Ingest the meter topic, scan and compact its landing directory, and write a feature table."""
    landing = Landing.below(folder, "energy")
    intake = Intake(spark, "energy", f"{folder}/by_day")
    readings = landing.run(spark, topic)
    intake.compact(landing.folder)
    # The compacted table widens the message types, so casting them back is lossless.
    downcasts = {
        field.name: F.col(field.name).cast(field.dataType) for field in readings.schema
    }
    rows = build_features(intake.dated_rows().withColumns(downcasts), run_date).drop(
        "stamp_time"
    )
    feature_table = VersionedTable(spark, f"{folder}/features", rows.schema)
    feature_table.replace(rows)
    row_counts = (
        readings.count(),
        intake.rows().count(),
        *get_split_sizes(feature_table.read()),
    )
    logger.info(
        "%d rows landed and %d scanned: %d training rows and %d test rows", *row_counts
    )
    return feature_table.read()


@dataclass(frozen=True)
class LiveViews:
    """Read access to the output of two running streams, as of their latest micro-batches."""

    spark: SparkSession
    folder: str
    streams: StreamGroup

    def weather(self) -> DataFrame:
        """Return the flattened weather rows."""
        return Landing.below(self.folder, "weather").read(self.spark)

    def metrics(self) -> DataFrame:
        """Return the viewer metrics, sorted by viewer and category."""
        return read_metrics(self.spark, _get_metrics_dirs(self.folder)[0])

    def show(self, rows: int = 20) -> None:
        """Print the latest weather rows and the first metric rows without truncation."""
        _show_latest_weather(self.weather(), rows)
        self.metrics().show(rows, truncate=False)


@contextmanager
def live_views(
    spark: SparkSession,
    weather: Topic,
    watch: Topic,
    folder: str,
    every: str = "5 seconds",
) -> Iterator[LiveViews]:
    """Run both streams until the block exits. Output goes to storage rather than a memory sink."""
    with StreamGroup() as group:
        group.add(start_metrics(spark, watch, *_get_metrics_dirs(folder), every))
        group.add(Landing.below(folder, "weather").start(spark, weather, every))
        yield LiveViews(spark, folder, group)


def show_live_views(
    spark: SparkSession,
    weather: Topic,
    watch: Topic,
    folder: str,
    seconds: int = 5,
    rows: int = 20,
    refreshes: int = 0,
) -> None:
    """Periodically print the weather and viewer metrics, ``refreshes`` times (0 for no limit)."""
    with live_views(spark, weather, watch, folder, f"{seconds} seconds") as views:
        for _ in _iter_refreshes(views.streams, seconds, refreshes):
            views.show(rows)


def show_live_weather(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    seconds: int = 5,
    rows: int = 20,
    refreshes: int = 0,
) -> None:
    """Periodically print the latest flattened weather rows, ``refreshes`` times (0 for no limit)."""
    landing = Landing.below(folder, "weather")
    with StreamGroup() as group:
        group.add(landing.start(spark, topic, f"{seconds} seconds"))
        for _ in _iter_refreshes(group, seconds, refreshes):
            _show_latest_weather(landing.read(spark), rows)


def _iter_refreshes(
    streams: StreamGroup, seconds: int, max_refreshes: int
) -> Iterator[int]:
    streams.await_first_batches()
    for refresh_index in range(max_refreshes) if max_refreshes else count():
        time.sleep(seconds if refresh_index else 0)
        streams.check()
        yield refresh_index


def _show_latest_weather(polls: DataFrame, rows: int) -> None:
    polls.orderBy(F.desc("localtime_epoch")).show(rows, truncate=False)


def _get_metrics_dirs(folder: str) -> tuple[str, str]:
    return f"{folder}/metrics", f"{folder}/progress/metrics"
