"""Enrich streaming readings with their city's weather from the preceding five minutes.

Polls can arrive arbitrarily late, so each reading is written immediately with the best available
match and updated if a better one arrives. Readings are partitioned by hour, and a new poll is
joined only with readings from the same city in the two five-minute slots it can affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.analytics.own_city import asof_join_temperature
from millrace.functions.clock import MINUTE
from millrace.functions.numbers import floor_to
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import skew_aware_join
from millrace.sources.payloads import (
    MESSAGE_ID_COLUMNS,
    parse_energy,
    parse_valid_polls,
)
from millrace.sources.topics import Topic
from millrace.sources.versioned import (
    IdempotencyKey,
    KeyedTable,
    day_partition,
    hour_partition,
    collect_partition_names,
)
from millrace.sources.workspace import materialize
from millrace.streaming.runtime import for_each_batch

MAX_AGE = 5 * MINUTE

_LOCATION_TIME_COLUMNS = ("meter_location", "read_time")
_READING_COLUMNS = (*MESSAGE_ID_COLUMNS, *_LOCATION_TIME_COLUMNS)
_POLLS_SCHEMA = "meter_location string, weather_time int, temp_f float"
_ENRICHED_SCHEMA = """
    msg_partition long, msg_offset long, read_time int, meter_location string,
    weather_time int, temp_f float
"""


def start_enrichment(
    spark: SparkSession,
    energy: Topic,
    weather: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start as-of joining timestamped readings to their city's weather, with nulls if unmatched."""
    readings = parse_energy(
        energy.subscribe(spark, progress),
        *MESSAGE_ID_COLUMNS,
        only=_LOCATION_TIME_COLUMNS,
    )
    polls = filter_not_null(
        parse_valid_polls(weather.subscribe(spark, progress)), "city_name"
    ).selectExpr(
        "city_name AS meter_location", "localtime_epoch AS weather_time", "temp_f"
    )
    events = filter_not_null(readings, "read_time").unionByName(
        polls, allowMissingColumns=True
    )
    enrich = partial(
        _enrich_batch, _get_polls_table(spark, folder), enriched_table(spark, folder)
    )
    return for_each_batch(events, enrich, progress, every)


def enriched_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the enriched table, with one row per meter message, partitioned by reading hour."""

    def select_latest_weather(rows: DataFrame) -> DataFrame:
        latest_weather = F.max(F.struct("weather_time", "temp_f")).alias("best")
        return (
            rows.groupBy(*_READING_COLUMNS)
            .agg(latest_weather)
            .select(*_READING_COLUMNS, "best.*")
        )

    return KeyedTable(
        spark,
        f"{folder}/readings",
        _ENRICHED_SCHEMA,
        select_latest_weather,
        hour_partition("read_time"),
    )


def _get_polls_table(spark: SparkSession, folder: str) -> KeyedTable:
    def select_max_temperature(polls: DataFrame) -> DataFrame:
        return polls.groupBy("meter_location", "weather_time").agg(
            F.max("temp_f").alias("temp_f")
        )

    return KeyedTable(
        spark,
        f"{folder}/polls",
        _POLLS_SCHEMA,
        select_max_temperature,
        day_partition("weather_time"),
    )


def _enrich_batch(
    polls: KeyedTable, enriched: KeyedTable, batch: DataFrame, delivery: IdempotencyKey
) -> None:
    batch = materialize(batch)
    new_readings = filter_not_null(batch, "read_time").select(*_READING_COLUMNS)
    new_polls = polls.combine(filter_not_null(batch, "weather_time"))
    polls.add(new_polls, delivery)

    candidate_polls = polls.combine(
        _read_adjacent_slots(polls, "weather_time", new_readings, "read_time", -MAX_AGE)
    )
    rows = asof_join_temperature(new_readings, candidate_polls, MAX_AGE)
    affected_readings = _read_adjacent_slots(
        enriched, "read_time", new_polls, "weather_time", MAX_AGE
    )
    if not affected_readings.isEmpty():
        rows = rows.unionByName(
            enriched.combine(_improved(affected_readings, new_polls))
        )
    enriched.add(rows, delivery)


def _improved(stored: DataFrame, new_polls: DataFrame) -> DataFrame:
    """Return updates for stored readings that match a later poll, or a warmer one on a time tie."""
    weather = F.struct("weather_time", "temp_f")
    readings = stored.select(*_READING_COLUMNS, weather.alias("so_far"))
    matched = asof_join_temperature(readings, new_polls, MAX_AGE)
    return matched.filter(weather > F.col("so_far")).drop("so_far")


def _read_adjacent_slots(
    table: KeyedTable, table_time_col: str, rows: DataFrame, time: str, offset: int
) -> DataFrame:
    """Read stored rows for each input row's city, in its slot and the one ``offset`` seconds away."""
    base_slot = floor_to(time, MAX_AGE)
    slot = F.explode(F.array(base_slot, base_slot + offset)).alias("slot")
    join_keys = materialize(rows.select("meter_location", slot).distinct())
    partitions = collect_partition_names(
        join_keys.withColumnRenamed("slot", table_time_col), table.partition
    )
    stored = table.read_uncombined(partitions).withColumn(
        "slot", floor_to(table_time_col, MAX_AGE)
    )
    return skew_aware_join(stored, join_keys, join_keys.columns).drop("slot")
