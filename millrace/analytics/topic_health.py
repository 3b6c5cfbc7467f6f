"""Data quality checks on the raw topics: invalid, missing and late messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import is_valid_epoch_seconds, utc_day
from millrace.functions.numbers import floor_to, to_decimal
from millrace.operators.frames import (
    prevent_filter_pushdown,
    filter_not_null,
    union_all,
)
from millrace.operators.sequences import with_next_value, with_running_sum
from millrace.sources.payloads import (
    raw_energy_field,
    parse_energy,
    parse_polls,
    value_text,
)
from millrace.sources.workspace import materialize

OK = "ok"

# Match on the raw string, since a tiny negative number rounds to zero when parsed.
_NEGATIVE_NUMBER_PATTERN = "^ *-[0.]*[1-9]"

_OFFSETS_PER_BLOCK = 2**22
_DELAYS_PER_BLOCK = 2**16


def validate_energy_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed fields and a ``verdict`` (``OK`` or the first error) to meter messages."""
    verdict = (
        F.when(F.isnull("msg_value") | (F.length("msg_value") == 0), "no_value")
        .when(F.isnull("msg_key") | (F.length("msg_key") == 0), "no_key")
        .when(F.isnull("meter_location"), "too_few_fields")
        .when(F.isnull("read_time"), "bad_time")
        .when(F.isnull("user_id"), "bad_user")
        .when(
            F.isnull("usage_kwh")
            | raw_energy_field("usage_kwh").rlike(_NEGATIVE_NUMBER_PATTERN),
            "bad_usage",
        )
        .when(F.col("meter_key") != F.col("user_id").cast("string"), "key_mismatch")
        .otherwise(OK)
    )
    return parse_energy(messages, *messages.columns).withColumn("verdict", verdict)


def validate_weather_messages(messages: DataFrame) -> DataFrame:
    """Add ``city_key`` and a ``verdict`` (``OK`` or the first error) to raw weather messages."""
    verdict = (
        F.when(F.isnull("msg_value") | (F.length("msg_value") == 0), "no_value")
        .when(~F.col("well_formed"), "malformed")
        .when(~F.col("has_location"), "service_error")
        .when(F.isnull("localtime_epoch") | F.isnull("temp_f"), "incomplete")
        .otherwise(OK)
    )
    polls = parse_polls(messages, *messages.columns)
    return polls.select(*messages.columns, "city_key", verdict.alias("verdict"))


def count_verdicts(validated_df: DataFrame) -> DataFrame:
    """Count messages per city and verdict, with their first and last arrival times.

    Expects the output of ``validate_weather_messages``.
    """
    return validated_df.groupBy("city_key", "verdict").agg(
        F.count("*").alias("message_count"),
        F.unix_seconds(F.min("msg_timestamp")).alias("first_seen"),
        F.unix_seconds(F.max("msg_timestamp")).alias("last_seen"),
    )


def find_offset_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find the ranges of missing offsets between observed ones, per feed and partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Only bitmaps that are not full or
    not directly followed by the next offset are unpacked again.
    """
    keys = ["feed", "msg_partition"]
    bitmaps = (
        union_feeds(feeds)
        .groupBy(*keys, F.expr("msg_offset & -64").alias("base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("bits"))
    )
    min_offset = F.expr("base + filter(sequence(0, 63), i -> getbit(bits, i) = 1)[0]")
    first_offset = F.when(F.expr("getbit(bits, 0) = 1"), F.col("base")).otherwise(
        min_offset
    )
    block = floor_to("base", _OFFSETS_PER_BLOCK)
    with_next_offset = with_next_value(
        bitmaps.withColumn("first", first_offset),
        keys,
        ["base"],
        block,
        "first",
        "next",
    )
    offsets_sql = (
        "transform(filter(sequence(0, 63), i -> getbit(bits, i) = 1), i -> base + i)"
    )
    gaps_sql = """
        transform(present, (offset, i) -> named_struct(
            'first_missing', offset + 1,
            'last_missing', coalesce(get(present, i + 1), next) - 1))
    """
    return (
        with_next_offset.filter("bits != -1 OR next > base + 64")
        .withColumn("present", F.expr(offsets_sql))
        .select(*keys, F.inline(F.expr(gaps_sql)))
        .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1)
        .filter(F.col("missing_count") > 0)
    )


def build_delay_report(
    feeds: Mapping[str, DataFrame], late_after_seconds: int = 600
) -> DataFrame:
    """Summarize the delay in seconds from event time to arrival, per feed and arrival day.

    The event time is the first field of the message value. The exact 99th percentile is computed
    from a histogram of delays with one-second buckets.
    """
    timestamps = union_feeds(feeds).select(
        "feed",
        F.unix_seconds("msg_timestamp").alias("arrival"),
        to_decimal(F.substring_index(value_text(), ",", 1)).alias("own_time"),
    )
    delay = F.when(
        is_valid_epoch_seconds("own_time"), F.col("arrival") - F.floor("own_time")
    )
    histogram = materialize(
        prevent_filter_pushdown(timestamps)
        .groupBy("feed", utc_day("arrival").alias("arrival_day"), delay.alias("delay"))
        .agg(F.count("*").alias("messages"))
    )
    keys = ["feed", "arrival_day"]
    daily_totals = histogram.groupBy(*keys).agg(
        F.sum("messages").alias("message_count"),
        F.expr("sum(if(delay IS NULL, messages, 0))").alias("untimed_count"),
        F.expr("sum(if(delay < 0, messages, 0))").alias("early_count"),
        F.expr(f"sum(if(delay > {late_after_seconds:d}, messages, 0))").alias(
            "late_count"
        ),
    )
    block = floor_to("delay", _DELAYS_PER_BLOCK)
    cumulative_counts = with_running_sum(
        filter_not_null(histogram, "delay"), keys, "delay", block, "messages", "up_to"
    )
    reaches_p99 = F.expr("100 * up_to >= 99 * (message_count - untimed_count)")
    # Safe to broadcast: ``daily_totals`` has one row per feed and day, regardless of volume.
    return (
        cumulative_counts.unionByName(
            histogram.filter(F.isnull("delay")), allowMissingColumns=True
        )
        .join(F.broadcast(daily_totals), keys)
        .groupBy(*daily_totals.columns)
        .agg(
            F.min(F.when(reaches_p99, F.col("delay"))).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the messages of all feeds, adding the feed name as a ``feed`` column."""
    return union_all(
        messages.withColumn("feed", F.lit(name)) for name, messages in feeds.items()
    )
