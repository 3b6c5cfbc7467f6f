"""Each meter's own history.

A single meter may hold a large part of the table. The readings of such a hot meter are reduced to
one row per second or per day before any window runs, and no window over its seconds spans more than
two days.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.clock import DAY, epoch_day, utc_day
from millrace.operators.frames import filter_not_null, get_shuffle_partitions
from millrace.operators.joins import lookup_join
from millrace.operators.sequences import (
    LagFunction,
    cumulative_window,
    with_run_number,
    with_running_sum,
)

# A meter is hot if so many of its size would be more than a task's fair share of the readings,
# unless it has too few readings to burden any task.
_HOT_METERS_PER_TASK = 32
_MIN_HOT_READINGS = 1000


def compute_daily_usage(readings: DataFrame) -> DataFrame:
    """Usage per meter and day, with that of the day before and of the week that ends on it."""
    days = (
        _drop_incomplete_readings(readings)
        .groupBy("meter_key", epoch_day("read_time").alias("day"))
        .agg(
            F.count("*").alias("reading_count"), F.sum("usage_kwh").alias("total_usage")
        )
    )
    calendar = Window.partitionBy("meter_key").orderBy("day")
    week = calendar.rangeBetween(-6, 0)
    return days.select(
        "meter_key",
        F.date_from_unix_date("day").alias("usage_day"),
        "reading_count",
        "total_usage",
        F.sum("total_usage")
        .over(calendar.rangeBetween(-1, -1))
        .alias("previous_day_usage"),
        F.sum("total_usage").over(week).alias("week_usage"),
        F.count("*").over(week).cast("int").alias("week_days"),
    )


def month_to_date(readings: DataFrame) -> DataFrame:
    """Each meter's usage per second and its running total in the month. Copies count once."""
    hot, whole = _split_hot_meters(_drop_incomplete_readings(readings))
    calendar = {
        "month": F.trunc(utc_day("read_time"), "month"),
        "day": epoch_day("read_time"),
    }
    hot_seconds = (
        hot.groupBy("meter_key", "read_time")
        .agg(F.sum_distinct("usage_kwh").alias("second_usage"))
        .withColumns(calendar)
    )
    day = Window.partitionBy("meter_key", "month", "day")
    whole_seconds = _aggregate_usage_per_second(whole.withColumns(calendar), day)
    totals = partial(
        with_running_sum,
        keys=["meter_key", "month"],
        order="read_time",
        block=F.col("day"),
        value="second_usage",
        name="month_to_date",
    )
    return (
        totals(hot_seconds)
        .unionByName(totals(whole_seconds, whole_keys=True))
        .drop(*calendar)
    )


def find_stuck_runs(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Stretches in which a meter's greatest usage per second stayed exactly the same.

    Runs are found day by day. Only each day's first and last run can go on in another day, so
    only those are compared across days.
    """
    seconds = (
        _drop_incomplete_readings(readings)
        .groupBy("meter_key", "read_time")
        .agg(F.max("usage_kwh").alias("usage_kwh"))
        .withColumn("day", epoch_day("read_time"))
    )

    def same_usage(previous: LagFunction) -> Column:
        return previous("usage_kwh") == F.col("usage_kwh")

    day = ["meter_key", "day"]
    last_piece = F.max("piece").over(Window.partitionBy(*day))
    pieces = (
        with_run_number(seconds, day, "read_time", same_usage, "piece")
        .withColumn("at_edge", (F.col("piece") == 1) | (F.col("piece") == last_piece))
        .groupBy(*day, "piece", "at_edge", "usage_kwh")
        .agg(
            F.min("read_time").alias("first_time"),
            F.max("read_time").alias("last_time"),
            F.count("*").alias("run_length"),
        )
        .filter(F.col("at_edge") | (F.col("run_length") >= min_length))
        .withColumn("on_its_own", F.when(~F.col("at_edge"), F.col("first_time")))
    )

    def goes_on(previous: LagFunction) -> Column:
        return same_usage(previous) & (previous("day") < F.col("day"))

    chain = ["meter_key", "on_its_own"]
    return (
        with_run_number(pieces, chain, "first_time", goes_on, "run")
        .groupBy(*chain, "run", "usage_kwh")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("run_length").alias("run_length"),
        )
        .filter(F.col("run_length") >= min_length)
        .select("meter_key", "first_time", "last_time", "run_length", "usage_kwh")
    )


def detect_spikes(
    readings: DataFrame, factor: float = 3.0, min_history: int = 10
) -> DataFrame:
    """Readings above ``factor`` times the meter's mean over the preceding 24 hours."""
    used = _drop_incomplete_readings(readings)
    hot, whole = _split_hot_meters(used)
    hot_seconds = hot.groupBy("meter_key", "read_time").agg(
        F.count("*").alias("readings"),
        F.sum("usage_kwh").alias("usage"),
        F.max("usage_kwh").alias("peak"),
    )
    usage = F.col("usage_kwh")
    mean = F.col("history_mean")
    singles = whole.withColumns({"readings": F.lit(1), "usage": usage, "peak": usage})
    suspects = (
        _with_trailing_24h_stats(hot_seconds)
        .unionByName(_with_trailing_24h_stats(singles))
        .filter((F.col("history_count") >= min_history) & (mean > 0))
        .filter(F.col("peak") > factor * mean)
        .drop("peak")
    )
    is_spike = usage > factor * mean
    return lookup_join(used, suspects, ["meter_key", "read_time"], condition=is_spike)


def compute_usage_thresholds(
    history: DataFrame, deviations: float = 4.0, min_readings: int = 20
) -> DataFrame:
    """The mean usage plus so many standard deviations, for each meter with enough readings."""
    limit = F.avg("usage_kwh") + deviations * F.stddev_samp("usage_kwh")
    return (
        filter_not_null(history, "meter_key", "usage_kwh")
        .groupBy("meter_key")
        .agg(limit.alias("usage_limit"), F.count("*").alias("readings"))
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def compute_usage_histogram(
    readings: DataFrame, meter_key: str, bins: int = 100
) -> DataFrame:
    """One meter's readings in equal bins from its least to its greatest usage, empty ones too."""
    values = filter_not_null(
        readings.filter(F.col("meter_key") == meter_key), "usage_kwh"
    )
    count, low, high = values.selectExpr(
        "count(*)", "min(usage_kwh)", "max(usage_kwh)"
    ).first()
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5
    width = (high - low) / bins

    def edge(index: Column) -> Column:
        return F.when(index < bins, low + index * width).otherwise(high)

    # Division can put a value on an edge one bin off, so the guess is checked against the edges.
    usage = F.col("usage_kwh")
    guess = F.floor((usage - low) / width)
    bin_no = (
        guess
        + (usage >= edge(guess)).cast("int")
        + (usage >= edge(guess + 1)).cast("int")
    )
    placed = values.select(
        F.least(bin_no, F.lit(bins)).alias("id"), F.lit(1).alias("readings")
    )
    every_bin = readings.sparkSession.range(
        1, bins + 1 if count else 1, numPartitions=1
    )
    return (
        placed.union(every_bin.withColumn("readings", F.lit(0)))
        .groupBy("id")
        .agg(F.sum("readings").alias("reading_count"))
        .select(
            F.col("id").cast("int").alias("bin_no"),
            edge(F.col("id") - 1).alias("bin_low"),
            edge(F.col("id")).alias("bin_high"),
            "reading_count",
        )
    )


def _drop_incomplete_readings(readings: DataFrame) -> DataFrame:
    columns = ("meter_key", "read_time", "usage_kwh")
    return filter_not_null(readings, *columns).select(*columns)


def _split_hot_meters(used: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readings of the hot meters, and the others partitioned by meter. This runs a job.

    Few readings share a second, so a shuffle by second and one by day would each move nearly all of
    them. A meter that lies whole in a partition needs neither. Meters fill partitions less evenly
    than days do, so they get twice as many. The number of tasks bounds the list of hot meters.
    """
    tasks = get_shuffle_partitions(used.sparkSession)
    sizes = used.groupBy("meter_key").count()
    size = F.col("count")
    limit = sizes.agg(F.sum(size)).scalar() / (_HOT_METERS_PER_TASK * tasks)
    hot = sizes.filter((size > limit) & (size >= _MIN_HOT_READINGS)).collect()
    is_hot = F.col("meter_key").isin([meter.meter_key for meter in hot])
    return used.filter(is_hot), used.filter(~is_hot).repartition(2 * tasks, "meter_key")


def _aggregate_usage_per_second(used: DataFrame, day: WindowSpec) -> DataFrame:
    """One row per meter and second, with the sum of its distinct usages as ``second_usage``.

    Unlike a distinct aggregate, this needs no hash tables, only the sort that a running sum takes.
    """
    by_usage = day.orderBy("read_time", "usage_kwh")
    second = day.orderBy("read_time").rangeBetween(Window.currentRow, Window.currentRow)

    def changes(column: str) -> Column:
        return ~F.lag(column).over(by_usage).eqNullSafe(F.col(column))

    return (
        used.withColumns(
            {"new_second": changes("read_time"), "new_usage": changes("usage_kwh")}
        )
        .filter(F.col("new_second") | F.col("new_usage"))
        .withColumn("second_usage", F.sum("usage_kwh").over(second))
        .filter("new_second")
        .drop("usage_kwh", "new_second", "new_usage")
    )


def _merge_partials_per_second(tallies: DataFrame, by_second: WindowSpec) -> DataFrame:
    """Merge the rows that tie in the window's order, which takes no hash table beside the sort."""
    second = by_second.rangeBetween(Window.currentRow, Window.currentRow)
    merged = {
        "readings": F.sum("readings").over(second),
        "usage": F.sum("usage").over(second),
        "peak": F.max("peak").over(second),
        "is_first": ~F.lag("read_time").over(by_second).eqNullSafe(F.col("read_time")),
    }
    return tallies.withColumns(merged).filter("is_first").drop("is_first")


def _with_trailing_24h_stats(tallies: DataFrame) -> DataFrame:
    """The count and mean of the meter's readings in the 24 hours before each second.

    A tally has the number (``readings``), ``usage`` and ``peak`` of some readings of one second.

    A sliding frame would add up its rows anew for every second. The same 24 hours are the part of
    today before this time of day plus the part of yesterday from it on: two running sums, once
    each second is also entered a day later.
    """
    entered = tallies.withColumn("shift", F.explode(F.lit([0, DAY])))
    shifted = entered.withColumn("clock", F.col("read_time") + F.col("shift"))
    dated = shifted.withColumn("day", epoch_day("clock"))
    day = Window.partitionBy("meter_key", "day")
    earlier = day.orderBy("clock").rowsBetween(Window.unboundedPreceding, -1)
    from_now_on = cumulative_window(day.orderBy(F.desc("clock"), F.desc("shift")))
    is_today = F.col("shift") == 0

    def trailing(column: str) -> Column:
        today = F.sum(F.when(is_today, F.col(column))).over(earlier)
        yesterday = F.sum(F.when(~is_today, F.col(column))).over(from_now_on)
        return F.coalesce(today, F.lit(0)) + F.coalesce(yesterday, F.lit(0))

    return (
        _merge_partials_per_second(dated, day.orderBy("clock", "shift"))
        .withColumns(
            {"history_count": trailing("readings"), "history_usage": trailing("usage")}
        )
        .filter(is_today)
        .withColumn("history_mean", F.try_divide("history_usage", "history_count"))
        .select("meter_key", "read_time", "peak", "history_count", "history_mean")
    )
