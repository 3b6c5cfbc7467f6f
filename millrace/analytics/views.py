"""Parsing of the string fields of view events. Shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import is_valid_epoch_seconds
from millrace.functions.numbers import to_decimal
from millrace.operators.frames import prevent_filter_pushdown


def is_like() -> Column:
    """Return whether ``liked`` is exactly the string ``1``."""
    return F.col("liked") == "1"


def has_category() -> Column:
    """Return whether the category is neither null nor empty."""
    return F.col("category") != ""


def parse_watch_seconds() -> Column:
    """Parse ``watch_time`` as a number, returning null if it is not numeric."""
    return to_decimal("watch_time")


def select_views_with_valid_time(views: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and a numeric ``view_time`` from views with a valid event time."""
    parsed_df = views.select(*columns, to_decimal("event_time").alias("view_time"))
    return prevent_filter_pushdown(parsed_df).filter(
        is_valid_epoch_seconds("view_time")
    )
