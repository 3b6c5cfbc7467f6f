"""Detect late-arriving messages.

Lateness is evaluated per message by comparing its event time with its broker timestamp. A watermark
would also drop on-time messages whenever a partition lags or a producer's clock runs ahead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrived_within(event_time_col: str, max_delay: int) -> Column:
    """Return whether a message reached the broker at most ``max_delay`` seconds after event time."""
    return F.unix_seconds("msg_timestamp") - F.col(event_time_col) <= max_delay
