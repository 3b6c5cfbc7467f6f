"""Strict parsing of numbers from strings.

A plain cast also accepts ``NaN``, ``1d`` or ``0x1p3`` and turns an overflow into infinity, any of
which would corrupt a mean. These functions return null instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def as_column(column: Column | str) -> Column:
    """Return a Column, given either a column or its name."""
    return F.col(column) if isinstance(column, str) else column


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return F.when(F.abs(number) < math.inf, number)


def to_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as an integer.

    Returns null if the text is invalid or the value overflows ``data_type``.
    """
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_decimal(text: Column | str, data_type: str = "double") -> Column:
    """Parse a number like ``to_integer``, but also allow a fractional part and an exponent."""
    text = as_column(text)
    return F.when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
    )


def floor_to(number: Column | str, step: int) -> Column:
    """Round the number down to a multiple of ``step``, toward negative infinity."""
    return F.floor(as_column(number) / step) * step
