"""Strict string casts that return null unless the input matches the expected format.

Spark's built-in casts are too permissive for lab feeds: they parse ``2d`` and ``NaN`` as
numbers, and ``2025`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def strict_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``4.2``, ``+.8``, ``7.`` or ``-1e3``, allowing surrounding spaces."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"\A *+{DECIMAL_NUMBER} *+\z") & (F.abs(number) < float("inf")),
        number,
    )


def strict_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with no time zone. The separator may be ``T`` or a space."""
    return when(
        text.rlike(rf"\A{ISO_DATE}[T ]{ISO_TIME}\z"), text.try_cast("timestamp_ntz")
    )
