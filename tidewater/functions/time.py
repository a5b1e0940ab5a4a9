"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(value: Column, width: int) -> Column:
    """Largest multiple of ``width`` not above ``value`` (exact for bigint)."""
    return value - F.pmod(value, F.lit(width))


def utc_day(seconds: Column) -> Column:
    """UTC calendar day of epoch ``seconds``."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_bucket(ts: Column) -> Column:
    """UTC hour of a timestamp as ``yyyy-MM-dd--HH``."""
    secs = F.unix_seconds(ts)
    hour = F.pmod(F.floor(secs / F.lit(3600)), F.lit(24))
    return F.concat(utc_day(secs).cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
