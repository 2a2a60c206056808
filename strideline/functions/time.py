"""Wall-clock literals.

A naive Python ``datetime`` passed to ``lit`` is read in the Python process's
own time zone, while ``TIMESTAMP_NTZ`` values carry none; building the literal
from its text keeps the wall-clock value whatever the process or session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a datetime or ISO text; NULL for ``None``."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def clock_seconds(time: Column) -> Column:
    """Seconds of a wall-clock time since 1970, whatever the session's time zone."""
    return F.unix_date(F.to_date(time)).cast("bigint") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time).cast("int")


def from_clock_seconds(seconds: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` so many seconds after 1970-01-01."""
    return ntz("1970-01-01 00:00:00") + F.make_dt_interval(secs=seconds)
