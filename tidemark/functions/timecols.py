"""Epoch-aligned time arithmetic on timestamp columns.

All window and day boundaries are computed from ``unix_micros`` so results
do not depend on the session time zone.  Windows are ``[start, end)``,
aligned to the UTC epoch and named by their end.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}
DAY_MICROS = MICROS["day"]


def to_micros(duration) -> int:
    """Duration as whole microseconds: '5 minutes', '1 ms', a timedelta, or seconds."""
    if isinstance(duration, dt.timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", str(duration))
    if not match or match.group(2).lower() not in MICROS:
        raise ValueError(f"not a duration: {duration!r}")
    return int(round(float(match.group(1)) * MICROS[match.group(2).lower()]))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division that is also right for negative ``a``."""
    return F.floor(a / F.lit(b)).cast("bigint")


def first_window_end(ts: Column, size_us: int, slide_us: int) -> Column:
    """Micros of the earliest window end whose window holds ``ts``."""
    t = micros(ts)
    return (floor_div(t - F.lit(size_us), slide_us) + 1) * F.lit(slide_us) + F.lit(size_us)


def last_window_end(ts: Column, size_us: int, slide_us: int) -> Column:
    """Micros of the latest window end whose window holds ``ts``."""
    return floor_div(micros(ts), slide_us) * F.lit(slide_us) + F.lit(size_us)


def tumbling_end(ts: Column, size_us: int) -> Column:
    """End of the tumbling window holding ``ts``, as a timestamp."""
    return from_micros((floor_div(micros(ts), size_us) + 1) * F.lit(size_us))


def local_day(ts: Column, offset: str = "+08:00") -> Column:
    """Calendar date of ``ts`` at a fixed UTC offset such as '+08:00'."""
    shift = offset_micros(offset)
    return F.date_from_unix_date(floor_div(micros(ts) + F.lit(shift), DAY_MICROS).cast("int"))


def offset_micros(offset: str) -> int:
    match = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", offset)
    if not match:
        raise ValueError(f"not a UTC offset: {offset!r}")
    sign = 1 if match.group(1) == "+" else -1
    return sign * (int(match.group(2)) * 3600 + int(match.group(3)) * 60) * 1_000_000


def utc_text(ts: Column) -> Column:
    """``ts`` as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone."""
    us = micros(ts)
    day = F.date_from_unix_date(floor_div(us, DAY_MICROS).cast("int")).cast("string")
    second_of_day = floor_div(us - floor_div(us, DAY_MICROS) * F.lit(DAY_MICROS), 1_000_000)
    return F.format_string(
        "%s %02d:%02d:%02d", day,
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )
