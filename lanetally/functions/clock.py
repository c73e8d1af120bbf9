"""Wall-clock time arithmetic that ignores the session time zone and daylight saving time.

A *slot* is the number of whole steps since midnight on 0001-01-01, a Monday. Consecutive buckets have
consecutive slots, and a slot modulo the number of steps per day or week is its offset within that day or week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, weekday

STEP_MINUTES = 15
MINUTES_PER_DAY = 1440
SLOTS_PER_DAY = MINUTES_PER_DAY // STEP_MINUTES
SATURDAY = 5

_FIRST_MONDAY = "0001-01-01"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: str | date) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def time_to_slot(time: Column | str, step_minutes: int = STEP_MINUTES) -> Column:
    """Return the slot that contains ``time``, or null if ``time`` is null."""
    if step_minutes <= 0 or MINUTES_PER_DAY % step_minutes:
        raise ValueError(f"a step must divide a day, got {step_minutes} minutes")
    seconds = (_to_column(time) - timestamp_ntz_literal(_FIRST_MONDAY)).cast("long")
    return floor(seconds / (60 * step_minutes))


def slot_to_time(slot: Column | str, step_minutes: int = STEP_MINUTES) -> Column:
    """Return the start time of ``slot``."""
    return timestamp_ntz_literal(_FIRST_MONDAY) + _to_column(slot) * minutes_interval(
        step_minutes
    )


def date_to_first_slot(day: date) -> int:
    """Return the first 15-minute slot of ``day``."""
    return (day.toordinal() - 1) * SLOTS_PER_DAY


def slot_to_date(slot: int) -> date:
    """Return the date of a 15-minute slot."""
    return date.fromordinal(max(slot, 0) // SLOTS_PER_DAY + 1)


def floor_time(time: Column | str, step_minutes: int = STEP_MINUTES) -> Column:
    """Round ``time`` down to the start of its bucket."""
    return slot_to_time(time_to_slot(time, step_minutes), step_minutes)


def is_weekend(time: Column | str) -> Column:
    """Return whether ``time`` falls on a Saturday or Sunday."""
    return weekday(time) >= SATURDAY


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(19,6)").cast("double")
