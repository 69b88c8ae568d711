"""Market clock: epoch seconds to UTC instants, New York wall clocks and dates.

Every conversion goes through a zone-less timestamp and ``convert_timezone``, so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# Epoch seconds of the first and last second of the years 1 to 9999 (UTC).
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def possible_time(t: Column) -> Column:
    """Whether ``t`` names a second of the years 1 to 9999; NULL stays NULL."""
    return t.between(FIRST_SECOND, LAST_SECOND)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(t: Column) -> Column:
    """The instant ``t`` seconds after 1970-01-01 00:00:00 UTC; NULL outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(possible_time(t), t))


def utc_wall_clock(t: Column) -> Column:
    """UTC wall clock of epoch second ``t`` as a timestamp without zone; NULL outside the years 1 to 9999."""
    return F.timestamp_add("SECOND", F.when(possible_time(t), t), _epoch_ntz())


def wall_clock(t: Column, tz: str = NEW_YORK) -> Column:
    """Wall clock in ``tz`` of epoch second ``t``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(t))


def local_date(t: Column, tz: str = NEW_YORK) -> Column:
    """Calendar date in ``tz`` of epoch second ``t``."""
    return F.to_date(wall_clock(t, tz))


def utc_date(t: Column) -> Column:
    """UTC calendar date of epoch second ``t``."""
    return F.to_date(utc_wall_clock(t))


def wall_seconds(wall: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less wall clock."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), wall)


def tick_order(t: Column, wall: Column) -> Column:
    """One long that orders ticks by wall clock, then by epoch second.

    In the autumn hour that repeats, two ticks share a wall clock; the epoch
    second breaks the tie.  ``t - wall`` is minus the zone offset, which lies
    within +-18 hours, so after adding 65536 it fits the low 17 bits.  A scalar
    key keeps ``min_by`` / ``max_by`` in a hash aggregate.
    """
    ls = wall_seconds(wall)
    return ls * F.lit(131072) + (t - ls + F.lit(65536))
