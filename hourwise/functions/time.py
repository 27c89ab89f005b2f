"""Hour parsing and time-zone conversion on wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def parse_hour(text: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a wall-clock timestamp without zone.

    No session or site shift is applied, so ``2026-03-29T02:00`` stays 02:00
    and a repeated autumn hour maps to the same value.  Other forms and
    impossible times give NULL; nothing raises.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_HOUR_TEXT), t.try_cast("timestamp_ntz"))


def local_to_utc(local: str | Column, offset_seconds: str | Column) -> Column:
    """Local wall-clock time minus the document's UTC offset; NULL if either is NULL."""
    t = F.col(local) if isinstance(local, str) else local
    off = F.col(offset_seconds) if isinstance(offset_seconds, str) else offset_seconds
    return t - F.make_dt_interval(secs=off.cast("decimal(18,6)"))


def seconds_between(start: Column, end: Column) -> Column:
    """Wall-clock seconds from one ``timestamp_ntz`` to another, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def known_zone(zone: Column) -> Column:
    """Whether a text names a time zone."""
    return F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull()


def utc_to_zone(utc: Column, zone: Column) -> Column:
    """Wall-clock time of a known zone at a UTC time."""
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def skipped_hour(time: Column, zone: Column) -> Column:
    """Whether clocks of a known zone skip a wall-clock time: it comes back as another one from UTC."""
    return utc_to_zone(F.convert_timezone(zone, F.lit("UTC"), time), zone) != time


def offset_fits(seconds: Column, time: Column, zone: Column) -> Column:
    """Whether a known zone may have this UTC offset at a wall-clock time.

    If clocks skip or repeat the time, the offsets before and after the change both fit.
    """
    utc = F.convert_timezone(zone, F.lit("UTC"), time)
    around = [utc + F.make_dt_interval(hours=F.lit(x)) for x in (-3, 3)]
    known = [seconds_between(x, utc_to_zone(x, zone)) == seconds for x in around]
    return (known[0] | known[1]) & ((utc_to_zone(local_to_utc(time, seconds), zone) == time) | skipped_hour(time, zone))
