"""What a landed file's path says: file name, site folder, feed and version."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version stamp is the UTC fetch time written as yyyy-MM-dd_HH-mm-ss.
_STAMP = r"([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_version(path: str | Column, prefixes: Sequence[str] = ("weather_",)) -> Column:
    """UTC fetch time from ``<anything><prefix><stamp>.json`` at the end of a path.

    NULL when the path does not end that way or the stamp is not a real
    calendar time (2026-02-30, hour 24).  Never raises, with ANSI on or off.
    The stamp is read as written, as ``timestamp_ntz``.  One regular
    expression rewrites a matching path to ``yyyy-MM-dd HH:mm:ss``; a path
    that does not match is left as it is and gives NULL.
    """
    p = _col(path)
    alternatives = "|".join(re.escape(prefix) for prefix in prefixes)
    iso = F.regexp_replace(p, f"^(?s:.*)(?:{alternatives}){_STAMP}\\.json\\z", "$1 $2:$3:$4")
    return F.when(iso != p, iso.try_cast("timestamp_ntz"))


def file_name(path: str | Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def site_from_path(path: str | Column) -> Column:
    """Integer after ``site_id=`` in the folder part of a path; NULL if absent or not an integer."""
    folder = F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)
    pattern = r"(?:^|/)site_id=(-?[0-9]+)(?:/|$)"
    return F.when(folder.rlike(pattern), F.regexp_extract(folder, pattern, 1).try_cast("bigint"))


def feed_of_name(name: str | Column, feeds: Sequence[tuple[str, str]] = (("weather", "weather_"), ("aq", "aq_"))) -> Column:
    """Feed whose glob ``<prefix>*.json`` the file name matches, else NULL."""
    n = _col(name)
    out = F.lit(None).cast("string")
    for feed, prefix in reversed(list(feeds)):
        out = F.when(n.startswith(prefix) & n.endswith(".json"), F.lit(feed)).otherwise(out)
    return out
