"""Newest file per site and measurement day, and the version it is picked by."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.functions.paths import site_from_path

VERSION = "source_file_timestamp"
DAY = "_day"


def drop_unversioned(df: DataFrame, version: str = VERSION) -> DataFrame:
    """Rows whose version is not NULL, every occurrence kept."""
    return df.where(F.col(version).isNotNull())


def with_site_from_path(df: DataFrame, path: str = "_source_file") -> DataFrame:
    """Add ``site_id`` parsed from the ``site_id=<n>`` landing folder, placed after the path."""
    cols = [c for c in df.columns if c not in (path, "site_id")]
    return df.select(path, site_from_path(path).alias("site_id"), *cols)


def newest_per_day(
    df: DataFrame,
    keys: Sequence[str] = ("site_id",),
    version: str = VERSION,
    time: str = "time",
    keep_day: bool = False,
) -> DataFrame:
    """Keep every row whose version is the greatest of its (keys, day of ``time``).

    Unversioned rows drop first.  Ties keep all tied files (``rank``, not
    ``row_number``), and hours found only in older files of that day vanish:
    the newest file wins the whole day.  A NULL ``time`` forms one group per
    key.  ``rank() == 1`` lets Spark put a partial group limit before the
    shuffle, so superseded versions are thinned out map-side.  The result is
    hash-partitioned by (keys, ``_day``); with ``keep_day`` the ``_day`` column
    stays so later joins and windows on the same keys reuse that partitioning.
    """
    versioned = drop_unversioned(df, version).withColumn(DAY, F.to_date(time))
    w = Window.partitionBy(*keys, DAY).orderBy(F.col(version).desc())
    kept = versioned.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return kept if keep_day else kept.drop(DAY)


def resolve_version(rows: DataFrame, file_meta: DataFrame, version: str = VERSION, path: str = "_source_file") -> DataFrame:
    """One version per old-layout row: the file's metadata version, else the stored one.

    A row whose file has no metadata row drops, even with a stored version;
    a non-NULL metadata version beats the stored one.  ``file_meta`` holds the
    path and its version and is made distinct by path.
    """
    meta = file_meta.select(F.col(path), F.col(version).alias("_meta_version")).dropDuplicates([path])
    joined = rows.join(meta, on=path, how="inner")
    cols = [F.coalesce("_meta_version", version).alias(version) if c == version else F.col(c) for c in rows.columns]
    return joined.select(*cols)
