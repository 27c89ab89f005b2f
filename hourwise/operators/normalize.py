"""Bronze documents to silver rows: hours, units, metadata and lineage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hourwise.functions.paths import file_version
from hourwise.functions.time import local_to_utc, parse_hour
from hourwise.specs import HEADER_FIELDS, FeedSpec

LINEAGE = ("_source_file", "site_id")


def first_landing(docs: DataFrame, path: str = "_source_file", landed: str = "file_modified_at", derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep, for every path, only the rows of its earliest landing; identical rows once.

    A path landed again later (a re-delivery or an overwrite with new content)
    does not count.  Rows without a path drop.  Copies are told by a digest of their
    content, so documents move once, by path, and only with the columns that are read
    afterwards.  ``derived`` adds columns that are made before the move: who reads only
    these moves no whole documents.
    """
    derived = derived or {}
    rows = docs.where(F.col(path).isNotNull() & F.col(landed).isNotNull()).withColumns({**derived, "_content": content_digest(docs)})
    landings = Window.partitionBy(path).orderBy(landed, "_content")
    rows = rows.withColumns({"_first_landed": F.first(landed).over(landings), "_before": F.lag("_content").over(landings)})
    counted = rows.where((F.col(landed) == F.col("_first_landed")) & ~F.col("_content").eqNullSafe(F.col("_before")))
    return counted.select(*docs.columns, *derived)


def content_digest(docs: DataFrame) -> Column:
    """SHA-256 of all columns: equal for rows that ``distinct`` takes as equal, and for no others."""
    whole = F.struct(*(_comparable(F.col(f.name), f.dataType).alias(f.name) for f in docs.schema.fields))
    return F.unhex(F.sha2(F.to_json(whole), 256))


def _comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` in a form whose JSON text is the same for equal values: zeros without a sign, times to the microsecond."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(value == 0, F.lit(0.0).cast(kind)).otherwise(value)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return value.cast("string")
    if isinstance(kind, T.ArrayType) and not isinstance(kind.elementType, (T.StringType, T.IntegralType)):
        return F.transform(value, lambda x: _comparable(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(_comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields)))
    return value


def _zipped(spec: FeedSpec, fields: Sequence[str]) -> Column:
    return F.arrays_zip(*[F.col("hourly")[f].alias(f) for f in fields])


def fill_missing_lists(docs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cut each measure list to the length of ``time``; a NULL list counts as an empty one.

    ``hourly_rows`` then gives one row per element of ``time``, with NULL for what a document lacks,
    instead of dropping the hours of a document without one of its lists.
    """
    times = F.col("hourly")["time"]
    hourly = F.col("hourly")
    for m, kind in spec.measures:
        known = F.coalesce(F.col("hourly")[m], F.array().cast(T.ArrayType(kind)))
        hourly = hourly.withField(m, F.slice(known, 1, F.coalesce(F.size(times), F.lit(0))))
    return docs.withColumn("hourly", hourly)


def hourly_rows(docs: DataFrame, spec: FeedSpec, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """One row per document and position of its parallel ``hourly`` lists.

    Lists shorter than the longest are padded with NULL; a NULL list or a NULL
    ``hourly`` struct gives no rows (``arrays_zip`` is NULL then).  ``time`` is
    parsed as local wall-clock ``timestamp_ntz``; unreadable text gives NULL and
    the row stays.  Works on streams: it is a generator plus a projection.
    """
    fields = ["time", *spec.measure_names]
    exploded = docs.select(*keep, F.inline(_zipped(spec, fields)))
    return exploded.select(*keep, parse_hour(F.col("time")).alias("time"), *spec.measure_names)


def _zippable(spec: FeedSpec) -> Column:
    """True when ``arrays_zip`` of the document's lists is not NULL."""
    ok = F.col("hourly").isNotNull()
    for f in ["time", *spec.measure_names]:
        ok = ok & F.col("hourly")[f].isNotNull()
    return ok


def hours_delivered(spec: FeedSpec) -> Column:
    """How many hours ``hourly_rows`` gives for a document: the length of its longest list, 0 if one is missing."""
    longest = F.greatest(*[F.size(F.col("hourly")[f]) for f in ["time", *spec.measure_names]])
    return F.when(_zippable(spec), longest).otherwise(0)


def dated_days(spec: FeedSpec) -> Column:
    """Distinct non-NULL measurement days of the hours a document yields, as an array.

    Equal to the dates of ``hourly_rows``' non-NULL times: positions padded
    past the end of the time list have no time, and a document whose lists
    cannot be zipped (a NULL list or NULL ``hourly``) yields no hours, so
    NULL here.  Computed on the document's own row with array functions,
    so a stream can reduce documents to (file, day) rows without exploding
    every hour.
    """
    days = F.transform(F.col("hourly")["time"], lambda t: F.to_date(parse_hour(t)))
    return F.when(_zippable(spec), F.array_distinct(F.filter(days, lambda d: d.isNotNull())))


def covered_days(spec: FeedSpec) -> Column:
    """``dated_days`` plus one NULL element when the document also yields hours with no readable time.

    Such hours come from a time text that does not parse and from positions
    past the end of a time list shorter than the longest list.
    """
    times = F.col("hourly")["time"]
    longest = F.greatest(*[F.size(F.col("hourly")[f]) for f in ["time", *spec.measure_names]])
    undated = F.exists(times, lambda t: parse_hour(t).isNull()) | (F.size(times) < longest)
    dated = dated_days(spec)
    return F.when(_zippable(spec) & undated, F.concat(dated, F.array(F.lit(None).cast("date")))).otherwise(dated)


def zip_positions(docs: DataFrame, spec: FeedSpec, keep: Sequence[str] = ("_source_file",)) -> DataFrame:
    """Align the lists by position: ``pos`` (0-based), raw ``time_text`` and the values."""
    fields = ["time", *spec.measure_names]
    exploded = docs.select(*keep, F.posexplode(_zipped(spec, fields)).alias("pos", "h"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("h.time").alias("time_text"),
        *[F.col(f"h.{m}").alias(m) for m in spec.measure_names],
    )


def units(docs: DataFrame, spec: FeedSpec, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Flatten ``hourly_units`` to ``time_unit`` and ``<measure>_unit``; text unchanged."""
    cols = [F.col("hourly_units")["time"].alias("time_unit")]
    cols += [F.col("hourly_units")[m].alias(f"{m}_unit") for m in spec.measure_names]
    return docs.select(*keep, *cols)


def metadata(docs: DataFrame, spec: FeedSpec, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Header fields plus the file version parsed from the path (NULL kept)."""
    header = [name for name, _ in HEADER_FIELDS]
    return docs.select(*keep, *header, file_version("_source_file", [spec.prefix]).alias("source_file_timestamp"))


def hours_with_utc(docs: DataFrame, spec: FeedSpec, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Hours with ``time_utc`` = local time minus the document's own UTC offset.

    The single offset of a document applies to all its hours, even across a
    clock change; the offset comes from the same row, so no join is needed.
    """
    rows = hourly_rows(docs.withColumn("_offset", F.col("utc_offset_seconds")), spec, keep=[*keep, "_offset"])
    return rows.select(*keep, "time", local_to_utc("time", "_offset").alias("time_utc"))


def attach_units(hourly: DataFrame, unit_rows: DataFrame, measures: Sequence[str], path: str = "_source_file") -> DataFrame:
    """Put each file's units beside its hourly values (left join on the path).

    An hour whose file has no unit row keeps NULL units.  Unit rows are one per
    bronze row, so a path landed twice repeats each hour.  Only unit rows are held in memory; hours aren't sorted.
    """
    u = unit_rows.select(path, *[f"{m}_unit" for m in measures])
    joined = hourly.join(u.hint("shuffle_hash"), on=path, how="left")
    cols: list[str] = []
    for m in measures:
        cols += [m, f"{m}_unit"]
    return joined.select(path, "site_id", "time", *cols)


def with_version(df: DataFrame, spec: FeedSpec, path: str = "_source_file", prefixes: Sequence[str] | None = None) -> DataFrame:
    """Add ``source_file_timestamp`` computed from the path itself.

    The version depends on the path alone, so this equals joining rows to
    per-file metadata, without a shuffle.  ``prefixes`` widens the accepted
    feed prefixes (default: the spec's own).  Apply it to documents, one row
    per file, rather than to their hours: see ``versioned_hours``.
    """
    return df.withColumn("source_file_timestamp", file_version(path, prefixes or [spec.prefix]))


def versioned_hours(
    docs: DataFrame,
    spec: FeedSpec,
    keep: Sequence[str] = LINEAGE,
    prefixes: Sequence[str] | None = None,
) -> DataFrame:
    """Hourly rows of each document with the version of its file.

    The path is parsed once per document and the version rides along the
    explode, instead of being parsed again for every hour of the file.
    """
    docs_v = with_version(docs, spec, prefixes=prefixes)
    hours = hourly_rows(docs_v, spec, keep=[*keep, "source_file_timestamp"])
    return hours.select(*keep, "time", *spec.measure_names, "source_file_timestamp")


def first_hours(docs: DataFrame, spec: FeedSpec, measures: Sequence[str] = (), prefixes: Sequence[str] | None = None) -> DataFrame:
    """``versioned_hours`` of every path's first landing, with some measures only.

    Times and these measures are taken out of the documents before they move.
    """
    times = F.transform(F.col("hourly")["time"], parse_hour)
    missing = F.array_repeat(F.lit(None).cast("timestamp_ntz"), hours_delivered(spec) - F.size(times))
    lists = F.arrays_zip(F.concat(times, missing).alias("time"), *(F.col("hourly")[m].alias(m) for m in measures))
    files = first_landing(docs, derived={"_hours": F.when(_zippable(spec), lists)}).select(*LINEAGE, "_hours")
    hours = with_version(files, spec, prefixes=prefixes).select(*LINEAGE, "source_file_timestamp", F.inline("_hours"))
    return hours.select(*LINEAGE, "time", *measures, "source_file_timestamp")


def attach_version(hourly: DataFrame, file_meta: DataFrame, path: str = "_source_file") -> DataFrame:
    """Inner many-to-one join of hourly rows to per-file versions.

    ``file_meta`` holds ``_source_file`` and ``source_file_timestamp``; it is
    made distinct by path first, so it grows with the file count, not the hour
    count.  Both sides meet by path: the driver never holds all files, and hours aren't sorted.
    """
    meta = file_meta.select(path, "source_file_timestamp").dropDuplicates([path])
    return hourly.join(meta.hint("shuffle_hash"), on=path, how="inner")
